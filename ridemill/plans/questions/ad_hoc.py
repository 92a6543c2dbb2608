"""Ad hoc SQL queries for questions that existing jobs do not cover."""

from pyspark.sql import DataFrame, SparkSession

from ridemill.sources.warehouse import Warehouse


def query_warehouse(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a Spark SQL query over a warehouse's tables: yellow, green, fhv, combined and zones."""
    Warehouse(spark, warehouse).create_views()
    return spark.sql(statement)
