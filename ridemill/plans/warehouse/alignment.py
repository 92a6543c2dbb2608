"""Conform files with different physical types to one schema, quarantining invalid rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ridemill import schemas
from ridemill.operators.cleaning import REJECTED_SCHEMA, mark_unconvertible
from ridemill.operators.conforming import conform_to_schema
from ridemill.operators.frames import union_all
from ridemill.services import YELLOW, Service
from ridemill.sources.landing import read_delivered_files
from ridemill.sources.raw import get_input_path
from ridemill.sources.tables import write_table
from ridemill.sources.workspace import make_unique_path


def align_files(
    spark: SparkSession, service: Service, source_paths: Iterable[str], target: str
) -> DataFrame:
    """Write ``verdict=aligned`` and ``verdict=quarantined`` below ``target``; return the first.

    One scan fills both. A quarantined row has its first ``failing_column`` and its ``raw_values``.
    """
    schema = schemas.build_schema(REJECTED_SCHEMA, service.trip_schema)
    conformed_df = union_all(
        conform_to_schema(mark_unconvertible(raw_df, service), schema, strict=False)
        for source_path in source_paths
        for raw_df in read_delivered_files(spark, source_path, service).kinds
    )
    classified_df = conformed_df.selectExpr(
        "*", "nvl2(failing_column, 'quarantined', 'aligned') AS verdict"
    )
    aligned_df = write_table(classified_df, target, "verdict").filter(
        "verdict = 'aligned'"
    )
    return aligned_df.select("source_file", *service.trip_schema.names)


def align_mixed_type_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast the yellow files from both exporters to the declared types, quarantining failed rows.

    No cleaning is applied: duplicates are kept and nulls are not filled.
    """
    source_paths = [
        get_input_path(data_dir, table)
        for table in (YELLOW.raw_table, "yellow_retyped")
    ]
    return align_files(
        spark, YELLOW, source_paths, target or make_unique_path(spark, "aligned")
    )
