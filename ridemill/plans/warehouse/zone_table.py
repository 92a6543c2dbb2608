"""Load the zone file and upsert later versions of it into the zone table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill import schemas
from ridemill.operators.zones import merge_zones, parse_zone_lines
from ridemill.session import run_concurrently
from ridemill.sources.raw import get_input_path
from ridemill.sources.tables import read_table, require_tables_absent
from ridemill.sources.warehouse import Warehouse, read_zones
from ridemill.sources.workspace import make_unique_path


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone CSV file as rows of ``line_no`` (1-based) and ``line_text``."""
    text = F.regexp_replace("value", r"\n\z", "")
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(F.split(text, "\n")).alias("position", "line_text"))
        .selectExpr("position + 1L AS line_no", "line_text")
    )


def read_zone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered zone CSV lines from ``data_dir``."""
    return read_table(
        spark, get_input_path(data_dir, "zone_csv_lines"), schemas.TEXT_LINES_SCHEMA
    )


def load_zone_lines(lines: DataFrame, target: str) -> DataFrame:
    """Write the ``zones`` and ``invalid_lines`` tables under ``target`` and return the zones."""
    warehouse = Warehouse(lines.sparkSession, target)
    tables = [warehouse.versions("zones"), warehouse.versions("invalid_lines")]
    require_tables_absent(warehouse.spark, *(table.path for table in tables))
    outputs = zip(tables, parse_zone_lines(lines), strict=True)
    run_concurrently(
        warehouse.spark, (partial(table.write, df, 0) for table, df in outputs)
    )
    return warehouse.read("zones")


def load_zone_file(spark: SparkSession, zone_file: str, warehouse: str) -> DataFrame:
    """Parse a zone CSV file into a warehouse's zone table, quarantining invalid lines."""
    return load_zone_lines(read_zone_file(spark, zone_file), warehouse)


def load_zone_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the zone lines in ``data_dir`` into a zone table, quarantining invalid lines.

    Writes ``zones`` (the last valid line for each id) and ``invalid_lines`` under ``target``.
    """
    return load_zone_lines(
        read_zone_lines(spark, data_dir), target or make_unique_path(spark, "zones")
    )


def merge_zone_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse zone lines and upsert them into the zone table that the warehouse's reports read.

    Writes a new version of ``zones`` only if rows are inserted or updated, and a new version of
    ``invalid_lines`` only for lines that are not already quarantined.
    """
    zones_table = warehouse.versions("zones")
    quarantine_table = warehouse.versions("invalid_lines")
    updates_df, invalid_df = parse_zone_lines(lines)
    new_invalid_df = invalid_df.subtract(quarantine_table.read())
    if not new_invalid_df.isEmpty():
        quarantine_table.write(new_invalid_df, quarantine_table.next_version())
    merged_df = merge_zones(warehouse.read("zones"), updates_df)
    if not merged_df.filter(F.col("action").isin("inserted", "updated")).isEmpty():
        zones_table.write(merged_df, zones_table.next_version())
    return merged_df


def merge_zone_edition(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert a newer zone file into the zone table and return each zone with its merge action.

    ``target`` is a warehouse, whose reports then use the updated zones. If it has no zone table
    yet, the table is initialised from the zones in ``data_dir``.
    """
    warehouse = Warehouse(spark, target or make_unique_path(spark, "zone-editions"))
    if not warehouse.versions("zones").next_version():
        warehouse.versions("zones").write(read_zones(spark, data_dir), 0)
    return merge_zone_lines(warehouse, read_zone_lines(spark, data_dir))
