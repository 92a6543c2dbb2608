"""Publish trips partitioned by service, year and month to enable partition pruning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import in_month
from ridemill.operators.zones import join_zones
from ridemill.schemas import (
    DOUBLE,
    INT,
    ROUTE_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    TIME_COLUMNS,
    build_schema,
)
from ridemill.sources.tables import read_table, overwrite_partitions
from ridemill.sources.warehouse import read_trips, read_zone_lookup
from ridemill.sources.workspace import make_unique_path

_TRIP_COLUMNS = (*TIME_COLUMNS, *ROUTE_COLUMNS, "total_amount")
PARTITION_COLUMNS = ("service", "pickup_year", "pickup_month")
PUBLISHED_SCHEMA = build_schema(
    service=STRING,
    pickup_year=INT,
    pickup_month=INT,
    pickup_time=TIMESTAMP_NTZ,
    dropoff_time=TIMESTAMP_NTZ,
    pickup_borough=STRING,
    pickup_zone=STRING,
    dropoff_borough=STRING,
    dropoff_zone=STRING,
    total_amount=DOUBLE,
)


def publish_trips(
    trips_df: DataFrame, zones_df: DataFrame, target: str, month: date | None = None
) -> None:
    """Write trips with their zone names, overwriting only the partitions present in ``trips_df``.

    If ``month`` is given (as its first day), publish only that month's trips and overwrite all of
    its partitions, including those of services that no longer have trips in that month.
    """
    partition_glob = None
    if month:
        trips_df = trips_df.filter(in_month("pickup_time", month))
        partition_glob = (
            f"service=*/pickup_year={month.year}/pickup_month={month.month}"
        )
    # Rebalancing writes a small month as one file and splits a large one into many. Do it before
    # the join to shuffle location ids rather than zone names.
    rebalanced_df = trips_df.select(
        "service",
        F.year("pickup_time").alias("pickup_year"),
        F.month("pickup_time").alias("pickup_month"),
        *_TRIP_COLUMNS,
    ).hint("rebalance", *PARTITION_COLUMNS)
    enriched_df = join_zones(rebalanced_df, zones_df, "pickup", "dropoff")
    overwrite_partitions(
        enriched_df.select(*PUBLISHED_SCHEMA.names),
        target,
        *PARTITION_COLUMNS,
        covering=partition_glob,
    )


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Read the published trips. Filters on service, year and month prune partitions."""
    return read_table(spark, target, PUBLISHED_SCHEMA).select(*PUBLISHED_SCHEMA.names)


def publish_monthly_folders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Publish all trips with their zone names, partitioned by service, pickup year and month.

    If ``month`` is given (e.g. 2019-03), only that month's partitions are written or overwritten.
    """
    target = target or make_unique_path(spark, "published")
    trips_df = read_trips(spark, data_dir, _TRIP_COLUMNS)
    zones_df = read_zone_lookup(spark, data_dir)
    publish_trips(
        trips_df, zones_df, target, date.fromisoformat(f"{month}-01") if month else None
    )
    return read_published(spark, target)
