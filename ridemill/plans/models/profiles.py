"""Clustering of locations by their hourly pickup distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridemill.operators.frames import literal_frame
from ridemill.operators.kmeans import k_means
from ridemill.schemas import DOUBLE, INT, build_schema
from ridemill.sources.tables import write_table
from ridemill.sources.warehouse import read_trips, read_zones
from ridemill.sources.workspace import checkpoint, make_unique_path

_HOURS_PER_DAY = 24
CENTROIDS_SCHEMA = build_schema(cluster_id=INT, hourly_shares=ArrayType(DOUBLE))


def cluster_zone_profiles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    kinds: int = 4,
    min_trips: int = 24,
) -> DataFrame:
    """Group known zones into ``kinds`` k-means clusters by their share of pickups per hour of day.

    Zones with fewer than ``min_trips`` trips are excluded. The centroids are written to ``target``.
    """
    shares_expr = f"transform(sequence(0, {_HOURS_PER_DAY - 1}), hour -> coalesce(by_hour[hour], 0) / trips)"
    profiles = checkpoint(
        read_trips(spark, data_dir, ["pickup_location_id", "pickup_time"])
        .filter("pickup_time IS NOT NULL")
        .selectExpr("pickup_location_id AS locationid", "hour(pickup_time) AS hour")
        .groupBy("locationid", "hour")
        .count()
        .join(read_zones(spark, data_dir), "locationid")
        .groupBy("locationid")
        .agg(
            F.sum("count").alias("trips"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
        )
        .filter(F.col("trips") >= min_trips)
        .selectExpr("locationid", "trips", f"{shares_expr} AS vector")
    )
    assignments, centroids = k_means(profiles, _HOURS_PER_DAY, kinds)
    target = target or make_unique_path(spark, "zone-kinds")
    write_table(
        literal_frame(spark, enumerate(centroids), CENTROIDS_SCHEMA).coalesce(1), target
    )
    return assignments.drop("vector")
