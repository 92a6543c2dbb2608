"""Audits of trips with no match in the zone table, and of the bases that report them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.money import from_cents, sum_cents
from ridemill.operators.frames import explode_variants
from ridemill.operators.zones import join_zones
from ridemill.schemas import ROUTE_COLUMNS
from ridemill.services import FHV
from ridemill.sources.warehouse import (
    read_raw_trips,
    read_trips,
    read_zone_lookup,
    read_zones,
)


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips and revenue for null or unmatched location IDs, and zones with no pickups.

    Zone-level reports exclude trips whose location is ``missing`` or ``unlisted``; ``lost_paid`` is
    their revenue. A location in the zone table where no trip starts is flagged ``no_pickups``.
    """
    pickup, dropoff = map(F.col, ROUTE_COLUMNS)
    endpoints_df = read_trips(spark, data_dir, [*ROUTE_COLUMNS, "total_amount"]).select(
        explode_variants(
            {"id": pickup, "starts": F.lit(True), "paid": F.col("total_amount")},
            {"id": dropoff, "starts": F.lit(False), "paid": F.lit(0.0)},
        )
    )
    location_totals_df = endpoints_df.groupBy("id").agg(
        F.count_if("starts").alias("pickups"),
        F.count_if(~F.col("starts")).alias("dropoffs"),
        from_cents(sum_cents("paid")).alias("lost_paid"),
    )
    problem = F.when(
        F.isnull("locationid"), F.when(F.isnull("id"), "missing").otherwise("unlisted")
    ).when(F.col("pickups") == 0, "no_pickups")
    return (
        location_totals_df.join(
            read_zones(spark, data_dir), F.expr("id = locationid"), "full"
        )
        .fillna(0, ["pickups", "dropoffs", "lost_paid"])
        .select(
            F.coalesce("id", "locationid").alias("location_id"),
            problem.alias("problem"),
            "pickups",
            "dropoffs",
            "lost_paid",
        )
        .filter("problem IS NOT NULL")
    )


def fhv_base_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location completeness and the number of other affiliated bases per dispatching base.

    Base codes are trimmed and upper-cased before comparison; blank codes are treated as null.
    """
    base_columns = {
        "base": "dispatching_base_num",
        "affiliate": "affiliated_base_number",
    }
    trips_df = read_raw_trips(
        spark, data_dir, [*base_columns.values(), *ROUTE_COLUMNS], [FHV]
    )
    affiliate_counts_df = (
        join_zones(trips_df, read_zone_lookup(spark, data_dir), "pickup", "dropoff")
        .groupBy(
            *(
                F.nullif(F.upper(F.trim(raw_name)), F.lit("")).alias(name)
                for name, raw_name in base_columns.items()
            )
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.isnull("pickup_listed")).alias("no_pickup_zone"),
            F.count_if(F.isnull("dropoff_listed")).alias("no_dropoff_zone"),
            F.count_if(F.col("pickup_listed") & F.col("dropoff_listed")).alias(
                "located"
            ),
        )
    )
    return affiliate_counts_df.groupBy("base").agg(
        F.sum("trips").alias("trips"),
        F.sum("no_pickup_zone").alias("no_pickup_zone"),
        F.sum("no_dropoff_zone").alias("no_dropoff_zone"),
        (F.sum("located") / F.sum("trips")).alias("located_share"),
        F.count(F.nullif("affiliate", "base")).alias("affiliates"),
    )
