"""Revenue and tip reports by location and payment type. Only metered services report amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.functions.labels import METERED_LABELS, stored_period
from ridemill.functions.money import to_cents, from_cents, sum_cents, sum_or_zero
from ridemill.operators.frames import union_all
from ridemill.operators.ranking import rank_by
from ridemill.services import METERED_SERVICES
from ridemill.sources.warehouse import read_trips, read_zones


def _aggregate_revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by service and pickup location, then inner join the zones.

    ``priced`` counts trips with a non-null total, and ``cents`` sums those totals.
    """
    return (
        read_trips(
            spark, data_dir, ["pickup_location_id", "total_amount"], METERED_SERVICES
        )
        .groupBy("service", F.col("pickup_location_id").alias("locationid"))
        .agg(
            F.count("*").alias("trips"),
            F.count("total_amount").alias("priced"),
            sum_cents("total_amount").alias("cents"),
        )
        .join(read_zones(spark, data_dir), "locationid")
    )


def paid_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by yellow and green trip revenue, counting each trip once.

    Locations with identical zone names are grouped together, and trips with no matching zone are
    excluded. ``mean_paid`` ignores trips with a null total.
    """
    service_revenue_cols = {
        f"{service.name}_paid": F.when(F.col("service") == service.name, F.col("cents"))
        for service in METERED_SERVICES
    }
    return (
        _aggregate_revenue_by_location(spark, data_dir)
        .groupBy("zone_name")
        .agg(
            F.sum("trips").alias("trips"),
            *(
                from_cents(sum_or_zero(revenue)).alias(name)
                for name, revenue in service_revenue_cols.items()
            ),
            from_cents(F.sum("cents")).alias("total_paid"),
            from_cents(F.try_divide(F.sum("cents"), F.sum("priced"))).alias(
                "mean_paid"
            ),
        )
        .withColumn("paid_rank", rank_by(F.round("total_paid", 2)))
    )


def paid_rollup_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and revenue by zone, borough and city, with each area's share of its parent.

    ``area_level`` distinguishes subtotals from zones or boroughs with a null name. Trips with no
    matching zone are excluded.
    """
    zero_row_df = spark.sql("SELECT 0L AS trips, 0D AS cents")
    depth = F.lit(2) - F.grouping("borough") - F.grouping("zone_name")
    # Add a zero row so that the rollup returns a city total even when there are no trips.
    rollup_df = (
        union_all([_aggregate_revenue_by_location(spark, data_dir), zero_row_df])
        .rollup("borough", "zone_name")
        .agg(
            depth.alias("depth"),
            F.sum("trips").alias("trips"),
            F.sum("cents").alias("cents"),
        )
        .filter("trips > 0 OR depth = 0")
    )
    city_total = F.max(F.when(F.col("depth") == 0, F.col("cents"))).over(
        Window.partitionBy()
    )
    borough_total = F.max(F.when(F.col("depth") == 1, F.col("cents"))).over(
        Window.partitionBy("borough")
    )
    parent_total = F.when(F.col("depth") == 1, city_total).when(
        F.col("depth") == 2, borough_total
    )
    return rollup_df.select(
        F.get(F.lit(["city", "borough", "zone"]), "depth").alias("area_level"),
        "borough",
        "zone_name",
        "trips",
        from_cents("cents").alias("paid"),
        F.try_divide("cents", parent_total).alias("share"),
    )


def tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tip counts and amounts by service, payment type and period of the day.

    ``tip_rate`` is total tips divided by the total fare of trips with a non-null tip.
    """
    period = stored_period(METERED_LABELS, "pickup_time")
    fares_with_known_tip = F.sum(F.when(F.isnotnull("tip"), to_cents("fare")))
    return (
        read_trips(
            spark,
            data_dir,
            ["payment_type", "pickup_time", "fare", "tip"],
            METERED_SERVICES,
        )
        .groupBy("service", "payment_type", period.alias("pickup_period"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("tip") > 0).alias("tipped"),
            from_cents(sum_cents("tip")).alias("tips"),
            F.try_divide(sum_cents("tip"), fares_with_known_tip).alias("tip_rate"),
        )
    )
