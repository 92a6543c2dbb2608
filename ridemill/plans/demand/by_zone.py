"""Ride counts by zone. Trips are aggregated per location before joining the zone lookup."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import in_year
from ridemill.functions.labels import calendar_season, day_period
from ridemill.functions.money import sum_or_zero
from ridemill.operators.ranking import rank_by
from ridemill.operators.trips import count_per_service, explode_trip_ends
from ridemill.schemas import ROUTE_COLUMNS, TIME_COLUMNS
from ridemill.services import DEFAULT_YEAR, SERVICE_NAMES
from ridemill.sources.warehouse import read_trips, read_zones


def _read_pickups(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    trips = read_trips(spark, data_dir, ["pickup_location_id", *columns])
    return trips.withColumnRenamed("pickup_location_id", "locationid")


def pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all zone names by pickups, with per-service counts and the leading service.

    Locations with identical names are grouped together, and zones without pickups are included.
    Ties for the leading service go to yellow, then green.
    """
    by_location = _read_pickups(spark, data_dir).groupBy("locationid")
    counts = by_location.agg(*count_per_service(), F.count("*").alias("rides"))
    max_rides = F.nullif(F.greatest(*SERVICE_NAMES), F.lit(0))
    top_service = F.coalesce(
        *(F.when(F.col(name) == max_rides, name) for name in SERVICE_NAMES)
    )
    return (
        read_zones(spark, data_dir)
        .join(counts, "locationid", "left")
        .groupBy("zone_name")
        .agg(*(sum_or_zero(name).alias(name) for name in (*SERVICE_NAMES, "rides")))
        .withColumns({"leading_service": top_service, "rides_rank": rank_by("rides")})
    )


def top_zones_by_season_period(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the busiest pickup zones per calendar season and period of the day, including ties.

    Every zone whose rank is at most ``top`` is returned, so ties can yield more than ``top`` zones.
    """
    return (
        _read_pickups(spark, data_dir, "pickup_time")
        .filter("pickup_time IS NOT NULL")
        .groupBy(
            calendar_season("pickup_time").alias("season"),
            day_period("pickup_time").alias("pickup_period"),
            "locationid",
        )
        .count()
        .join(read_zones(spark, data_dir), "locationid")
        .groupBy("season", "pickup_period", "zone_name")
        .agg(F.sum("count").alias("rides"))
        .withColumn("rides_rank", rank_by("rides", "season", "pickup_period"))
        .filter(F.col("rides_rank") <= top)
    )


def monthly_zone_growth(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute a year's monthly pickups, growth and rank for each location in the zone lookup.

    ``growth`` is month over month, and null if the previous month had no rides. ``rank_gain`` is
    the improvement in rank since the previous month.
    """
    counts = (
        _read_pickups(spark, data_dir, "pickup_time")
        .filter(in_year("pickup_time", year))
        .groupBy("locationid", F.month("pickup_time").alias("pickup_month"))
        .agg(F.count("*").alias("rides"))
    )
    month_grid = read_zones(spark, data_dir).selectExpr(
        "locationid", "explode(sequence(1, 12)) AS pickup_month"
    )
    window = Window.partitionBy("locationid").orderBy("pickup_month")
    previous_rides = F.lag("rides").over(window)
    return (
        month_grid.join(counts, month_grid.columns, "left")
        .fillna(0, ["rides"])
        .withColumn("rides_rank", rank_by("rides", "pickup_month"))
        .select(
            *month_grid.columns,
            "rides",
            F.try_divide(F.col("rides") - previous_rides, previous_rides).alias(
                "growth"
            ),
            "rides_rank",
            (F.lag("rides_rank").over(window) - F.col("rides_rank")).alias("rank_gain"),
        )
    )


def zone_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net vehicle inflow (dropoffs minus pickups) per location and day.

    Pickups and dropoffs count on their own dates. ``running_net`` is the location's running total.
    """
    window = Window.partitionBy("location_id").orderBy("trip_date")
    return (
        explode_trip_ends(read_trips(spark, data_dir, [*TIME_COLUMNS, *ROUTE_COLUMNS]))
        .groupBy("location_id", F.to_date("time").alias("trip_date"))
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))
        .withColumn("running_net", F.sum("net_arrivals").over(window))
    )
