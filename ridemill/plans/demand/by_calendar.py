"""Ride counts by season, period of the day, weekday and date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import date_range, in_year
from ridemill.functions.labels import (
    calendar_season,
    canonical_period,
    day_period,
    weekday_name,
    weekday_name_from_number,
)
from ridemill.operators.frames import build_grid
from ridemill.operators.ranking import rank_by
from ridemill.operators.trips import count_per_service
from ridemill.services import DEFAULT_YEAR, SERVICE_NAMES
from ridemill.sources.tables import write_table
from ridemill.sources.warehouse import read_labelled_trips, read_trips
from ridemill.sources.workspace import make_unique_path


def _count_rides_by_labels(trips: DataFrame, *labels: Column | str) -> DataFrame:
    return trips.groupBy(*labels).agg(F.count("*").alias("rides"))


def rides_by_season_label(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count rides by stored season and calendar season, to show which ones are mislabelled.

    The two differ for trips that cross a season boundary, fall on a season's last day or lie in
    another year, and for fhv trips during most of the year.
    """
    return _count_rides_by_labels(
        read_labelled_trips(spark, data_dir, year),
        "service",
        F.col("season").alias("stored_season"),
        calendar_season("pickup_time").alias("calendar_season"),
    )


def rides_by_period_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each service's rides by stored pickup and dropoff period, with each pair's share.

    ``share`` is the fraction of the service's rides with the same pickup period, and so shows how
    many continue into the next period.
    """
    trips = read_labelled_trips(spark, data_dir)
    window = Window.partitionBy("service", "pickup_period")
    return _count_rides_by_labels(
        trips, "service", "pickup_period", "dropoff_period"
    ).withColumn("share", F.col("rides") / F.sum("rides").over(window))


def rides_by_canonical_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by normalised stored period, and flag the top period, including ties.

    Trips without a stored period are excluded; labels without a canonical spelling map to null.
    """
    trips = read_labelled_trips(spark, data_dir).filter("pickup_period IS NOT NULL")
    return (
        _count_rides_by_labels(trips, "pickup_period")
        .groupBy(canonical_period(F.col("pickup_period")).alias("pickup_period"))
        .agg(F.sum("rides").alias("rides"))
        .withColumn("is_top", rank_by("rides") == 1)
    )


def rides_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups for all 168 hours of the week, starting on Sunday, pivoted by service."""
    counts = (
        read_trips(spark, data_dir, ["pickup_time"])
        .filter("pickup_time IS NOT NULL")
        .groupBy(
            F.dayofweek("pickup_time").alias("weekday_number"),
            F.hour("pickup_time").alias("pickup_hour"),
        )
        .agg(*count_per_service(), F.count("*").alias("rides"))
    )
    week_grid = build_grid(
        spark,
        weekday_number=F.expr("sequence(1, 7)"),
        pickup_hour=F.expr("sequence(0, 23)"),
    )
    return (
        week_grid.withColumn("day_of_week", weekday_name_from_number("weekday_number"))
        .join(counts, week_grid.columns, "left")
        .fillna(0, [*SERVICE_NAMES, "rides"])
        .withColumn(
            "weekday_rides", F.sum("rides").over(Window.partitionBy("weekday_number"))
        )
    )


def demand_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a cube of ride counts by service, season, period and weekday, with all subtotals.

    Rolled-up dimensions are labelled ``all``; trips without a pickup time count as ``unknown``.
    Trips are aggregated once, and the sixteen grouping sets are derived from that small result.
    """
    dimensions = {
        "season": calendar_season("pickup_time"),
        "pickup_period": day_period("pickup_time"),
        "day_of_week": weekday_name("pickup_time"),
    }
    base_counts = _count_rides_by_labels(
        read_trips(spark, data_dir, ["pickup_time"]),
        "service",
        *(
            F.coalesce(label, F.lit("unknown")).alias(name)
            for name, label in dimensions.items()
        ),
    )
    cube = (
        base_counts.cube("service", *dimensions)
        .agg(F.sum("rides").alias("rides"))
        .fillna("all")
    )
    return write_table(cube, target or make_unique_path(spark, "demand-cube"))


def count_daily_rides(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Count a year's ``rides`` per ``service`` and ``pickup_date``, zero-filling missing dates."""
    trips = read_trips(spark, data_dir, ["pickup_time"]).filter(
        in_year("pickup_time", year)
    )
    counts = _count_rides_by_labels(
        trips, "service", F.to_date("pickup_time").alias("pickup_date")
    )
    date_grid = build_grid(
        spark,
        service=F.lit(list(SERVICE_NAMES)),
        pickup_date=date_range(date(year, 1, 1), date(year, 12, 31)),
    )
    return date_grid.join(counts, date_grid.columns, "left").fillna(0, ["rides"])


def daily_ride_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute daily rides per service, with a moving average, weekly change and running total.

    ``mean_7_days`` covers the day and up to six before it, ``week_change`` compares the day with
    the same weekday a week earlier, and ``year_to_date`` accumulates from January 1.
    """
    window = Window.partitionBy("service").orderBy("pickup_date")
    return count_daily_rides(spark, data_dir, year).withColumns(
        {
            "mean_7_days": F.avg("rides").over(window.rowsBetween(-6, 0)),
            "week_change": F.col("rides") - F.lag("rides", 7).over(window),
            "year_to_date": F.sum("rides").over(window),
        }
    )
