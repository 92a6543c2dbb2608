"""Pickup demand forecasting per location, day and period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import date_range, in_year
from ridemill.functions.labels import DAY_PERIODS, day_period
from ridemill.plans.models.training import make_evaluator, publish_predictions
from ridemill.services import DEFAULT_YEAR
from ridemill.sources.warehouse import read_trips, read_zones
from ridemill.sources.workspace import checkpoint, make_unique_path

_FORECAST_KEY = ["locationid", "pickup_date", "pickup_period"]
_SEASONALITY_KEY = ["weekday", "pickup_period"]
# Half-life of the exponential decay used to estimate a location's daily level.
_HALF_LIFE_DAYS = 60
# Prior strength: at this many trips, local and citywide weekly seasonality have equal weight.
_PRIOR_TRIPS = 60


def forecast_rides(
    history: DataFrame, forecast_grid: DataFrame, start: date, end: date
) -> DataFrame:
    """Add a ``forecast`` and a flat ``baseline`` to each location, date and period in the grid.

    ``history`` holds ``rides`` at the same grain from ``start`` (inclusive) to ``end`` (exclusive).
    The forecast is a location's exponentially weighted daily level times its seasonal factor for
    the weekday and period. The baseline is its historical mean over all days and periods.
    """
    num_days = (end - start).days
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    weight = F.pow(F.lit(decay), F.datediff(F.lit(end), "pickup_date"))
    total_weight = sum(decay**age for age in range(1, num_days + 1))
    weekday = F.dayofweek("pickup_date").alias("weekday")

    location_stats = history.groupBy("locationid").agg(
        F.sum("rides").alias("past_rides"),
        (F.sum(weight * F.col("rides")) / total_weight).alias("daily_level"),
    )
    slot_counts = history.groupBy("locationid", weekday, "pickup_period").agg(
        F.sum("rides").alias("slot_rides")
    )
    city_seasonality = slot_counts.groupBy(*_SEASONALITY_KEY).agg(
        F.sum("slot_rides").alias("city_rides")
    )
    city_seasonality = city_seasonality.withColumn(
        "city_share",
        F.col("city_rides") / F.sum("city_rides").over(Window.partitionBy()),
    )
    smoothed_share = F.expr(
        f"(slot_rides + {_PRIOR_TRIPS} * city_share) / (past_rides + {_PRIOR_TRIPS})"
    )
    return (
        forecast_grid.select("*", weekday)
        .join(location_stats, "locationid", "left")
        .join(slot_counts, ["locationid", *_SEASONALITY_KEY], "left")
        .join(city_seasonality, _SEASONALITY_KEY, "left")
        .fillna(0, ["past_rides", "daily_level", "slot_rides", "city_share"])
        .select(
            *forecast_grid.columns,
            (7 * F.col("daily_level") * smoothed_share).alias("forecast"),
            (F.col("past_rides") / (num_days * len(DAY_PERIODS))).alias("baseline"),
        )
    )


def forecast_zone_demand(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Forecast December pickups for every location, day and period from the preceding months.

    Writes ``predictions`` and ``quality`` metrics, including a flat baseline, under ``target``.
    """
    history_start = date(year, 1, 1)
    forecast_start = date(year, 12, 1)
    locations = read_zones(spark, data_dir).select("locationid")
    ride_counts = checkpoint(
        read_trips(spark, data_dir, ["pickup_location_id", "pickup_time"])
        .filter(in_year("pickup_time", year))
        .groupBy(
            F.col("pickup_location_id").alias("locationid"),
            F.to_date("pickup_time").alias("pickup_date"),
            day_period("pickup_time").alias("pickup_period"),
        )
        .agg(F.count("*").alias("rides"))
        .join(locations, "locationid")
    )
    is_history = F.col("pickup_date") < F.lit(forecast_start)
    forecast_grid = (
        locations.withColumn(
            "pickup_date", F.explode(date_range(forecast_start, date(year, 12, 31)))
        )
        .withColumn(
            "pickup_period", F.explode(F.lit([label for _, _, label in DAY_PERIODS]))
        )
        .join(ride_counts.filter(~is_history), _FORECAST_KEY, "left")
        .fillna(0, ["rides"])
    )
    evaluator = make_evaluator(
        squared_error=F.sum(F.expr("pow(rides - forecast, 2)")),
        baseline_error=F.sum(F.expr("pow(rides - baseline, 2)")),
    )
    forecasts = forecast_rides(
        ride_counts.filter(is_history), forecast_grid, history_start, forecast_start
    )
    target = target or make_unique_path(spark, "forecast")
    return publish_predictions(forecasts, evaluator, target).drop("baseline")
