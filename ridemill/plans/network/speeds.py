"""Traffic speed statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import trip_duration_seconds
from ridemill.functions.labels import day_period
from ridemill.operators.clipping import sigma_clip
from ridemill.schemas import TIME_COLUMNS
from ridemill.services import METERED_SERVICES
from ridemill.sources.warehouse import read_trips


def clip_speed_outliers(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Compute sigma-clipped speed statistics, in mph, per metered service and period of the day.

    A few invalid distances or timestamps would dominate a plain mean, so trips more than ``sigmas``
    standard deviations from the mean are removed iteratively until no outliers remain.
    """
    speeds = (
        read_trips(spark, data_dir, [*TIME_COLUMNS, "distance"], METERED_SERVICES)
        .filter("dropoff_time > pickup_time")
        .select(
            "service",
            day_period("pickup_time").alias("pickup_period"),
            (F.col("distance") / (trip_duration_seconds() / 3600)).alias("speed"),
        )
    )
    return sigma_clip(
        speeds, ["service", "pickup_period"], "speed", sigmas
    ).withColumnsRenamed(
        {
            "size": "trips",
            "cuts": "rounds",
            "mean": "mean_speed",
            "low": "min_speed",
            "high": "max_speed",
        }
    )
