"""Meter tariff estimation by linear regression on observed fares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import in_year, trip_duration_seconds
from ridemill.operators.regression import fit_planes
from ridemill.schemas import TIME_COLUMNS
from ridemill.services import DEFAULT_YEAR, METERED_SERVICES
from ridemill.sources.warehouse import read_raw_trips

# Standard-rate trips with a plausible duration, distance and fare.
_STANDARD_TRIP_FILTER = (
    "rate_code_id = 1 AND minutes BETWEEN 1 AND 180 AND distance <= 100 AND fare <= 300"
)


def fit_fare_tariff(
    spark: SparkSession, data_dir: str, min_trips: int = 10, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Estimate the standard base fare, per-mile rate and per-minute rate per service and month.

    Uses only trips whose raw record has the standard rate code, excluding those whose code would
    be imputed during a load. The coefficients are null where the regression is underdetermined.
    """
    trips = (
        read_raw_trips(
            spark,
            data_dir,
            [*TIME_COLUMNS, "rate_code_id", "distance", "fare"],
            METERED_SERVICES,
        )
        .filter(in_year("pickup_time", year))
        .withColumns(
            {
                "pickup_month": F.month("pickup_time"),
                "minutes": trip_duration_seconds() / 60,
            }
        )
        .filter(_STANDARD_TRIP_FILTER)
    )
    group_columns = ["service", "pickup_month"]
    return (
        fit_planes(trips, group_columns, "distance", "minutes", "fare")
        .toDF(*group_columns, "trips", "base_fare", "per_mile", "per_minute", "rmse")
        .filter(F.col("trips") >= min_trips)
    )
