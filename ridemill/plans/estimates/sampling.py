"""Weighted stratified sampling of trips for previews and quick estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import in_year
from ridemill.functions.hashing import hash_columns
from ridemill.operators.cleaning import trip_records
from ridemill.operators.frames import broadcast_if_small, shared
from ridemill.operators.repeats import DIGEST_COLUMNS, digest_records
from ridemill.operators.sampling import sample_bottom_k
from ridemill.services import DEFAULT_YEAR, SERVICES, Service
from ridemill.sources.raw import read_services

_STRATUM_COLUMNS = ["service", "pickup_month"]
_OUTPUT_COLUMNS = ["pickup_time", "dropoff_time", "pickup_location_id", "total_amount"]


def sample_trips_by_stratum(
    spark: SparkSession,
    data_dir: str,
    size: int = 200,
    seed: int = 0,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Sample up to ``size`` trips per service and month, each with its sampling ``weight``.

    Uses bottom-k sampling on a hash of all of a trip's values, so the result is deterministic for
    the same data and seed, regardless of row order.
    """

    def prepare_candidates(raw_df: DataFrame, service: Service) -> DataFrame:
        records = trip_records(raw_df, service).filter(in_year("pickup_time", year))
        sampling_key = hash_columns(*DIGEST_COLUMNS, seed=seed) / 2.0**64 + 0.5
        return (
            digest_records(records, _OUTPUT_COLUMNS)
            .distinct()
            .withColumn("lot", sampling_key)
            .drop(*DIGEST_COLUMNS)
        )

    trips = read_services(spark, data_dir, prepare_candidates)
    trips = shared(trips.withColumn("pickup_month", F.month("pickup_time")))
    stratum_counts = trips.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_trips")
    )
    trips_with_counts = trips.join(
        broadcast_if_small(stratum_counts, len(SERVICES) * 12), _STRATUM_COLUMNS
    )
    weight = F.col("stratum_trips") / F.least("stratum_trips", F.lit(size))
    return sample_bottom_k(
        trips_with_counts, _STRATUM_COLUMNS, "stratum_trips", size
    ).select(
        *_STRATUM_COLUMNS, *_OUTPUT_COLUMNS, "stratum_trips", weight.alias("weight")
    )
