"""Single-pass statistics on raw records that shuffle only small partial aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import in_year
from ridemill.functions.hashing import hash_columns
from ridemill.operators.cleaning import normalise, trip_records
from ridemill.operators.trips import has_route
from ridemill.schemas import ROUTE_COLUMNS
from ridemill.services import DEFAULT_YEAR, METERED_SERVICES, Service
from ridemill.sources.raw import read_services
from ridemill.sources.tables import write_table
from ridemill.sources.workspace import make_unique_path

# 2**14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_sketches(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count ``raw_rows`` and build ``records`` and ``routes`` HLL sketches per service and day."""

    def hash_records(raw_df: DataFrame, service: Service) -> DataFrame:
        records = (
            normalise(raw_df, service)
            .drop("source_file")
            .filter(in_year("pickup_time", year))
        )
        return records.select(
            F.to_date("pickup_time").alias("pickup_date"),
            hash_columns(*records.columns).alias("record"),
            F.when(has_route(), hash_columns(*ROUTE_COLUMNS)).alias("route"),
        )

    return (
        read_services(spark, data_dir, hash_records)
        .groupBy("service", "pickup_date")
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg("record", _SKETCH_BITS).alias("records"),
            F.hll_sketch_agg("route", _SKETCH_BITS).alias("routes"),
        )
    )


def merge_daily_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge a year's sketches into estimates per service and month; month 0 is the full year."""
    rollup_months = F.explode(F.array(F.month("pickup_date"), F.lit(0)))
    return (
        daily_sketches.withColumn("pickup_month", rollup_months)
        .groupBy("service", "pickup_month")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("records")).alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes"),
        )
    )


def approx_distinct_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Estimate distinct records and routes per month and year to assess duplicates before a load.

    Writes HyperLogLog sketches per service and day, then computes the estimates from those alone.
    """
    daily_sketches = build_daily_sketches(spark, data_dir, year)
    return merge_daily_sketches(
        write_table(daily_sketches, target or make_unique_path(spark, "daily-sketches"))
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the fare per service and pickup location.

    Skips deduplication to avoid shuffling records. Each estimate is an observed fare, and the
    count, minimum and maximum are exact.
    """
    quantiles = F.percentile_approx(
        "fare", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_services(spark, data_dir, trip_records, METERED_SERVICES)
        .groupBy("service", F.col("pickup_location_id").alias("location_id"))
        .agg(
            F.count("*").alias("trips"),
            F.min("fare").alias("min_fare"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
            F.max("fare").alias("max_fare"),
        )
    )


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find routes that account for at least ``min_share`` of raw records with both locations.

    Route cardinality is low enough for each task to pre-aggregate all routes before the shuffle.
    That costs no more than a frequency sketch would, so the estimates are exact counts.
    """
    route_counts = (
        read_services(spark, data_dir, normalise)
        .filter(has_route())
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("estimated_rows"))
    )
    total_rows = route_counts.select(F.sum("estimated_rows")).scalar()
    return route_counts.withColumn("total_rows", total_rows).filter(
        F.col("estimated_rows") >= min_share * F.col("total_rows")
    )
