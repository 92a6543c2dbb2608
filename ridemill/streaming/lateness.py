"""Route late, future-dated and undated trips away from the live reporting table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.operators.cleaning import normalise
from ridemill.operators.frames import broadcast_if_small, union_all
from ridemill.schemas import BUCKET_LISTING_SCHEMA, STRING, TIMESTAMP_NTZ, build_schema
from ridemill.services import YELLOW
from ridemill.sources.files import join_path
from ridemill.sources.raw import read_bucket_listing, read_raw
from ridemill.sources.versioned import VersionedTable
from ridemill.sources.workspace import make_unique_path
from ridemill.streaming.runtime import (
    process_available_batches,
    fill_source_file_from_path,
    stream_raw,
)

LATENESS_STATUSES = ("on_time", "late", "future", "undated")
_ARRIVALS_SCHEMA = build_schema(
    BUCKET_LISTING_SCHEMA,
    path=STRING,
    latest_pickup=TIMESTAMP_NTZ,
    cutoff=TIMESTAMP_NTZ,
)


def _normalise_with_path(raw_df: DataFrame) -> DataFrame:
    return normalise(raw_df.withColumn("path", F.col("_metadata.file_path")), YELLOW)


def _compute_file_arrivals(
    records: DataFrame,
    listing: DataFrame,
    previous_arrivals: DataFrame,
    delay_days: int,
) -> DataFrame:
    """Return one row per new file with its arrival time, latest valid pickup and lateness cutoff."""
    valid_pickup_time = F.expr("if(pickup_time > arrived_at, NULL, pickup_time)")
    new_arrivals = (
        records.join(listing, "source_file", "left")
        .groupBy("source_file", "path", "arrived_at")
        .agg(
            F.max(valid_pickup_time).alias("latest_pickup"), F.lit(True).alias("is_new")
        )
    )
    arrival_rank = F.dense_rank().over(Window.orderBy(F.asc_nulls_last("arrived_at")))
    preceding_window = Window.orderBy("turn").rangeBetween(
        Window.unboundedPreceding, -1
    )
    cutoff = F.max("latest_pickup").over(preceding_window) - F.expr(
        f"INTERVAL {delay_days:d} DAYS"
    )
    return (
        union_all([new_arrivals, previous_arrivals])
        .withColumn("turn", arrival_rank)
        .withColumn("cutoff", cutoff)
        .filter("is_new")
    )


def stream_split_late_trips(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    allowed_delay_days: int = 7,
) -> DataFrame:
    """Process yellow files in arrival order and quarantine late, future-dated and undated rows.

    A file's cutoff is ``allowed_delay_days`` before the latest pickup in files that arrived before
    it. A pickup after its own file's arrival is future-dated and does not advance any cutoff.
    Arrival order comes from the bucket listing, with unlisted files last. Cutoffs are computed for
    all files in the directory before their rows are classified, so results do not depend on batch
    size or order. Rows are written to the ``on_time`` table, or to ``set_aside`` with a ``reason``.
    Returns each file's cutoff and row count per status.

    Statuses are final: adding a file out of order does not reclassify files already processed.
    """
    target = target or make_unique_path(spark, "late-trips")
    stream = _normalise_with_path(stream_raw(spark, data_dir, YELLOW, files_per_batch))
    schema = stream.drop("path").schema
    arrivals_table = VersionedTable(
        spark, join_path(target, "arrivals"), _ARRIVALS_SCHEMA
    )
    on_time_table = VersionedTable(spark, join_path(target, "on_time"), schema)
    quarantine_table = VersionedTable(
        spark, join_path(target, "set_aside"), build_schema(schema, reason=STRING)
    )
    pickup_time = F.col("pickup_time")
    reason = (
        F.when(pickup_time.isNull(), "undated")
        .when(pickup_time > F.col("arrived_at"), "future")
        .when(pickup_time < F.col("cutoff"), "late")
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        listing = read_bucket_listing(spark, data_dir)
        listing = broadcast_if_small(listing, listing.count())
        previous_arrivals = arrivals_table.read(stop=batch_id)
        known_paths = [
            path for (path,) in previous_arrivals.select("path").distinct().collect()
        ]
        available_records = _normalise_with_path(
            fill_source_file_from_path(read_raw(spark, data_dir, YELLOW))
        )
        new_records = available_records.filter(~F.col("path").isin(known_paths))
        arrivals_table.write(
            _compute_file_arrivals(
                new_records, listing, previous_arrivals, allowed_delay_days
            ),
            batch_id,
        )
        arrivals = arrivals_table.read()
        classified_df = batch_df.join(
            broadcast_if_small(arrivals, arrivals.count()), ["source_file", "path"]
        )
        classified_df = classified_df.withColumn("reason", reason)
        on_time_table.write(classified_df.filter("reason IS NULL"), batch_id)
        quarantine_table.write(classified_df.filter("reason IS NOT NULL"), batch_id)

    process_available_batches(stream, route_batch, target)
    status_counts = (
        union_all(
            [
                on_time_table.read().withColumn("reason", F.lit("on_time")),
                quarantine_table.read(),
            ]
        )
        .groupBy("source_file")
        .agg(
            *(
                F.count_if(F.col("reason") == status).alias(status)
                for status in LATENESS_STATUSES
            )
        )
    )
    cutoffs = (
        arrivals_table.read()
        .groupBy("source_file")
        .agg(F.max("cutoff").alias("cutoff"))
    )
    return cutoffs.join(status_counts, "source_file")
