"""Streaming aggregations of trip counts and amounts that accept arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import MINUTE
from ridemill.functions.labels import calendar_labels
from ridemill.functions.money import from_cents, sum_cents
from ridemill.operators.cleaning import trip_records
from ridemill.operators.ranking import count_labels, rank_by
from ridemill.operators.repeats import digest_records, find_new_records
from ridemill.operators.spells import merge_slots_into_sessions, summarise_slots
from ridemill.operators.trips import count_per_service
from ridemill.operators.zones import join_zones
from ridemill.schemas import LONG, STRING, build_schema
from ridemill.services import METERED_SERVICES, SERVICES, SERVICE_NAMES, YELLOW, Service
from ridemill.sources.files import join_path
from ridemill.sources.versioned import ScopedLog, VersionedTable
from ridemill.sources.warehouse import read_zone_lookup
from ridemill.sources.workspace import make_unique_path
from ridemill.streaming.runtime import (
    process_available_batches,
    upsert_streaming_aggregate,
    stream_services,
)

_LABEL_COUNTS_SCHEMA = build_schema(question=STRING, label=STRING, rides=LONG)


def stream_combined_label_counts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ride counts per calendar season, period and weekday, and flag the top labels.

    Rows are deduplicated within each source file, even across batches. To support this, a digest of
    each trip is stored and read back only by batches with more rows from the same file.
    """
    target = target or make_unique_path(spark, "label-counts")

    def compute_digests(raw_df: DataFrame, service: Service) -> DataFrame:
        dated_records = trip_records(raw_df, service).filter("pickup_time IS NOT NULL")
        return digest_records(dated_records, ["source_file", "pickup_time"])

    records = stream_services(
        spark, data_dir, compute_digests, SERVICES, files_per_batch
    )
    partition_key = F.xxhash64("source_file")
    digest_log = ScopedLog(
        spark,
        join_path(target, "counted"),
        records.schema,
        "source_file",
        partition_key,
    )
    counts_table = VersionedTable(
        spark, join_path(target, "table"), _LABEL_COUNTS_SCHEMA
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        digest_log.write(
            find_new_records(batch_df, digest_log.read_for(batch_df)), batch_id
        )
        new_counts = count_labels(
            digest_log.read(start=batch_id), calendar_labels("pickup_time")
        )
        combined_counts = new_counts.toDF(*_LABEL_COUNTS_SCHEMA.names).unionByName(
            counts_table.latest()
        )
        counts_table.write(
            combined_counts.groupBy("question", "label").agg(
                F.sum("rides").alias("rides")
            ),
            batch_id,
        )

    process_available_batches(records, update_counts, target)
    return counts_table.latest().withColumn("is_top", rank_by("rides", "question") == 1)


def stream_hourly_zone_pickups(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count each service's pickups per clock hour and location, including duplicates.

    A late row updates the stored count for its hour, no matter how late it arrives.
    """
    hourly_counts = (
        stream_services(spark, data_dir, trip_records, SERVICES, files_per_batch)
        .groupBy(F.window("pickup_time", "1 hour"), "pickup_location_id")
        .agg(*count_per_service())
        .selectExpr(
            "window.start AS hour_start",
            "pickup_location_id AS location_id",
            *SERVICE_NAMES
        )
    )
    target = target or make_unique_path(spark, "hourly-pickups")
    return upsert_streaming_aggregate(
        hourly_counts, ["hour_start", "location_id"], target
    )


def stream_sliding_borough_paid(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sum the amount paid per pickup borough over one-hour windows that slide every 15 minutes.

    Each record, including duplicates, counts in four windows. A batch writes only the windows it
    changed.
    """
    records = stream_services(
        spark, data_dir, trip_records, METERED_SERVICES, files_per_batch
    )
    window_totals = (
        join_zones(records, read_zone_lookup(spark, data_dir), "pickup", how="inner")
        .groupBy(F.window("pickup_time", "60 minutes", "15 minutes"), "pickup_borough")
        .agg(
            F.count("*").alias("trips"),
            from_cents(sum_cents("total_amount")).alias("paid"),
        )
        .selectExpr(
            "window.start AS window_start", "pickup_borough AS borough", "trips", "paid"
        )
    )
    target = target or make_unique_path(spark, "borough-paid")
    return upsert_streaming_aggregate(
        window_totals, ["window_start", "borough"], target
    )


def stream_zone_leaderboard(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running totals and the latest trip per pickup location, ranked by amount paid.

    Only changed locations are upserted. One update can affect every rank, so ranks are computed
    at read time rather than stored.
    """
    latest_trip = F.max(
        F.when(F.isnotnull("pickup_time"), F.struct("pickup_time", "fare"))
    )
    totals = (
        stream_services(
            spark, data_dir, trip_records, METERED_SERVICES, files_per_batch
        )
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(
            F.count("*").alias("trips"),
            from_cents(sum_cents("total_amount")).alias("paid"),
            latest_trip["pickup_time"].alias("last_pickup"),
            latest_trip["fare"].alias("last_fare"),
        )
    )
    stored_totals = upsert_streaming_aggregate(
        totals, ["location_id"], target or make_unique_path(spark, "leaderboard")
    )
    return stored_totals.withColumn("paid_rank", rank_by(F.round("paid", 2)))


def stream_zone_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group each location's yellow pickups into sessions separated by gaps of over 15 minutes.

    The stream maintains one aggregate per location and 15-minute slot, and slots are merged into
    sessions at read time. A late row that bridges two sessions therefore updates only one stored
    row, and a continuously active location does not produce a single ever-growing state entry.
    """
    session_gap = 15 * MINUTE
    group_keys = ["location_id"]
    pickups = (
        stream_services(spark, data_dir, trip_records, [YELLOW], files_per_batch)
        .withColumnRenamed("pickup_location_id", "location_id")
        .filter("location_id IS NOT NULL")
    )
    slots = summarise_slots(
        pickups, group_keys, session_gap, paid=sum_cents("total_amount")
    )
    stored_slots = upsert_streaming_aggregate(
        slots, [*group_keys, "slot"], target or make_unique_path(spark, "sessions")
    )
    return merge_slots_into_sessions(stored_slots, group_keys, session_gap).withColumn(
        "paid", from_cents("paid")
    )
