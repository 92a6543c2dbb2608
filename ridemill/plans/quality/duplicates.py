"""Detection of cross-file duplicates and near-duplicates that per-file deduplication misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import SECOND
from ridemill.operators.cleaning import normalise, restore_raw_names
from ridemill.operators.frames import broadcast_if_small, literal_frame
from ridemill.operators.spells import merge_slots_into_sessions, summarise_slots
from ridemill.schemas import INT, ROUTE_COLUMNS, STRING, TIME_COLUMNS, build_schema
from ridemill.services import METERED_SERVICES, Service
from ridemill.sources.raw import write_per_service
from ridemill.sources.tables import write_table
from ridemill.sources.warehouse import read_trips
from ridemill.sources.workspace import make_unique_path

# Columns on which a resubmitted trip matches the original.
_RETRY_KEY = ("vendor_id", *ROUTE_COLUMNS, "distance", "fare")
_FILES_PER_MASK = 64
_FILE_INDEX_SCHEMA = build_schema(file_number=INT, source_file=STRING)


def deduplicate_across_files(raw: DataFrame, service: Service) -> DataFrame:
    """Return distinct records with their ``first_file`` by name and counts of ``files`` and ``copies``.

    A distinct count of files would shuffle all records twice. Instead, each file is indexed and
    sets one bit in a bitmask, so a second shuffle is needed only if the files overflow one mask.
    """
    file_names = sorted(
        name for (name,) in raw.select("source_file").distinct().collect()
    )
    file_index_df = literal_frame(
        raw.sparkSession, enumerate(file_names), _FILE_INDEX_SCHEMA
    )
    file_index_df = broadcast_if_small(file_index_df, len(file_names))
    records_df = normalise(raw, service)
    data_columns = records_df.drop("source_file").columns
    bitmask = f"bit_or(shiftleft(1L, file_number % {_FILES_PER_MASK}))"
    first_file_number = F.min("file_number").alias("file_number")
    deduplicated_df = (
        records_df.join(file_index_df, "source_file")
        .groupBy(*data_columns, F.expr(f"file_number div {_FILES_PER_MASK}"))
        .agg(
            first_file_number,
            F.expr(f"bigint(bit_count({bitmask})) AS files"),
            F.count("*").alias("copies"),
        )
    )
    if len(file_names) > _FILES_PER_MASK:
        totals = (F.sum(name).alias(name) for name in ("files", "copies"))
        deduplicated_df = deduplicated_df.groupBy(*data_columns).agg(
            first_file_number, *totals
        )
    joined_df = deduplicated_df.join(file_index_df, "file_number")
    return joined_df.selectExpr(
        *data_columns, "source_file AS first_file", "files", "copies"
    )


def _write_records(raw: DataFrame, service: Service, folder: str) -> DataFrame:
    records_df = restore_raw_names(deduplicate_across_files(raw, service), service)
    return normalise(write_table(records_df, folder), service)


def dedupe_across_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate records across all files of a service and report each record's provenance.

    Writes one table per service with all raw columns, and returns their main columns.
    """
    target = target or make_unique_path(spark, "records")
    return write_per_service(spark, data_dir, target, _write_records).select(
        "service", *TIME_COLUMNS, *ROUTE_COLUMNS, "first_file", "files", "copies"
    )


def group_near_duplicate_trips(
    spark: SparkSession, data_dir: str, max_gap_seconds: int = 60
) -> DataFrame:
    """Find groups of metered trips that are likely resubmissions of the same trip.

    Trips with the same vendor, route, distance and fare are sessionised, allowing at most
    ``max_gap_seconds`` between consecutive pickups. This avoids pairwise comparison.
    """
    trips_df = read_trips(
        spark, data_dir, [*_RETRY_KEY, "pickup_time"], METERED_SERVICES
    )
    keys = ["service", *_RETRY_KEY]
    max_gap = max_gap_seconds * SECOND
    return merge_slots_into_sessions(
        summarise_slots(trips_df, keys, max_gap), keys, max_gap
    ).filter("trips > 1")
