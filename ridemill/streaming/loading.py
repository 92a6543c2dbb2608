"""Streaming ingestion jobs that write each incoming record exactly once."""

from pyspark.sql import DataFrame, SparkSession

from ridemill.functions.clock import day_number
from ridemill.operators.cleaning import normalise
from ridemill.operators.repeats import find_new_records
from ridemill.schemas import DELIVERY_SCHEMA
from ridemill.services import DEFAULT_YEAR, FHV, YELLOW
from ridemill.sources.files import join_path, escape_glob
from ridemill.sources.landing import list_objects, open_objects
from ridemill.sources.raw import get_input_path
from ridemill.sources.tracked import TrackedTable
from ridemill.sources.workspace import make_unique_path
from ridemill.streaming.runtime import (
    process_available_batches,
    open_daily_log,
    stream_paths,
    stream_raw,
)


def stream_load_yellow_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load each yellow file once as it arrives, producing the same rows as the batch load.

    Each file is read with its own schema and cleaned as a whole, so all its rows must be in one
    micro-batch. The stream fails if ``files_per_batch`` splits a ``source_file`` across batches. As
    in any file stream, a file is ignored while its name starts with a dot or an underscore.
    """
    target = target or make_unique_path(spark, "yellow-stream")
    table = TrackedTable(spark, target, YELLOW, year)
    source_path = get_input_path(data_dir, YELLOW.raw_table)

    def load_batch(paths_df: DataFrame, _: int) -> None:
        patterns = [escape_glob(path) for (path,) in paths_df.collect()]
        landing = open_objects(
            spark, list_objects(spark, source_path, YELLOW, patterns)
        )
        table.load(
            *landing.require_intact().require_columns(YELLOW).kinds,
            stamps=landing.stamps
        )

    process_available_batches(
        stream_paths(spark, source_path, files_per_batch), load_batch, target
    )
    # If no file has arrived yet, this commits an empty load so that the table is readable.
    table.load()
    return table.read().drop(*DELIVERY_SCHEMA.names)


def stream_dedupe_fhv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate for-hire records, even if a duplicate arrives months later in another file.

    The output table also serves as the deduplication state. Each batch is compared only with stored
    records for its own pickup dates, so files for other months are not read.
    """
    target = target or make_unique_path(spark, "fhv-records")
    raw_df = stream_raw(spark, data_dir, FHV, files_per_batch).drop("source_file")
    records = normalise(raw_df, FHV).withColumn("pickup_day", day_number("pickup_time"))
    table = open_daily_log(spark, join_path(target, "table"), records.schema)

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        table.write(find_new_records(batch_df, table.read_for(batch_df)), batch_id)

    process_available_batches(records, append_new_records, target)
    return table.read().drop("pickup_day")
