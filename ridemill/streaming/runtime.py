"""Shared sources and helpers for running and resuming streaming jobs.

A job streams the raw tables of a data directory, processes any new files, and stops. Its checkpoint
and state are stored under its ``target``, so rerunning it with the same target, from a scheduler or
after a crash, resumes where it left off.

Watermarks are not used because rows can arrive months late and must still be counted. Spark's state
store holds only aggregates, bounded by the number of time periods and zones. Per-record state is
stored in tables, which cost far less per row and survive executor loss.
"""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ridemill.operators.frames import union_all
from ridemill.services import Service
from ridemill.sources.files import join_path
from ridemill.sources.raw import get_input_path
from ridemill.sources.versioned import KeyedTable, ScopedLog


def _load_file_stream(
    reader: DataStreamReader, source_path: str, files_per_batch: int | None
) -> DataFrame:
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams treat a plain path as a directory; a glob pattern can also match a single file.
    return reader.load(re.sub(r"[^/]+\Z", r"{\g<0>}", source_path))


def fill_source_file_from_path(raw_df: DataFrame) -> DataFrame:
    """Fill null ``source_file`` values with the path of the input file."""
    return raw_df.withColumn(
        "source_file", F.coalesce("source_file", "_metadata.file_path")
    )


def stream_raw(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a service's raw table as a stream using its declared schema."""
    reader = spark.readStream.format("parquet").schema(service.raw_schema)
    return fill_source_file_from_path(
        _load_file_stream(
            reader, get_input_path(data_dir, service.raw_table), files_per_batch
        )
    )


def stream_paths(
    spark: SparkSession, source_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new file, for jobs that read each file with its own schema."""
    binary_file_schema = (
        "path string, modificationTime timestamp, length long, content binary"
    )
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", True)
    return _load_file_stream(
        reader.schema(binary_file_schema), source_path, files_per_batch
    ).select("path")


def stream_services(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Service], DataFrame],
    services: Iterable[Service],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply ``transform`` to each service's stream, add a ``service`` column and union the results."""
    return union_all(
        transform(
            stream_raw(spark, data_dir, service, files_per_batch), service
        ).selectExpr(f"'{service.name}' AS service", "*")
        for service in services
    )


def open_daily_log(spark: SparkSession, path: str, schema: StructType) -> ScopedLog:
    """Open a log scoped by ``pickup_day``, with one partition per month and one for undated rows."""
    pickup_date = F.date_from_unix_date("pickup_day")
    return ScopedLog(
        spark,
        path,
        schema,
        "pickup_day",
        F.year(pickup_date) * 100 + F.month(pickup_date),
    )


def process_available_batches(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], object], target: str
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID until all available files are processed.

    The last batch is replayed after a crash, so ``write_batch`` must be idempotent.
    """
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", join_path(target, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], target: str
) -> DataFrame:
    """Upsert the rows of a streaming aggregate as they change, and return the stored table."""
    table = KeyedTable(
        aggregate_df.sparkSession, join_path(target, "table"), aggregate_df.schema, keys
    )
    process_available_batches(aggregate_df, table.upsert, target)
    return table.latest()
