"""Read and write plain tables: directories of Parquet files with a declared schema."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.functions.conversion import quoted
from ridemill.operators.frames import literal_frame
from ridemill.sources.files import join_path, exists, glob, move, size_in_bytes

# Maximum on-disk size at which a table is broadcast without counting its rows.
BROADCAST_BYTES = 8 * 1024 * 1024


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference."""
    return spark.read.schema(schema).parquet(path)


def read_table_from_paths(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Like ``read_table``, but for multiple paths. Return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else literal_frame(spark, [], schema)
    )


def broadcast_if_stored_small(df: DataFrame, *paths: str) -> DataFrame:
    """Add a broadcast hint if the files at ``paths`` total at most ``BROADCAST_BYTES``.

    ``df`` must be no larger than those files. Above the threshold the join remains a shuffle join,
    and adaptive query execution handles skewed keys.
    """
    is_small = (
        sum(size_in_bytes(df.sparkSession, path) for path in paths) <= BROADCAST_BYTES
    )
    return F.broadcast(df) if is_small else df


def require_tables_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the tables exists, so jobs fail before writing."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"table already exists: {', '.join(existing_paths)}")


def save_rows(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write rows to a new directory, adding a ``_SUCCESS`` marker on completion."""
    require_tables_absent(rows.sparkSession, path)
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table with the given schema, failing if it exists."""
    save_rows(literal_frame(spark, [], schema), path)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write rows to a new table and read it back, failing if the table exists."""
    save_rows(rows, path, *partition_by)
    return read_table(rows.sparkSession, path, rows.schema).select(
        *map(quoted, rows.columns)
    )


def overwrite_partitions(
    rows: DataFrame, path: str, *partition_by: str, covering: str | None = None
) -> None:
    """Overwrite the partitions present in ``rows``, leaving the others unchanged.

    Partitions matching the ``covering`` glob are replaced even if they have no new rows. Unlike
    dynamic partition overwrite, this deletes nothing. Once all new partitions are written, the old
    ones move to ``_history/<run>/replaced``, which readers skip, so a bad delivery can be rolled
    back.
    """
    spark = rows.sparkSession
    if not exists(spark, path):
        save_rows(rows, path, *partition_by)
        return

    def list_partitions(directory: str, pattern: str) -> set[str]:
        matches = glob(spark, join_path(directory, pattern))
        return {"/".join(match.split("/")[-len(partition_by) :]) for match in matches}

    run_dir = join_path(
        path, f"_history/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    )
    save_rows(rows, join_path(run_dir, "new"), *partition_by)
    staged = list_partitions(
        join_path(run_dir, "new"), "/".join(f"{name}=*" for name in partition_by)
    )
    for partition in sorted(
        staged | (list_partitions(path, covering) if covering else set())
    ):
        if exists(spark, join_path(path, partition)):
            move(
                spark,
                join_path(path, partition),
                join_path(run_dir, f"replaced/{partition}"),
            )
        if partition in staged:
            move(
                spark,
                join_path(run_dir, f"new/{partition}"),
                join_path(path, partition),
            )
