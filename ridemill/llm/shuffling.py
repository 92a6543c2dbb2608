"""Utilities for reducing shuffle size, handling skew and cleaning up shuffle files."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.llm.arrays import find_runs
from ridemill.llm.batches import Columns, map_groups
from ridemill.sources.workspace import stage

PACKED_RECORDS_SCHEMA = "bucket long, records binary"
# Approximate number of fixed-size records that one task sorts in memory at a time.
RECORDS_PER_BUCKET = 2_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its shuffle files.

    Downstream steps can then survive executor loss, and a job only needs enough local disk for its
    largest step rather than for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return stage(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_lookup(
    rows: DataFrame, lookup_table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with one row per ``key``.

    Adaptive query execution splits a hot key only if the join has its own shuffle on both sides and
    nothing downstream relies on its partitioning. Null-safe equality preserves both conditions
    because it partitions by different expressions than an aggregation on the key does.
    """
    lookup = lookup_table.withColumnRenamed(key, "_lookup_key")
    return rows.join(lookup, F.col(key).eqNullSafe(F.col("_lookup_key")), how).drop(
        "_lookup_key"
    )


def bucket_count(spark: SparkSession, records: int) -> int:
    """Return a bucket count that fits each bucket in memory and uses every shuffle partition."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * n_partitions, -(-records // RECORDS_PER_BUCKET))


def pack_by_bucket(records: np.ndarray, hashes: np.ndarray, buckets: int) -> Columns:
    """Hash-partition fixed-size records into one ``PACKED_RECORDS_SCHEMA`` row per bucket.

    One row per record would cost several times the record's size. Each payload is byte-transposed
    (all first bytes, then all second bytes and so on), so shuffle compression removes constant bytes.
    """
    bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = find_runs(bucket_ids[order])
    byte_planes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
        .T
    )
    payloads = [
        byte_planes[:, start : start + n].tobytes() for start, n in zip(starts, lengths)
    ]
    return {"bucket": bucket_ids[order[starts]].astype(np.int64), "records": payloads}


def map_buckets(
    packed_records: DataFrame,
    record: np.dtype,
    func: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle packed records by bucket and apply ``func`` to each bucket's unpacked records."""

    def unpack_and_apply(bucket: pa.Table) -> Columns:
        buffers = (
            np.frombuffer(payload, np.uint8)
            for payload in bucket["records"].to_pylist()
        )
        rows = np.concatenate(
            [byte_planes.reshape(record.itemsize, -1).T for byte_planes in buffers]
        )
        return func(np.ascontiguousarray(rows).view(record).ravel())

    return map_groups(packed_records, "bucket", unpack_and_apply, schema)
