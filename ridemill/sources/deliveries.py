"""Track file deliveries (versions of a source file) and find those pending load.

A delivery is the set of rows sharing a ``source_file`` and ``delivered_at``. A file's first
delivery has a null ``delivered_at``, and each later delivery replaces the whole file.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.conversion import quoted
from ridemill.operators.frames import broadcast_if_small, literal_frame, union_all
from ridemill.schemas import DELIVERY_SCHEMA, LONG, STRING, TIMESTAMP_NTZ, build_schema

LEDGER_SCHEMA = build_schema(DELIVERY_SCHEMA, raw_rows=LONG, digest=LONG, stamp=STRING)


class Delivery(NamedTuple):
    """A ledger entry, matching ``LEDGER_SCHEMA``.

    ``digest`` is an order-independent checksum of all rows. ``stamp`` is the size and modification
    time of the source object, if any. An object with an unchanged stamp need not be read again.
    """

    source_file: str
    delivered_at: datetime | None
    raw_rows: int
    digest: int
    stamp: str | None = None


def with_delivery_time(raw: DataFrame) -> DataFrame:
    """Add a null ``delivered_at`` column if it is missing. Null denotes a file's first delivery."""
    if "delivered_at" in raw.columns:
        return raw
    return raw.withColumn("delivered_at", F.lit(None).cast(TIMESTAMP_NTZ))


def _hash_rows(raw: DataFrame) -> DataFrame:
    """Hash each row, ignoring column order, column name case and all-null columns."""
    hash_args = ", ".join(
        f"nvl2({quoted(name)}, {crc32(name.lower().encode())}L, NULL), {quoted(name)}"
        for name in sorted(set(raw.columns) - set(DELIVERY_SCHEMA.names), key=str.lower)
    )
    return with_delivery_time(raw).selectExpr(
        *DELIVERY_SCHEMA.names, f"xxhash64({hash_args}) AS hash"
    )


def find_pending_deliveries(
    raw_dfs: Sequence[DataFrame], ledger_df: DataFrame
) -> list[Delivery]:
    """Return each file's latest delivery if it is newer than the ledger's, sorted by file name.

    Collects one row per delivery to the driver. Raises ``ValueError`` if a file's current delivery
    reappears with different rows: it was either split or modified in place, and skipping it would
    silently lose data.
    """
    if not raw_dfs:
        return []
    # Sum the high and low 32 bits separately so that billions of rows cannot overflow a sum.
    digest = (
        "xxhash64(sum(shiftright(hash, 32)), sum(shiftright(shiftleft(hash, 32), 32)))"
    )
    entries = (
        union_all([*map(_hash_rows, raw_dfs), ledger_df.select(*LEDGER_SCHEMA.names)])
        .groupBy(*DELIVERY_SCHEMA.names)
        .agg(F.count("hash"), F.expr(digest), F.max("raw_rows"), F.max("digest"))
        .collect()
    )
    entries.sort(
        key=lambda entry: (entry.source_file, entry.delivered_at or datetime.min)
    )
    pending = []
    for name, delivered_at, row_count, digest, loaded_count, loaded_digest in {
        e[0]: e for e in entries
    }.values():
        if loaded_count is None:
            pending.append(Delivery(name, delivered_at, row_count, digest))
        elif row_count and (row_count, digest) != (loaded_count, loaded_digest):
            raise ValueError(
                f"{name} was loaded with {loaded_count} rows and now comes with {row_count} of other"
                " content; a changed file must be delivered whole, with a later delivered_at"
            )
    return pending


def build_delivery_lookup(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Build a lookup of ``source_file`` and ``delivered_at`` join keys, broadcast if small."""
    keys_df = literal_frame(
        spark, (delivery[:2] for delivery in deliveries), DELIVERY_SCHEMA
    )
    return broadcast_if_small(keys_df, len(deliveries))


def filter_by_deliveries(df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``source_file`` and ``delivered_at`` appear in ``deliveries_df``."""
    keys_df = deliveries_df.selectExpr("source_file AS _file", "delivered_at AS _time")
    join_condition = F.expr("source_file = _file AND delivered_at <=> _time")
    return with_delivery_time(df).join(keys_df, join_condition, "left_semi")
