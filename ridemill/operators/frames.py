"""DataFrame helpers for unions, shuffle reuse, broadcasting and row replication."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridemill.functions.conversion import quoted

# Maximum row count for broadcasting a narrow DataFrame.
BROADCAST_ROWS = 500_000
# Maximum number of copies of one row generated per chunk.
COPIES_PER_CHUNK = 50_000


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def explode_variants(*variants: Mapping[str, Column]) -> Column:
    """Return a generator for ``select`` that emits one row per variant in a single input scan."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items()))
        for row in variants
    )
    return F.inline(F.array(*structs))


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def build_grid(spark: SparkSession, **axes: Column) -> DataFrame:
    """Build the Cartesian product of a few constant arrays, for filling gaps in a report."""
    grid = spark.range(1, numPartitions=1)
    for name, values in axes.items():
        grid = grid.withColumn(name, F.explode(values))
    return grid.select(*axes)


def shared(frame: DataFrame) -> DataFrame:
    """Let all uses of a DataFrame within one query reuse the same shuffle.

    Spark reuses a shuffle only for identical plans, and predicate pushdown and column pruning make
    each use's plan differ. An observation that references every column blocks both optimisations.
    """
    complete_rows = F.expr(
        f"count({', '.join(map(quoted, frame.columns))}) AS complete_rows"
    )
    return frame.observe(f"shared-{uuid.uuid4().hex}", complete_rows)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if ``rows``, an upper bound on its row count, is small.

    Above ``BROADCAST_ROWS`` the join remains a shuffle join, and adaptive execution handles skew.
    """
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame


def repeat_rows(
    frame: DataFrame, copies: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, then drop that column.

    Up to ``chunk`` copies are generated in the row's own partition. Only additional chunks are
    shuffled, so that no single task has to produce all copies of a very frequent row.
    """
    counted = shared(frame)
    overflow = counted.where(f"{copies} > {chunk}").selectExpr(
        "*", f"explode(sequence({chunk}, {copies} - 1, {chunk})) AS _offset"
    )
    # Without an explicit count, adaptive execution would coalesce the chunks into one partition.
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = counted.withColumn("_offset", F.lit(0)).unionByName(
        overflow.repartition(num_partitions)
    )
    explode_copies = F.expr(
        f"explode(array_repeat(true, int(least({copies} - _offset, {chunk}))))"
    )
    return chunks.withColumn("_copy", explode_copies).drop("_copy", "_offset", copies)
