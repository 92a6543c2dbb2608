"""Null-safe record hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridemill.functions.conversion import quoted


def hash_columns(*columns: str, seed: int = 0) -> Column:
    """Return a 64-bit hash of the given columns; different seeds give independent hashes.

    Spark's hash functions skip nulls, so ``(null, 1)`` and ``(1, null)`` would always collide.
    To avoid this, a null indicator for each column is included in the hash.
    """
    hash_args = "".join(f", isnull({name}), {name}" for name in map(quoted, columns))
    return F.expr(f"xxhash64({seed:d}{hash_args})")
