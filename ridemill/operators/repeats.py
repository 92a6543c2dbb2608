"""Record deduplication without shuffling every column.

A report uses two or three of a record's twenty columns, but all twenty determine whether it is a
duplicate. The others are therefore replaced by a 128-bit digest before the shuffle, which halves
its size. Across ten trillion records, the probability of any hash collision is below one in a
billion. Jobs that write full records compare the actual values instead.

Duplicates are combined map-side first, so even a billion copies of a record cause no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.hashing import hash_columns

DIGEST_COLUMNS = ("digest_high", "digest_low")


def digest_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the ``columns`` that exist, plus a hash of the full record in ``DIGEST_COLUMNS``."""
    all_cols = records.columns
    digest_cols = (
        hash_columns(*all_cols, seed=seed).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    )
    return records.select(*(name for name in columns if name in all_cols), *digest_cols)


def deduplicate_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on the full record and return only the given columns."""
    return digest_records(records, columns).distinct().drop(*DIGEST_COLUMNS)


def count_copies(records: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count as ``copies``."""
    return records.groupBy(*records.columns).agg(F.count("*").alias("copies"))


def find_new_records(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``records`` that are not in ``existing``, using a null-safe anti join."""
    condition = F.expr(
        " AND ".join(f"new.{name} <=> old.{name}" for name in records.columns)
    )
    return (
        records.distinct()
        .alias("new")
        .join(existing.alias("old"), condition, "left_anti")
    )
