"""Ranking and top-row selection over pre-aggregated groups.

All rows being ranked are sorted in one task, so use these for labels and zones, never for trips.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by(metric: Column | str, *partition_cols: str) -> Column:
    """Rank rows by descending ``metric`` within each partition; ties share a rank, leaving gaps."""
    return F.rank().over(Window.partitionBy(*partition_cols).orderBy(F.desc(metric)))


def count_combinations(df: DataFrame, questions: Mapping[str, Column]) -> DataFrame:
    """Count rows, as ``amount``, for each combination of the label columns in ``questions``."""
    labels = [
        label.cast("string").alias(question) for question, label in questions.items()
    ]
    return df.groupBy(*labels).agg(F.count("*").alias("amount"))


def unpivot_by_question(combinations: DataFrame) -> DataFrame:
    """Unpivot ``count_combinations`` output and sum ``amount`` per ``question`` and ``label``."""
    return (
        combinations.unpivot("amount", None, "question", "label")
        .groupBy("question", "label")
        .agg(F.sum("amount").alias("amount"))
    )


def count_labels(df: DataFrame, questions: Mapping[str, Column]) -> DataFrame:
    """Count rows per label for several questions in one pass: ``question, label, amount``."""
    return unpivot_by_question(count_combinations(df, questions))


def get_top_per_question(candidates: DataFrame) -> DataFrame:
    """Return the row with the highest ``amount`` for each ``question``.

    Ties are broken by ``label`` in ascending code point order, with nulls last.
    """
    window = Window.partitionBy("question").orderBy(
        F.desc("amount"), F.asc_nulls_last("label")
    )
    ranked = candidates.withColumn("_place", F.row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")
