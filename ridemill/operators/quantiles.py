"""Exact quantiles per group, without buffering or sorting a whole group in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.bands import log_band
from ridemill.operators.frames import shared


def _contains_quantile(fraction: Fraction) -> Column:
    """Check whether position ``ceil(fraction * size)`` lies in ``(below, below + rows]``."""
    numerator, denominator = fraction.as_integer_ratio()
    position = f"(size * {numerator} + {denominator - 1}) div {denominator}"
    return F.expr(f"{position} BETWEEN below + 1 AND below + rows")


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **fractions: Fraction
) -> DataFrame:
    """Compute the count (``size``) and named quantiles of each group's non-null values.

    Uses the nearest-rank method: the value at 1-based position ``ceil(fraction * size)``. Groups
    with a null key are excluded. A histogram locates the band that contains each position, so only
    the distinct values in those few bands are sorted.
    """
    value_counts = shared(
        rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, value)))
        .groupBy(*keys, value)
        .agg(F.count("*").alias("rows"))
        .withColumn("band", log_band(value))
    )
    group_window = Window.partitionBy(*keys)
    quantile_bands = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("rows").alias("rows"))
        .withColumn(
            "below", F.sum("rows").over(group_window.orderBy("band")) - F.col("rows")
        )
        .withColumn("size", F.sum("rows").over(group_window))
        .filter(F.greatest(F.lit(False), *map(_contains_quantile, fractions.values())))
        .drop("rows")
    )
    band_running_count = F.sum("rows").over(
        Window.partitionBy(*keys, "band").orderBy(value)
    )
    return (
        value_counts.join(quantile_bands, [*keys, "band"])
        .withColumn("below", F.col("below") + band_running_count - F.col("rows"))
        .groupBy(*keys, "size")
        .agg(
            *(
                F.max(F.when(_contains_quantile(fraction), F.col(value))).alias(name)
                for name, fraction in fractions.items()
            )
        )
    )
