"""Sigma clipping: iteratively remove values far from their group's mean until convergence.

A naive implementation scans all rows in each of roughly thirty iterations. Instead, one pass
summarises narrow slices of each group's range, and clipping runs on those summaries. The result is
exact unless a bound falls inside a slice; the next pass subdivides all such slices at once.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.bands import log_band
from ridemill.operators.frames import broadcast_if_small, cached, literal_frame
from ridemill.schemas import DOUBLE, INT, LONG, build_schema

# Keep values exactly on a bound, even if floating-point error puts them just outside it.
_TOLERANCE_FACTOR = 1 + 1e-12
_PARTS_PER_SLICE = 128


class _Slice(NamedTuple):
    """Summary statistics for a range of a group's values, with min ``low`` and max ``high``."""

    band: float
    low: float
    high: float
    size: int
    mean: float
    variance: float


class _ClipEstimate(NamedTuple):
    """The clipping result for a group; approximate unless ``straddled`` is empty."""

    kept: _Slice
    cuts: int
    straddled: set[_Slice]


def _merge(slices: Sequence[_Slice]) -> _Slice:
    size = sum(part.size for part in slices)
    mean = sum(part.size * part.mean for part in slices) / size
    ss_within = sum(part.size * part.variance for part in slices)
    ss_between = sum(
        part.size * (part.mean - mean) * (part.mean - mean) for part in slices
    )
    return _Slice(
        math.nan,
        slices[0].low,
        slices[-1].high,
        size,
        mean,
        (ss_within + ss_between) / size,
    )


def _estimate_clipping(slices: Iterable[_Slice], sigmas: float) -> _ClipEstimate:
    remaining, iterations, straddled = sorted(slices), 0, set()
    while True:
        merged = _merge(remaining)
        max_deviation = sigmas * math.sqrt(merged.variance) * _TOLERANCE_FACTOR
        lower, upper = merged.mean - max_deviation, merged.mean + max_deviation
        straddled.update(
            part
            for part in remaining
            if part.low < lower <= part.high or part.low <= upper < part.high
        )
        inliers = [
            part for part in remaining if not (part.mean < lower or part.mean > upper)
        ]
        if len(inliers) == len(remaining):
            return _ClipEstimate(merged, iterations, straddled)
        remaining, iterations = inliers, iterations + 1


def sigma_clip(
    df: DataFrame, keys: Sequence[str], column: str, sigmas: float = 3.0
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` population standard deviations from the mean.

    Returns each group's ``size``, the number of values ``kept``, the number of iterations that
    removed values (``cuts``), and the ``mean``, ``low`` and ``high`` of the remaining values. Keys
    and values must not be null. Groups may be of any size, but key cardinality must be low: each
    pass collects up to a few thousand summaries per group to the driver.
    """
    if sigmas < 1:
        raise ValueError("below one deviation, clipping can discard a whole group")
    spark = df.sparkSession
    key_schema = df.select(*keys).schema
    summary = F.expr(
        f"struct(band, min({column}), max({column}), count(*),"
        f" least(greatest(avg({column}), min({column})), max({column})), var_pop({column})) AS slice"
    )
    groups: dict[tuple, set[_Slice]] = defaultdict(set)
    with cached(df.select(*keys, column, log_band(column).alias("band"))) as banded:
        by_slice = banded.groupBy(*keys, "band")
        while True:
            for row in by_slice.agg(summary).collect():
                groups[row[: len(keys)]].add(_Slice(*row.slice))
            estimates = {
                key: _estimate_clipping(slices, sigmas)
                for key, slices in groups.items()
            }
            to_split = []
            for key, estimate in estimates.items():
                groups[key] -= estimate.straddled
                to_split.extend(
                    (*key, part.band, part.low, part.high)
                    for part in estimate.straddled
                )
            if not to_split:
                break
            range_schema = build_schema(
                key_schema, band=DOUBLE, low=DOUBLE, high=DOUBLE
            )
            ranges = broadcast_if_small(
                literal_frame(spark, to_split, range_schema), len(to_split)
            )
            subslice_index = F.expr(
                f"floor(({column} - low) / (high - low) * {_PARTS_PER_SLICE})"
            )
            by_slice = (
                banded.join(ranges, [*keys, "band"])
                .filter(f"{column} BETWEEN low AND high")
                .groupBy(*keys, "band", "low", subslice_index)
            )
    sizes = {key: sum(part.size for part in slices) for key, slices in groups.items()}
    results = [
        (
            *key,
            sizes[key],
            inliers.size,
            iterations,
            inliers.mean,
            inliers.low,
            inliers.high,
        )
        for key, (inliers, iterations, _) in estimates.items()
    ]
    stats_schema = build_schema(
        size=LONG, kept=LONG, cuts=INT, mean=DOUBLE, low=DOUBLE, high=DOUBLE
    )
    return literal_frame(spark, results, build_schema(key_schema, stats_schema))
