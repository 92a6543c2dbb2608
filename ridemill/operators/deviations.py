"""Robust z-scores of rows within their peer groups."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.hashing import hash_columns
from ridemill.operators.frames import broadcast_if_small, explode_variants
from ridemill.sources.workspace import checkpoint

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
# Histogram bin width, as a fraction of the signal's min_spread.
_BIN_WIDTH = 0.05


@dataclass(frozen=True)
class Signal:
    """A metric to score rows on, defined by SQL expressions.

    ``peers`` lists grouping keys in order of preference; the first that gives a large enough peer
    group is used. ``min_spread`` is a lower bound on the spread, so that near-constant groups do
    not inflate the scores of tiny differences.
    """

    value: str
    peers: Sequence[Sequence[str]]
    min_spread: float


def _compute_peer_quartiles(observations: DataFrame, min_peers: int) -> DataFrame:
    """Compute the median and IQR-based spread of ``step`` per ``group`` from its histogram."""
    quartiles = F.percentile("step", [0.25, 0.5, 0.75], F.col("count"))
    return (
        observations.filter("step IS NOT NULL AND abs(step) < double('inf')")
        .groupBy("grouping", "group", "step")
        .count()
        .groupBy("grouping", "group")
        .agg(F.sum("count").alias("size"), quartiles.alias("quartiles"))
        .filter(F.col("size") >= min_peers)
        .selectExpr(
            "grouping",
            "group",
            "quartiles[1] AS centre",
            f"greatest((quartiles[2] - quartiles[0]) / {_IQR_PER_SIGMA}, {1 / _BIN_WIDTH}) AS spread",
        )
    )


def add_deviations(
    df: DataFrame, signals: Mapping[str, Signal], min_peers: int = 8
) -> DataFrame:
    """Add ``<signal>_deviation``: the difference from the peer median, divided by the peer spread.

    Medians and quartiles are robust to the outliers being detected. One pass builds a histogram for
    every group of every signal, and a second joins the statistics back. Values should be on a log
    scale, which bounds the number of bins. Each grouping's statistics are sized separately, so
    low-cardinality groupings are broadcast regardless of how many groups the others have.
    """
    scaled = {
        name: F.expr(s.value) / (_BIN_WIDTH * s.min_spread)
        for name, s in signals.items()
    }
    groupings = [(name, peers) for name, s in signals.items() for peers in s.peers]
    group_keys = [
        (name, hash_columns(*peers, seed=i))
        for i, (name, peers) in enumerate(groupings)
    ]
    observations = (
        {"grouping": F.lit(i), "group": group_key, "step": F.rint(scaled[name])}
        for i, (name, group_key) in enumerate(group_keys)
    )
    stats = checkpoint(
        _compute_peer_quartiles(df.select(explode_variants(*observations)), min_peers)
    )
    group_counts = dict(stats.groupBy("grouping").count().collect())
    candidates = defaultdict(list)
    scored = df
    for i, (name, group_key) in enumerate(group_keys):
        key, centre, spread = (
            f"_{field}_{i}" for field in ("group", "centre", "spread")
        )
        lookup = (
            stats.filter(F.col("grouping") == i)
            .drop("grouping")
            .toDF(key, centre, spread)
        )
        lookup = broadcast_if_small(lookup, group_counts.get(i, 0))
        scored = scored.join(lookup, group_key == F.col(key), "left")
        candidates[name].append(
            F.nanvl((scaled[name] - F.col(centre)) / F.col(spread), F.lit(None))
        )
    deviations = (
        F.coalesce(*candidates[name]).alias(f"{name}_deviation") for name in signals
    )
    return scored.select(*df.columns, *deviations)
