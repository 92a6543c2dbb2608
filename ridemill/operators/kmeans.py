"""k-means that converges to a fixed point, has no empty clusters and is independent of row order.

MLlib's implementation guarantees none of these. Several initialisations run together, with one
Spark job per iteration; only the centroids are collected to the driver.
"""

import json
from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

Centroids = list[list[float]]

# Centroids are rounded so that floating-point summation order cannot prevent convergence.
_DIGITS = 12
# A point within this squared distance of its centroid is treated as equal to it.
_SAME_POINT_TOLERANCE = 1e-20


def _assign_clusters(points: DataFrame, attempts: Mapping[int, Centroids]) -> DataFrame:
    """Assign each point its nearest ``cluster_id`` and ``squared_distance``, per ``attempt``."""
    records = [
        {"attempt": attempt, "centres": centroids}
        for attempt, centroids in attempts.items()
    ]
    attempts_literal = F.from_json(
        F.lit(json.dumps(records)),
        "array<struct<attempt: int, centres: array<array<double>>>>",
    )
    squared_diffs = "zip_with(vector, centre, (a, b) -> (a - b) * (a - b))"
    squared_distance = f"aggregate({squared_diffs}, 0D, (a, b) -> a + b)"
    to_candidate = f"(centre, n) -> struct({squared_distance} AS squared_distance, n AS cluster_id)"
    nearest = f"inline(array(array_min(transform(centres, {to_candidate}))))"
    return points.select("*", F.inline(attempts_literal)).selectExpr("*", nearest)


def _summarise_clusters(
    points: DataFrame, attempts: Mapping[int, Centroids]
) -> dict[int, list[list[Row]]]:
    """Collect cluster statistics for each attempt, as one row per axis for each cluster.

    A row holds the ``mean`` of the cluster's points, their total ``cost``, and ``drawn``, the
    coordinate of the point with the lowest sampling key (``lot``). Sampling is weighted by squared
    distance.
    """
    uniform = "xxhash64(vector, attempt, centres) / pow(2, 64) + 0.5"
    sampling_key = f"if(squared_distance > {_SAME_POINT_TOLERANCE}D, -ln({uniform}) / squared_distance, NULL)"
    rows = (
        _assign_clusters(points, attempts)
        .selectExpr(
            "attempt",
            "cluster_id",
            "squared_distance",
            "vector",
            f"{sampling_key} AS lot",
        )
        .selectExpr("*", "posexplode(vector) AS (axis, coordinate)")
        .groupBy("attempt", "cluster_id", "axis")
        .agg(
            F.expr(f"round(avg(coordinate), {_DIGITS}) AS mean"),
            F.expr("sum(squared_distance) AS cost"),
            F.expr("min(lot) AS lot"),
            F.expr("min_by(coordinate, lot) AS drawn"),
        )
        .collect()
    )
    clusters = {attempt: [] for attempt in attempts}
    for (attempt, _), axes in groupby(sorted(rows), key=lambda row: row[:2]):
        clusters[attempt].append(list(axes))
    return clusters


def k_means(
    points: DataFrame,
    dimensions: int,
    k: int,
    num_inits: int = 8,
    max_iterations: int = 500,
) -> tuple[DataFrame, Centroids]:
    """Cluster rows by ``vector``; return the rows with their assignments, and the centroids.

    Each iteration moves the centroids to the means of their points. While there are fewer than
    ``k``, initially or because a cluster became empty, it also samples a new centroid, as in
    k-means++. The initialisation with the lowest total squared distance is returned.
    """
    active = {attempt: [[0.0] * dimensions] for attempt in range(num_inits)}
    converged = []
    for _ in range(max_iterations):
        for attempt, clusters in _summarise_clusters(points, active).items():
            centroids = [[row.mean for row in axes] for axes in clusters]
            candidates = [
                (axes[0].lot, axes) for axes in clusters if axes[0].lot is not None
            ]
            if len(centroids) < k and candidates:
                centroids.append([row.drawn for row in min(candidates)[1]])
            if sorted(centroids) == active[attempt]:
                cost = round(sum(axes[0].cost for axes in clusters), _DIGITS)
                converged.append((cost, active.pop(attempt)))
            else:
                active[attempt] = sorted(centroids)
        if not active:
            _, best_centroids = min(converged)
            clustered = _assign_clusters(points, {0: best_centroids})
            return (
                clustered.select(*points.columns, "cluster_id", "squared_distance"),
                best_centroids,
            )
    raise RuntimeError(f"k-means did not settle within {max_iterations} steps")
