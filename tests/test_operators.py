"""Test the reusable operators against brute-force implementations on edge-case inputs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ridemill.operators.clipping import sigma_clip
from ridemill.operators.frames import literal_frame, repeat_rows
from ridemill.operators.graph import label_pointer_components, page_rank, shortest_paths
from ridemill.operators.kmeans import k_means
from ridemill.operators.quantiles import exact_quantiles
from ridemill.operators.regression import fit_planes
from ridemill.operators.repeats import find_new_records
from ridemill.operators.timeline import count_events_in_ranges
from ridemill.schemas import DOUBLE, LONG, STRING, build_schema
from ridemill.sources.versioned import ScopedLog
from tests import brute_force
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_repeat_rows_distributes_hot_key_across_partitions(spark):
    counts = [("hot", 1003), ("pair", 2), (None, 1), ("gone", 0)]
    repeated_df = repeat_rows(
        literal_frame(spark, counts, build_schema(name=STRING, n=LONG)), "n", chunk=10
    )
    assignments = collect_sorted_rows(
        repeated_df.select("name", F.spark_partition_id())
    )
    assert Counter(name for name, _ in assignments) == Counter(dict(counts))
    assert max(Counter(assignments).values()) < 200


def test_find_new_records_is_null_safe(spark, target):
    schema = build_schema(day=LONG, name=STRING)
    seen_log = ScopedLog(spark, target, schema, "day", F.col("day") % 2)
    seen_log.write(
        literal_frame(spark, [(1, "a"), (1, None), (None, "a"), (3, "b")], schema), 0
    )
    rows = [(1, "a"), (1, None), (None, "a"), (None, None), (1, "b"), (1, "b")]
    incoming_df = literal_frame(spark, rows, schema)
    assert seen_log.read_for(incoming_df).count() == 3
    new_df = find_new_records(incoming_df, seen_log.read_for(incoming_df))
    assert_same_rows(new_df, [(1, "b"), (None, None)])


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = random.Random(1)
    groups = {
        "single": [4.0],
        "equal": [2.5] * 50,
        "crowded": [100 + rng.random() / 1000 for _ in range(777)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)
        ],
        "tenths": [float(n) for n in range(10)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = literal_frame(spark, rows, build_schema(key=STRING, value=DOUBLE))
    fractions = {"low": Fraction(1, 4), "high": Fraction(9, 10), "top": Fraction(1)}
    expected = [
        (
            key,
            len(v),
            *(sorted(v)[math.ceil(q * len(v)) - 1] for q in fractions.values()),
        )
        for key, v in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", **fractions), expected, tolerance=0
    )


def test_count_events_in_ranges_matches_brute_force(spark):
    rng = random.Random(2)
    events = Counter(rng.randrange(-300, 300) for _ in range(500))
    df = literal_frame(spark, events.items(), build_schema(instant=LONG, events=LONG))
    actual_df = count_events_in_ranges(df, [], later=(1, 7), around=(-3, 3))

    def count_in_range(start: int, end: int) -> int:
        return sum(events[instant] for instant in range(start, end + 1))

    expected = [
        (t, n, count_in_range(t + 1, t + 7), count_in_range(t - 3, t + 3))
        for t, n in events.items()
    ]
    assert_same_rows(actual_df, expected)


def test_sigma_clip_matches_brute_force(spark):
    rng = random.Random(3)
    groups = {
        "single": [7.0],
        "equal": [0.1] * 99,
        "on the limit": [0.0] * 9 + [10.0],
        "long tail": [rng.paretovariate(0.7) for _ in range(3000)],
        "both sides": [rng.gauss(0, 1) / rng.random() for _ in range(3000)],
        "one band": [1000 + rng.gauss(0, 1e-3) for _ in range(3000)] + [1e15],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = literal_frame(spark, rows, build_schema(key=STRING, value=DOUBLE))
    expected = [
        (key, *brute_force.compute_sigma_clipped_stats(values))
        for key, values in groups.items()
    ]
    assert_same_rows(sigma_clip(df, ["key"], "value"), expected)


def test_fit_planes_recovers_coefficients_and_returns_null_for_degenerate_input(spark):
    points = {
        "plane": [(x, y) for x in range(4) for y in range(3)],
        "line": [(x / 10, 0.3 * x + 1) for x in range(12)],
        "flat": [(0.1, y) for y in range(12)],
    }
    rows = [
        (key, x, y, 3 + 2 * x + y / 2)
        for key, pairs in points.items()
        for x, y in pairs
    ]
    df = literal_frame(
        spark, rows, build_schema(key=STRING, x=DOUBLE, y=DOUBLE, z=DOUBLE)
    )
    null_fit = (12, None, None, None, None)
    expected = [
        ("plane", 12, 3.0, 2.0, 0.5, 0.0),
        ("line", *null_fit),
        ("flat", *null_fit),
    ]
    assert_same_rows(fit_planes(df, ["key"], "x", "y", "z"), expected, tolerance=1e-6)


def test_page_rank_without_broadcast_handles_dangling_and_isolated_nodes(
    spark, nothing_is_small
):
    weights = {(1, 2): 5, (2, 1): 1, (2, 3): 3, (3, 4): 1, (1, 4): 2}
    nodes_df = spark.range(1, 6)
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = literal_frame(spark, rows, build_schema(src=LONG, dst=LONG, weight=LONG))
    expected = brute_force.compute_pagerank([1, 2, 3, 4, 5], weights)
    assert_same_rows(page_rank(nodes_df, edges_df), expected.items())


def test_shortest_paths_without_broadcast_handles_long_cycle(spark, nothing_is_small):
    costs = {(n, (n + 1) % 21): 2 for n in range(21)} | {
        (0, 3): 6,
        (4, 9): 11,
        (7, 7): 1,
    }
    rows = [(*edge, cost) for edge, cost in costs.items()]
    edges_df = literal_frame(spark, rows, build_schema(src=LONG, dst=LONG, cost=LONG))
    assert_same_rows(shortest_paths(edges_df), brute_force.find_shortest_paths(costs))


def test_label_pointer_components_handles_long_chains_and_cycles(
    spark, nothing_is_small
):
    ids = random.Random(4).sample(range(-500, 500), 140)
    chain = ids[:70]
    cycle = ids[70:103]
    rest = ids[103:]
    pointers = dict(zip(chain, [*chain[1:], chain[-1]], strict=True))
    pointers |= dict(zip(cycle, [*cycle[1:], cycle[0]], strict=True))
    pointers |= {node: random.Random(node).choice(rest) for node in rest}
    df = literal_frame(spark, pointers.items(), build_schema(id=LONG, next=LONG))
    components_df = (
        label_pointer_components(df).groupBy("component").agg(F.collect_set("id"))
    )
    actual = {frozenset(members) for _, members in components_df.collect()}
    assert actual == set(brute_force.find_connected_components(pointers).values())


@pytest.mark.parametrize("different", [1, 3, 4])
def test_k_means_creates_one_cluster_per_distinct_point_up_to_k(spark, different):
    points_df = spark.range(40).selectExpr(
        "id", f"array(double(id % {different}), 1D) AS vector"
    )
    clustered_df, centroids = k_means(points_df, dimensions=2, k=4)
    assert centroids == [[n, 1] for n in range(different)]
    assert_same_rows(
        clustered_df.drop("vector"), [(n, n % different, 0.0) for n in range(40)]
    )
