"""Tests that compare the iterative reports with pure Python reference implementations."""

from collections import Counter
from collections.abc import Mapping

from ridemill.plans.network.routes import estimate_fhv_flows
from ridemill.plans.network.speeds import clip_speed_outliers
from ridemill.plans.network.zone_graph import (
    zone_catchments,
    zone_fastest_paths,
    zone_flow_rank,
)
from ridemill.schemas import ROUTE_COLUMNS
from tests import brute_force
from tests.comparing import assert_same_rows, select


def read_zone_ids(data_dir: str) -> list[int]:
    return [
        zone_id for (zone_id,) in select(data_dir, "SELECT locationid FROM zone_lookup")
    ]


def count_interzone_trips(data_dir: str) -> Counter:
    return Counter(select(data_dir, "SELECT src, dst FROM crossings"))


def sum_by_endpoint(edge_weights: Mapping[tuple, float]) -> tuple[Counter, Counter]:
    outflow, inflow = Counter(), Counter()
    for (src, dst), weight in edge_weights.items():
        outflow[src] += weight
        inflow[dst] += weight
    return outflow, inflow


def test_zone_flow_rank(spark, data_dir):
    trip_counts = count_interzone_trips(data_dir)
    outflow, inflow = sum_by_endpoint(trip_counts)
    ranks = brute_force.compute_pagerank(read_zone_ids(data_dir), trip_counts)
    expected = [
        (node, rank, outflow[node], inflow[node]) for node, rank in ranks.items()
    ]
    assert_same_rows(zone_flow_rank(spark, data_dir), expected)


def test_zone_fastest_paths(spark, data_dir):
    median_duration_sql = """
        SELECT src, dst, list(floor(seconds)::BIGINT ORDER BY seconds)[(count(*) + 1) // 2]
        FROM crossings WHERE seconds >= 60 GROUP BY src, dst HAVING count(*) >= 3
    """
    edges = {
        (src, dst): median for src, dst, median in select(data_dir, median_duration_sql)
    }
    expected = [
        (*path, edges.get(path[:2])) for path in brute_force.find_shortest_paths(edges)
    ]
    assert_same_rows(zone_fastest_paths(spark, data_dir), expected)


def test_zone_catchments(spark, data_dir):
    trip_counts = count_interzone_trips(data_dir)
    outflow, _ = sum_by_endpoint(trip_counts)
    top_dst = dict(
        sorted(trip_counts, key=lambda route: (trip_counts[route], -route[1]))
    )
    components = brute_force.find_connected_components(
        {node: top_dst.get(node, node) for node in read_zone_ids(data_dir)}
    )
    expected = [
        (
            node,
            top_dst.get(node),
            min(component),
            len(component),
            sum(outflow[member] for member in component),
        )
        for node, component in components.items()
    ]
    assert_same_rows(zone_catchments(spark, data_dir), expected)


def test_estimate_fhv_flows(spark, data_dir):
    known_zones = set(read_zone_ids(data_dir))
    routes = select(
        data_dir, f"SELECT {', '.join(ROUTE_COLUMNS)} FROM trips WHERE service = 'fhv'"
    )
    trip_counts = Counter(
        tuple(zone if zone in known_zones else None for zone in route)
        for route in routes
    )
    estimates = {
        route: count for route, count in trip_counts.items() if None not in route
    }
    for _ in range(20):
        outflow, inflow = sum_by_endpoint(estimates)
        estimates = {
            (src, dst): trip_counts[src, dst]
            + trip_counts[src, None] * previous / outflow[src]
            + trip_counts[None, dst] * previous / inflow[dst]
            for (src, dst), previous in estimates.items()
        }
    expected = [
        (*route, trip_counts[route], estimate) for route, estimate in estimates.items()
    ]
    assert_same_rows(estimate_fhv_flows(spark, data_dir), expected)


def test_clip_speed_outliers(spark, data_dir):
    speeds_sql = """
        SELECT service, calendar_period, list(distance / (seconds / 3600))
        FROM metered_trips WHERE seconds > 0 GROUP BY ALL
    """
    expected = [
        (*key, *brute_force.compute_sigma_clipped_stats(speeds))
        for *key, speeds in select(data_dir, speeds_sql)
    ]
    assert_same_rows(clip_speed_outliers(spark, data_dir), expected)
