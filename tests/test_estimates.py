"""Tests that sketches and samples stay within their documented error bounds."""

import bisect
import statistics
from collections import Counter, defaultdict

import pytest

from ridemill.plans.estimates.sampling import sample_trips_by_stratum
from ridemill.plans.estimates.sketches import (
    approx_distinct_counts,
    approx_fare_quantiles,
    approx_heavy_routes,
    merge_daily_sketches,
)
from ridemill.schemas import ROUTE_COLUMNS
from tests.comparing import assert_same_rows, collect_sorted_rows, select
from tests.making import make_edge_case_tables, make_data_dir


def test_distinct_counts_are_within_tolerance_and_match_daily_sketches(
    spark, data_dir, target
):
    exact_sql = """
        SELECT service, coalesce(month(pickup_time), 0), sum(copies), count(*),
            count(DISTINCT pickup_location_id || '>' || dropoff_location_id)
        FROM (SELECT * EXCLUDE (source_file), count(*) AS copies FROM records GROUP BY ALL)
        WHERE year(pickup_time) = 2019
        GROUP BY service, ROLLUP (month(pickup_time))
    """
    actual = collect_sorted_rows(approx_distinct_counts(spark, data_dir, target))
    for estimated, expected in zip(actual, select(data_dir, exact_sql), strict=True):
        assert estimated[:3] == expected[:3]
        assert estimated[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
    sketches_df = spark.read.parquet(target)
    assert (
        sketches_df.count()
        == sketches_df.select("service", "pickup_date").distinct().count()
    )
    assert collect_sorted_rows(merge_daily_sketches(sketches_df)) == actual


def test_fare_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT service, pickup_location_id, list(fare ORDER BY fare)
        FROM metered_records WHERE is_trip GROUP BY ALL
    """
    actual = collect_sorted_rows(approx_fare_quantiles(spark, data_dir))
    for row, (*key, fares) in zip(actual, select(data_dir, exact_sql), strict=True):
        assert (*row[:4], row[-1]) == (*key, len(fares), fares[0], fares[-1])
        for quantile, fare in zip((0.5, 0.9, 0.99), row[4:7], strict=True):
            assert fare in fares
            assert bisect.bisect_left(fares, fare) <= (quantile + 0.005) * len(fares)
            assert bisect.bisect_right(fares, fare) >= (quantile - 0.005) * len(fares)


def test_heavy_hitter_routes_match_exact_counts(spark, data_dir):
    routes = select(data_dir, f"SELECT {', '.join(ROUTE_COLUMNS)} FROM records")
    counts = Counter(route for route in routes if None not in route)
    total = counts.total()
    expected = [
        (*route, n, total) for route, n in counts.items() if n >= 0.0015 * total
    ]
    assert_same_rows(approx_heavy_routes(spark, data_dir), expected)


def test_sample_is_uniform_subset_of_each_stratum(spark, data_dir):
    population_sql = """
        SELECT service, month(pickup_time), pickup_time, dropoff_time, pickup_location_id,
            total_amount
        FROM trips WHERE year(pickup_time) = 2019
    """
    strata = defaultdict(list)
    samples = defaultdict(list)
    for trip in select(data_dir, population_sql):
        strata[trip[:2]].append(trip)
    for *trip, stratum_size, weight in collect_sorted_rows(
        sample_trips_by_stratum(spark, data_dir)
    ):
        stratum = tuple(trip[:2])
        samples[stratum].append(tuple(trip))
        assert (stratum_size, weight) == (
            len(strata[stratum]),
            stratum_size / min(stratum_size, 200),
        )

    def early_month_fraction(trips: list[tuple]) -> float:
        return statistics.fmean(trip[2].day <= 15 for trip in trips)

    for stratum, trips in strata.items():
        assert len(samples[stratum]) == min(len(trips), 200)
        assert Counter(samples[stratum]) <= Counter(trips)
        assert early_month_fraction(samples[stratum]) == pytest.approx(
            early_month_fraction(trips), abs=0.18
        )


def test_sample_depends_on_the_seed_but_not_on_row_order(spark, awkward, tmp_path):
    reordered_dir = make_data_dir(
        tmp_path, **{name: rows[::-1] for name, rows in make_edge_case_tables().items()}
    )
    sampled_rows = collect_sorted_rows(sample_trips_by_stratum(spark, awkward, size=5))
    assert sampled_rows == collect_sorted_rows(
        sample_trips_by_stratum(spark, reordered_dir, size=5)
    )
    assert sampled_rows != collect_sorted_rows(
        sample_trips_by_stratum(spark, awkward, size=5, seed=1)
    )
