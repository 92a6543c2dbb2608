"""Test the physical plan properties that determine job performance at scale."""

import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame

from ridemill.operators import frames
from ridemill.operators.cleaning import clean_files
from ridemill.operators.repeats import DIGEST_COLUMNS
from ridemill.plans.demand.by_calendar import daily_ride_trend
from ridemill.plans.demand.timing import (
    busiest_hour_by_zone,
    peak_concurrent_trips,
    wait_for_next_pickup,
)
from ridemill.plans.estimates.sampling import sample_trips_by_stratum
from ridemill.plans.models.anomalies import detect_anomalous_trips
from ridemill.plans.network.routes import poolable_trips, route_statistics
from ridemill.plans.quality.columns import profile_raw_columns
from ridemill.plans.quality.duplicates import dedupe_across_files
from ridemill.plans.quality.rejects import with_reject_reason
from ridemill.plans.questions.sheets import answer_questions_as_asked
from ridemill.plans.revenue.charges import route_fare_outliers
from ridemill.plans.revenue.takings import paid_by_zone
from ridemill.plans.warehouse.publishing import publish_monthly_folders
from ridemill.plans.warehouse.resends import diff_resent_files, replace_resent_files
from ridemill.schemas import METERED_TRIP_SCHEMA
from ridemill.services import METERED_SERVICES, YELLOW
from ridemill.sources.raw import read_raw
from ridemill.streaming.reversals import stream_match_reversals
from ridemill.streaming.totals import stream_sliding_borough_paid
from tests.comparing import assert_matches_sql_definition


@pytest.fixture
def executed_plan(spark, capsys) -> Iterator[Callable[[DataFrame], str]]:
    """Yield a function that executes a DataFrame and returns its final adaptive (AQE) plan."""

    def execute_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield execute_and_explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_raw_table_report_pushes_down_filters_and_shuffles_few_columns(
    spark, sample, executed_plan
):
    plan = executed_plan(daily_ride_trend(spark, sample))
    assert plan.count("FileScan") == 3
    assert "GreaterThan(fare_amount,0.0)" in plan
    assert "LessThan(tpep_pickup_datetime,2020-01-01T00:00)" in plan
    shuffle_keys = set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"hashpartitioning\(.*", plan)))
    )
    assert shuffle_keys >= set(DIGEST_COLUMNS)
    assert shuffle_keys & {"source_file", *METERED_TRIP_SCHEMA.names} == {"pickup_time"}


def test_warehouse_report_prunes_unused_columns(spark, warehouse, executed_plan):
    assert set(
        re.findall(r"struct<(.*)>", executed_plan(paid_by_zone(spark, warehouse)))
    ) == {
        "pickup_location_id:bigint,total_amount:double",
        "locationid:bigint,zone_name:string",
    }


def test_cleaning_shuffles_records_once_and_never_by_file(spark, sample, executed_plan):
    plan = executed_plan(clean_files(read_raw(spark, sample, YELLOW), YELLOW))
    assert plan.count("FileScan") == 1
    assert "ReusedExchange" in plan
    assert "SortMergeJoin" not in plan and "Window" not in plan


def test_as_of_join_scans_each_service_once(spark, warehouse, executed_plan):
    assert executed_plan(wait_for_next_pickup(spark, warehouse)).count(
        "FileScan"
    ) == len(METERED_SERVICES)


def test_single_occurrence_waits_are_not_repartitioned(spark, warehouse, executed_plan):
    assert "RoundRobin" not in executed_plan(wait_for_next_pickup(spark, warehouse))


def test_peak_concurrent_trips_partitions_by_minute_and_uses_hash_aggregate(
    spark, warehouse, executed_plan
):
    plan = executed_plan(peak_concurrent_trips(spark, warehouse))
    assert re.search(r"hashpartitioning\(service#\d+, minute#", plan)
    assert "SortAggregate" not in plan


def test_large_baseline_join_does_not_shuffle_trips_by_service(
    spark, sample, executed_plan, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = executed_plan(detect_anomalous_trips(session, sample))
    shuffles = re.findall("hashpartitioning.*", plan)
    assert len(shuffles) == 2 and not any("service" in shuffle for shuffle in shuffles)


def test_quarantine_scans_its_input_once(spark, sample, executed_plan):
    plan = executed_plan(with_reject_reason(read_raw(spark, sample, YELLOW), YELLOW))
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "job",
    [
        answer_questions_as_asked,
        profile_raw_columns,
        route_statistics,
        poolable_trips,
        wait_for_next_pickup,
        peak_concurrent_trips,
        busiest_hour_by_zone,
        sample_trips_by_stratum,
    ],
)
def test_job_scans_trips_once_without_nested_loop_joins_or_python_udfs(
    spark, awkward, executed_plan, job
):
    plan = executed_plan(job(spark, awkward))
    assert len(re.findall(r"FileScan.*yellow_trips", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)


@pytest.mark.parametrize(
    "job",
    [
        replace_resent_files,
        diff_resent_files,
        dedupe_across_files,
        publish_monthly_folders,
        route_fare_outliers,
        stream_match_reversals,
        stream_sliding_borough_paid,
    ],
)
def test_job_matches_sql_definition_without_broadcast(
    spark, awkward, nothing_is_small, job
):
    assert_matches_sql_definition(job(spark, awkward), job, awkward)
