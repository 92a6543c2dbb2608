"""Tests for the side tables that audit jobs write and the data quality issues they detect."""

import json
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from ridemill.operators.cleaning import normalise
from ridemill.plans.quality.duplicates import dedupe_across_files
from ridemill.plans.quality.files import audit_load_by_file, preview_raw_files
from ridemill.plans.quality.monitoring import find_volume_outages, measure_file_drift
from ridemill.plans.quality.rejects import (
    quarantine_rejected_trips,
    strict_cleaning_funnel,
)
from ridemill.schemas import RAW_FHV_SCHEMA
from ridemill.services import FHV, SERVICES, YELLOW
from ridemill.sources.raw import read_raw
from tests.comparing import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_sorted_rows,
    select,
)
from tests.making import make_data_dir, record, write_file


def test_quarantine_preserves_all_raw_rows(spark, awkward, target):
    quarantine_rejected_trips(spark, awkward, target)
    for service in SERVICES:
        stored_df = spark.read.parquet(f"{target}/{service.name}").select(
            service.raw_schema.names
        )
        raw_df = read_raw(spark, awkward, service)
        assert collect_sorted_rows(
            normalise(stored_df, service)
        ) == collect_sorted_rows(normalise(raw_df, service))
        accepted_count = spark.read.parquet(
            f"{target}/{service.name}/accepted=true"
        ).count()
        expected = select(
            awkward, f"SELECT count(*) FROM trips WHERE service = '{service.name}'"
        )
        assert [(accepted_count,)] == expected


def test_strict_cleaning_writes_only_complete_rows(spark, awkward, target):
    funnel_df = strict_cleaning_funnel(spark, awkward, target).filter(
        "complete_rows > 0"
    )
    stored_df = spark.read.parquet(f"{target}/yellow", f"{target}/green")
    counts = collect_sorted_rows(funnel_df.select("source_file", "complete_rows"))
    assert counts == collect_sorted_rows(stored_df.groupBy("source_file").count())
    assert stored_df.dropna().count() == stored_df.count() > 0


def test_dedupe_writes_distinct_records_with_all_raw_columns(spark, awkward, target):
    dedupe_across_files(spark, awkward, target)
    for service in SERVICES:
        raw_df = read_raw(spark, awkward, service).drop("source_file")
        stored_df = spark.read.parquet(f"{target}/{service.name}").select(
            raw_df.columns
        )
        assert_same_rows(
            normalise(stored_df, service),
            set(collect_sorted_rows(normalise(raw_df, service))),
        )


@pytest.mark.parametrize("files", [64, 150])
def test_dedupe_tracks_duplicates_across_many_files(spark, tmp_path, files):
    rows = [
        record(FHV, source_file=f"file {n}", pickup_location_id=location_id)
        for n in range(files)
        for location_id in (-1, -1, n % 7)
    ]
    data_dir = make_data_dir(tmp_path, fhv_trips=rows)
    assert_matches_sql_definition(
        dedupe_across_files(spark, data_dir), dedupe_across_files, data_dir
    )


def test_audit_writes_a_preview_of_every_file(spark, tmp_path, target):
    rows = [record(FHV, source_file="long", pickup_location_id=n) for n in range(3000)]
    rows += [record(FHV, source_file="short", pickup_location_id=-1)] * 2
    audit_load_by_file(spark, make_data_dir(tmp_path, fhv_trips=rows), target)
    previews = spark.read.parquet(target).collect()
    assert Counter(row.source_file for row in previews) == {"long": 5, "short": 2}
    for row in previews:
        values = json.loads(row.record)
        assert row.column_names.split(", ") == list(values) == RAW_FHV_SCHEMA.names[1:]
        assert (values["pulocationid"] == -1) == (row.source_file == "short")


def test_previews_preserve_source_columns(spark, tmp_path, target):
    data_dir = make_data_dir(tmp_path)
    row = {
        "pickup_datetime": "2019-03-05 12:00:00",
        "dropOff_datetime": "",
        "Airport.Fee": 1.5,
    }
    write_file(tmp_path / "fhv_trips.parquet/april", [row])
    assert collect_sorted_rows(
        audit_load_by_file(spark, data_dir, target).select("raw_rows")
    ) == [(1,)]
    for previews_df in (preview_raw_files(spark, data_dir), spark.read.parquet(target)):
        ((column_names, record_json),) = collect_sorted_rows(
            previews_df.select("column_names", "record")
        )
        assert column_names == "pickup_datetime, dropOff_datetime, Airport.Fee"
        assert json.loads(record_json) == row


@pytest.mark.parametrize(
    "gaps",
    [
        [("01-01", "01-02", 60), ("03-01", "03-31", 795), ("11-01", "12-31", 1587)],
        [("01-01", "01-31", 822), ("03-01", "04-30", 1587), ("12-30", "12-31", 60)],
        [("01-01", "03-02", 1614), ("12-01", "12-31", 795)],
    ],
)
def test_consecutive_missing_days_are_reported_as_one_outage(spark, tmp_path, gaps):
    days = [datetime(2019, 1, 1, 12) + timedelta(days=n) for n in range(365)]
    rows = [
        record(FHV, pickup_time=day, pickup_location_id=n)
        for day in days
        if not any(start <= f"{day:%m-%d}" <= end for start, end, _ in gaps)
        for n in range(3 if day.weekday() == 6 else 30)
    ]
    actual = collect_sorted_rows(
        find_volume_outages(spark, make_data_dir(tmp_path, fhv_trips=rows))
    )
    assert [(f"{row[1]:%m-%d}", f"{row[2]:%m-%d}", row[4]) for row in actual] == gaps


def test_outage_detection_accounts_for_weekly_seasonality(spark, tmp_path):
    days = [datetime(2019, 1, 1, 12) + timedelta(days=n) for n in range(365)]
    outage_volumes = {datetime(2019, 7, 9, 12): 0, datetime(2019, 7, 10, 12): 2}
    rows = [
        record(FHV, pickup_time=day, pickup_location_id=n)
        for day in days
        for n in range(outage_volumes.get(day, 3 if day.weekday() == 6 else 30))
    ]
    control_rows = [record(YELLOW, pickup_time=day) for day in days]
    outages_df = find_volume_outages(
        spark, make_data_dir(tmp_path, fhv_trips=rows, yellow_trips=control_rows)
    )
    assert collect_sorted_rows(outages_df) == [
        ("fhv", date(2019, 7, 9), date(2019, 7, 10), 2, 60, 1)
    ]


def test_file_drift_reports_most_divergent_value(spark, tmp_path):
    vendors_by_file = {"a": [1, 1, 2, 2], "b": [1, 1, 2, 2], "odd": [1, 4, 4, 4]}
    rows = [
        record(YELLOW, source_file=file, vendor_id=n)
        for file in vendors_by_file
        for n in vendors_by_file[file]
    ]
    drift_df = measure_file_drift(spark, make_data_dir(tmp_path, yellow_trips=rows))
    assert collect_sorted_rows(drift_df.filter("drift > 0.5")) == [
        ("yellow", "odd", "vendor_id", 4, 0.75, 4, 0.75)
    ]
