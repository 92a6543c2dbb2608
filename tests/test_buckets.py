"""Tests for bucket ingestion: arbitrary file names, schema drift, unreadable and modified files."""

import json
import math
import os
from datetime import datetime
from pathlib import Path

import pytest

from ridemill.plans.quality.delivered import check_delivered_schemas
from ridemill.plans.warehouse.bucket import load_new_bucket_files
from ridemill.plans.warehouse.refresh import load_bucket
from ridemill.plans.warehouse.resends import replace_resent_files
from ridemill.plans.warehouse.service_tables import load_service_files
from ridemill.services import FHV, GREEN, YELLOW
from ridemill.sources.warehouse import TABLE_SCHEMAS, Warehouse
from tests.comparing import assert_same_rows, collect_sorted_rows, list_parquet_files
from tests.making import make_data_dir, record, write_file


@pytest.fixture
def bucket(tmp_path) -> Path:
    for service in (YELLOW, GREEN, FHV):
        write_file(
            tmp_path / f"bucket/{service.name}/2019/march.parquet", [record(service)]
        )
    (tmp_path / "bucket/zones.csv").write_text("1,North,Harbour,Inner")
    return tmp_path / "bucket"


def make_schema_drift_record(**overrides: object) -> dict:
    """Build a record with a string timestamp and mixed-case, extra and missing columns."""
    row = record(
        YELLOW, **{"pickup_time": "2019-04-01T08:00:00", "passengers": 2.0} | overrides
    )
    row |= {"PULocationID": row.pop("pulocationid"), "airport_fee": 1.25}
    del row["congestion_surcharge"]
    return row


def test_load_detects_parquet_by_content_and_reports_unreadable_files(
    spark, tmp_path, target
):
    file_names = [
        "a.parquet",
        "b.PARQUET",
        "c.parq",
        "000000_0",
        "_e",
        "_old/f",
        "50% ü+[g].parquet",
    ]
    for fare, name in enumerate(file_names, start=1):
        write_file(tmp_path / "files" / name, [record(YELLOW, fare=float(fare))])
    (tmp_path / "files/notes.parquet").write_text("not a trip file")
    trips_df = load_service_files(spark, "yellow", str(tmp_path / "files"), target)
    assert collect_sorted_rows(trips_df.select("fare")) == [(n,) for n in range(1, 8)]
    stored_df = spark.read.parquet(f"{target}/loads/*/trips").select("source_file")
    assert_same_rows(stored_df, [(f"files/{name}",) for name in file_names])
    unreadable_df = spark.read.parquet(f"{target}/loads/*/unreadable")
    assert collect_sorted_rows(unreadable_df) == [
        ("files/notes.parquet", "not a Parquet file")
    ]


def test_full_load_fails_on_truncated_file(spark, bucket, target):
    # Truncate the file to simulate an interrupted upload.
    parquet_bytes = (bucket / "fhv/2019/march.parquet").read_bytes()
    (bucket / "fhv/2019/april.parquet").write_bytes(parquet_bytes[:100])
    with pytest.raises(
        ValueError, match="damaged Parquet files: fhv/2019/april.parquet"
    ):
        load_service_files(spark, "fhv", str(bucket / "fhv/2019"), target)


def test_incremental_load_with_schema_drift_is_idempotent_and_matches_full_load(
    spark, bucket, target, tmp_path
):
    load_bucket(spark, str(bucket), str(bucket / "zones.csv"), target)
    files_before = list_parquet_files(target)
    write_file(
        bucket / "yellow/2019/april",
        [
            make_schema_drift_record(),
            make_schema_drift_record(),
            make_schema_drift_record(fare=0.0),
        ],
    )
    (bucket / "green/2019_notes").write_text("not a trip file")
    expected = [
        ("fhv", "fhv/2019/march.parquet", "loaded", 1, 0, 1, 0),
        ("green", "green/2019/march.parquet", "loaded", 1, 0, 1, 13.3),
        ("green", "green/2019_notes", "unreadable", 0, 0, 0, 0),
        ("yellow", "yellow/2019/april", "loaded", 3, 0, 1, 13.3),
        ("yellow", "yellow/2019/march.parquet", "loaded", 1, 0, 1, 13.3),
    ]
    assert (
        collect_sorted_rows(load_new_bucket_files(spark, str(bucket), target))
        == expected
    )
    files_after = list_parquet_files(target)
    assert (
        collect_sorted_rows(load_new_bucket_files(spark, str(bucket), target))
        == expected
    )
    assert files_before < files_after == list_parquet_files(target)

    full_load_dir = str(tmp_path / "rebuilt")
    load_bucket(spark, str(bucket), str(bucket / "zones.csv"), full_load_dir)
    for table in TABLE_SCHEMAS:
        incremental_df, full_df = (
            Warehouse(spark, path).read(table) for path in (target, full_load_dir)
        )
        assert collect_sorted_rows(incremental_df) == collect_sorted_rows(full_df)


def test_incremental_load_quarantines_cast_failures_and_rejects_modified_file(
    spark, tmp_path, target
):
    file = tmp_path / "bucket/yellow/2019/april"
    bucket = str(tmp_path / "bucket")
    rows = [
        make_schema_drift_record(),
        make_schema_drift_record(passengers=1.5),
        make_schema_drift_record(pickup_time="soon"),
    ]
    write_file(file, rows)
    counts_df = load_new_bucket_files(spark, bucket, target).drop(
        "service", "source_file"
    )
    assert collect_sorted_rows(counts_df) == [("loaded", 3, 2, 1, 13.3)]
    rejected_rows = Warehouse(spark, target).service_table(YELLOW).rejected().collect()
    raw_values = {
        row.failing_column: json.loads(row.raw_values) for row in rejected_rows
    }
    assert raw_values["passengers"]["passenger_count"] == 1.5
    assert raw_values["pickup_time"]["tpep_pickup_datetime"] == "soon"

    write_file(file, rows[::-1])
    load_new_bucket_files(spark, bucket, target)
    write_file(file, [make_schema_drift_record(tip=3.0), *rows[1:]])
    with pytest.raises(
        ValueError, match="3 rows and now comes with 3 of other content"
    ):
        load_new_bucket_files(spark, bucket, target)


def test_loaded_file_is_skipped_and_can_be_resent(spark, tmp_path, target):
    file = tmp_path / "bucket/yellow/2019/march"
    bucket = str(tmp_path / "bucket")
    write_file(file, [record(YELLOW)])
    load_new_bucket_files(spark, bucket, target)
    resent_row = record(
        YELLOW, source_file="yellow/2019/march", delivered_at=datetime(2020, 1, 1)
    )
    resent_dir = make_data_dir(
        tmp_path, yellow_resent=[resent_row | {"total_amount": 20.0}]
    )
    replace_resent_files(spark, resent_dir, f"{target}/yellow")

    # Corrupt the file but preserve its size and mtime, so only rereading it would detect the change.
    file_stat = file.stat()
    file.write_bytes(bytes(file_stat.st_size))
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    assert collect_sorted_rows(
        load_new_bucket_files(spark, bucket, target).select("paid")
    ) == [(20,)]


def test_schema_check_reports_drift_previews_and_unreadable_files(
    spark, bucket, target
):
    write_file(
        bucket / "yellow/2019/april",
        [make_schema_drift_record(tip=tip) for tip in [math.nan, *range(6)]],
    )
    (bucket / "fhv/2019/read me").write_text("not a trip file")
    report_df = check_delivered_schemas(spark, str(bucket), target)
    april_columns = {
        row[2]: row[3:]
        for row in collect_sorted_rows(report_df)
        if row[1] == "yellow/2019/april"
    }
    assert len(april_columns) == 19
    assert april_columns["airport_fee"] == ("airport_fee", "double", None, "extra", 7)
    assert april_columns["congestion_surcharge"] == (None, None, "double", "missing", 0)
    assert april_columns["passenger_count"] == (
        "passenger_count",
        "double",
        "bigint",
        "retyped",
        7,
    )
    assert april_columns["pulocationid"] == (
        "PULocationID",
        "bigint",
        "bigint",
        "ok",
        7,
    )
    assert april_columns["tip_amount"] == ("tip_amount", "double", "double", "ok", 6)

    previews_df = spark.read.parquet(f"{target}/previews").filter(
        "source_file LIKE '%april'"
    )
    assert [
        json.loads(row[-1])["tip_amount"] for row in collect_sorted_rows(previews_df)
    ] == ["NaN", 0, 1, 2, 3]
    unreadable_df = spark.read.parquet(f"{target}/unreadable")
    assert collect_sorted_rows(unreadable_df) == [
        ("fhv/2019/read me", "not a Parquet file")
    ]
