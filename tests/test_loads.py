"""Tests for service table and warehouse loads: step ordering, failure handling and side tables."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from ridemill.plans.questions.ad_hoc import query_warehouse
from ridemill.plans.warehouse.alignment import align_mixed_type_files
from ridemill.plans.warehouse.refresh import (
    combine_service_tables,
    load_bucket,
    refresh_warehouse,
)
from ridemill.plans.warehouse.service_tables import (
    LoadReport,
    load_service,
    load_yellow_trips,
)
from ridemill.plans.warehouse.zone_table import load_zone_csv
from ridemill.services import GREEN, SERVICES, SERVICE_NAMES, YELLOW
from ridemill.sources.raw import get_input_path
from ridemill.sources.warehouse import Warehouse
from tests.comparing import collect_sorted_rows, list_parquet_files
from tests.making import (
    NOON,
    ZONE_LINES,
    as_arrow,
    make_data_dir,
    append_to_tables,
    record,
    write_file,
)


def test_rate_code_mode_is_computed_after_deduplication_and_before_filtering(
    spark, tmp_path
):
    rows = [
        *[record(YELLOW, rate_code_id=1, fare=0.0)] * 5,
        record(YELLOW, rate_code_id=2, fare=0.0),
        record(YELLOW, rate_code_id=2, distance=math.nan),
        record(YELLOW, rate_code_id=None, vendor_id=1),
        record(YELLOW, rate_code_id=math.nan, vendor_id=1),
        record(YELLOW, source_file="tied", rate_code_id=5, fare=0.0),
        record(YELLOW, source_file="tied", rate_code_id=3, fare=0.0),
        record(YELLOW, source_file="tied", rate_code_id=None, vendor_id=2),
        record(YELLOW, source_file="without codes", rate_code_id=None, vendor_id=3),
    ]
    trips_df = load_yellow_trips(spark, make_data_dir(tmp_path, yellow_trips=rows))
    assert collect_sorted_rows(trips_df.select("vendor_id", "rate_code_id")) == [
        (1, 2),
        (2, 3),
        (3, None),
    ]


@pytest.mark.parametrize("service", SERVICES, ids=SERVICE_NAMES)
def test_load_creates_table_returns_report_and_refuses_overwrite(
    spark, tmp_path, target, service
):
    rows = [record(service), record(service), record(service, source_file="april")]
    source_path = get_input_path(
        append_to_tables(tmp_path, **{service.raw_table: rows}), service.raw_table
    )
    report = load_service(spark, service, source_path, target)
    assert report == LoadReport(target, rows=2, columns=22 if service.metered else 8)
    assert spark.read.parquet(f"{target}/schema").schema == service.table_schema

    files_before = list_parquet_files(target)
    with pytest.raises(FileExistsError):
        load_service(spark, service, source_path, target)
    assert list_parquet_files(target) == files_before


def test_lossy_cast_fails_load_without_writing_rows(spark, tmp_path, target):
    data_dir = make_data_dir(
        tmp_path, yellow_trips=[record(YELLOW), record(YELLOW, passengers=1.5)]
    )
    with pytest.raises(
        SparkRuntimeException, match="passengers does not fit bigint: 1.5"
    ):
        refresh_warehouse(spark, data_dir, target)
    assert not list(Path(target).glob("yellow/loads/*/trips/*.parquet"))
    with pytest.raises(FileNotFoundError, match="no yellow load has finished"):
        Warehouse(spark, target).read("yellow")
    with pytest.raises(FileNotFoundError, match="no yellow load has finished"):
        combine_service_tables(spark, target)
    assert not Path(target, "combined").exists()


@pytest.mark.parametrize("column", ["ehail_fee", "trip_type"])
def test_green_load_requires_dropped_columns_in_source(spark, tmp_path, target, column):
    source_path = tmp_path / "green.parquet"
    pq.write_table(
        as_arrow("green_trips", [record(GREEN)]).drop_columns(column), source_path
    )
    with pytest.raises(ValueError, match=column):
        load_service(spark, GREEN, str(source_path), target)
    assert not Path(target).exists()


def test_second_refresh_fails_without_modifying_warehouse(spark, awkward, warehouse):
    files_before = list_parquet_files(warehouse)
    with pytest.raises(FileExistsError):
        refresh_warehouse(spark, awkward, warehouse)
    with pytest.raises(FileExistsError):
        combine_service_tables(spark, warehouse)
    assert list_parquet_files(warehouse) == files_before


def test_load_bucket_handles_mixed_types_and_column_names(spark, tmp_path, target):
    bucket = tmp_path / "bucket"
    zone_file = tmp_path / "zones.csv"
    string_timestamps = {
        "pickup_time": "2019-03-05T12:00:00",
        "dropoff_time": "2019-03-05 12:10:00",
    }
    write_file(bucket / "yellow/2019/a.parquet", [record(YELLOW)] * 2)
    write_file(bucket / "yellow/2019/with space [1].parquet", [record(YELLOW)])
    write_file(
        bucket / "yellow/2019/late/b.parquet",
        [record(YELLOW, passengers=1.0, **string_timestamps)],
    )
    write_file(bucket / "yellow/2018/c.parquet", [record(YELLOW)])
    write_file(
        bucket / "green/2019/a.parquet", [record(GREEN), record(GREEN, trip_type=2)]
    )
    noon_utc = NOON.replace(tzinfo=UTC)
    fhv_row = {
        "pickup_datetime": noon_utc,
        "dropOff_datetime": noon_utc,
        "PUlocationID": 1.0,
    }
    write_file(
        bucket / "fhv/2019/a.parquet", [fhv_row | {"SR.Flag": n} for n in (1, 1, 2)]
    )
    (bucket / "fhv/2019/read me.txt").write_text("not a trip file")
    zone_file.write_bytes(
        b'"LocationID","Borough","Zone","service_zone"\r\n1,"NA","NV","N/A"\r\n'
    )

    audit_df = load_bucket(spark, str(bucket), str(zone_file), target)
    assert collect_sorted_rows(audit_df) == [
        ("combined", 7, 4, NOON, NOON),
        ("fhv", 2, 8, NOON, NOON),
        ("green", 2, 22, NOON, NOON),
        ("yellow", 3, 22, NOON, NOON),
        ("zones", 1, 4, None, None),
    ]
    zones_sql = (
        "SELECT DISTINCT zones.* FROM fhv JOIN zones ON pickup_location_id = locationid"
    )
    assert collect_sorted_rows(query_warehouse(spark, target, zones_sql)) == [
        (1, "NA", "NV", "N/A")
    ]


def test_alignment_quarantines_raw_values_with_the_failing_column(
    spark, tmp_path, target
):
    valid_row = record(YELLOW, pickup_time=" 2019-03-10T02:30:00 ", dropoff_time=None)
    rows = [
        valid_row,
        valid_row | {"payment_type": 1.5},
        valid_row | {"tpep_dropoff_datetime": "soon"},
    ]
    aligned_df = align_mixed_type_files(
        spark, make_data_dir(tmp_path, yellow_retyped=rows), target
    )
    assert collect_sorted_rows(aligned_df.select("pickup_time")) == [
        (datetime(2019, 3, 10, 2, 30),)
    ]
    quarantined_rows = spark.read.parquet(f"{target}/verdict=quarantined").collect()
    raw_values = {
        row.failing_column: json.loads(row.raw_values) for row in quarantined_rows
    }
    assert raw_values.keys() == {"payment_type", "dropoff_time"}
    assert raw_values["payment_type"]["payment_type"] == 1.5
    assert raw_values["dropoff_time"]["tpep_dropoff_datetime"] == "soon"


def test_load_zone_csv_quarantines_invalid_lines(spark, awkward, target):
    zones_df = load_zone_csv(spark, awkward, target)
    assert collect_sorted_rows(zones_df.filter("locationid < 9")) == [
        (1, "North", "Harbour", "Inner"),
        (2, "North", 'Quay, "New" ', None),
        (5, None, "NULL", "Outer"),
    ]
    invalid_lines = [
        (n, ZONE_LINES[n - 1]) for n in (1, 5, 6, 8, 9, 10, 11, 12, 13, 14)
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{target}/invalid_lines/*"))
        == invalid_lines
    )
