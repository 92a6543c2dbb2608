"""Test that streaming results are independent of batching, restarts and redelivery."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridemill.catalog import STREAMS
from ridemill.services import FHV, SERVICES, YELLOW
from ridemill.streaming.lateness import stream_split_late_trips
from ridemill.streaming.loading import stream_dedupe_fhv, stream_load_yellow_files
from ridemill.streaming.reversals import stream_match_reversals
from ridemill.streaming.totals import stream_zone_sessions
from tests.comparing import (
    assert_matches_sql_definition,
    collect_sorted_rows,
    list_parquet_files,
)
from tests.making import (
    NOON,
    as_arrow,
    make_edge_case_tables,
    append_to_tables,
    record,
    write_file,
)

TRIP_TABLES = [service.raw_table for service in SERVICES]
WHOLE_FILE_STREAMS = (stream_load_yellow_files, stream_split_late_trips)


def delete_last_commit(target: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(target, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


@pytest.mark.parametrize(
    "job", [job for job in STREAMS if job not in WHOLE_FILE_STREAMS]
)
def test_stream_handles_out_of_order_rows_and_recovers_from_crash(
    spark, tmp_path, target, job
):
    tables = make_edge_case_tables(seed=1)
    trips = {name: tables.pop(name) for name in TRIP_TABLES}
    for rows in trips.values():
        random.Random(0).shuffle(rows)
    first, second, third = (
        {name: rows[n::3] for name, rows in trips.items()} for n in range(3)
    )

    data_dir = append_to_tables(tmp_path, **tables, **first)
    append_to_tables(tmp_path, **second)
    assert_matches_sql_definition(
        job(spark, data_dir, target, files_per_batch=1), job, data_dir
    )

    delete_last_commit(target)
    append_to_tables(tmp_path, **third)
    job(spark, data_dir, target, files_per_batch=1)
    files_before = list_parquet_files(target)
    assert_matches_sql_definition(
        job(spark, data_dir, target, files_per_batch=1), job, data_dir
    )
    assert list_parquet_files(target) == files_before


def test_stream_deduplicates_each_raw_file_independently(spark, tmp_path, target):
    raw_table = as_arrow("yellow_trips", [record(YELLOW)] * 3).drop_columns(
        "source_file"
    )
    source_dir = tmp_path / "yellow_trips.parquet"
    source_dir.mkdir()
    for name in ("march.parquet", "march again.parquet"):
        pq.write_table(
            raw_table.rename_columns({"vendorid": "VendorID"}), source_dir / name
        )
    loaded_df = stream_load_yellow_files(
        spark, str(tmp_path), target, files_per_batch=1
    )
    assert collect_sorted_rows(loaded_df.select("vendor_id")) == [(1,), (1,)]


def test_stream_reads_each_file_with_its_own_schema(spark, tmp_path, target):
    source_dir = tmp_path / "yellow_trips.parquet"
    source_dir.mkdir()
    assert stream_load_yellow_files(spark, str(tmp_path), target).isEmpty()
    write_file(source_dir / "whole [1] 50%.parquet", [record(YELLOW, passengers=1)])
    stream_load_yellow_files(spark, str(tmp_path), target)
    write_file(
        source_dir / "text", [record(YELLOW, passengers=2.0, pickup_time=str(NOON))]
    )
    loaded_df = stream_load_yellow_files(spark, str(tmp_path), target)
    assert collect_sorted_rows(loaded_df.select("passengers", "pickup_time")) == [
        (1, NOON),
        (2, NOON),
    ]


def test_stream_fails_when_source_file_is_split_evenly_across_batches(
    spark, tmp_path, target
):
    for fares in ((1.0, 2.0), (3.0, 4.0)):
        append_to_tables(
            tmp_path, yellow_trips=[record(YELLOW, fare=fare) for fare in fares]
        )
    with pytest.raises(StreamingQueryException, match="comes with 2 of other content"):
        stream_load_yellow_files(spark, str(tmp_path), target, files_per_batch=1)


@pytest.mark.parametrize("job", [stream_dedupe_fhv, stream_match_reversals])
def test_batch_prunes_history_partitions_of_other_months(spark, tmp_path, target, job):
    def append_month(month: int) -> str:
        time = NOON.replace(month=month)
        yellow_rows = [
            record(YELLOW, pickup_time=time, fare=fare) for fare in (10.0, -10.0)
        ]
        return append_to_tables(
            tmp_path,
            yellow_trips=yellow_rows,
            fhv_trips=[record(FHV, pickup_time=time)],
        )

    job(spark, append_month(3), target)
    march_files = {
        file: file.read_bytes()
        for file in Path(target).glob("*/*/part=201903/*.parquet")
    }
    # Corrupt the March partition so that any batch reading it fails.
    for file in march_files:
        file.write_text("unreadable")
    data_dir = append_month(4)
    job(spark, data_dir, target)
    for file, content in march_files.items():
        file.write_bytes(content)
    assert march_files and job(spark, data_dir, target).count() == 2


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_lateness_uses_arrival_order_not_file_mtime(
    spark, tmp_path, target, files_per_batch
):
    late_row = record(YELLOW, source_file="april", pickup_time=datetime(2019, 1, 1))
    append_to_tables(tmp_path, yellow_trips=[late_row])
    os.utime(next(tmp_path.glob("yellow_trips.parquet/*")), (1e9, 1e9))
    arrivals = [("march", datetime(2019, 4, 1)), ("april", datetime(2019, 5, 1))]
    data_dir = append_to_tables(
        tmp_path, yellow_trips=[record(YELLOW)], bucket_files=arrivals
    )
    assert collect_sorted_rows(
        stream_split_late_trips(spark, data_dir, target, files_per_batch)
    ) == [
        ("april", datetime(2019, 2, 26, 12), 0, 1, 0, 0),
        ("march", None, 1, 0, 0, 0),
    ]


def test_late_row_merges_two_sessions(spark, tmp_path, target):
    start, middle, end = (NOON + timedelta(minutes=n) for n in (0, 15, 30))
    data_dir = append_to_tables(
        tmp_path, yellow_trips=[record(YELLOW, pickup_time=t) for t in (start, end)]
    )
    assert stream_zone_sessions(spark, data_dir, target).count() == 2
    append_to_tables(tmp_path, yellow_trips=[record(YELLOW, pickup_time=middle)])
    assert collect_sorted_rows(stream_zone_sessions(spark, data_dir, target)) == [
        (1, start, end, 3, 39.9)
    ]


def test_late_future_and_undated_rows_are_quarantined_with_reason(
    spark, tmp_path, target
):
    cutoff = NOON - timedelta(days=7)
    late = cutoff - timedelta(seconds=1)
    future = datetime(2088, 1, 1)
    rows = [
        record(YELLOW, source_file="april", pickup_time=t) for t in (cutoff, late, None)
    ]
    data_dir = append_to_tables(
        tmp_path,
        yellow_trips=[record(YELLOW), record(YELLOW, pickup_time=future), *rows],
        bucket_files=[("march", datetime(2019, 4, 1)), ("april", datetime(2019, 5, 1))],
    )
    stream_split_late_trips(spark, data_dir, target)
    on_time_df = spark.read.parquet(f"{target}/on_time/*").select("pickup_time")
    quarantined_df = spark.read.parquet(f"{target}/set_aside/*").select(
        "reason", "pickup_time"
    )
    assert collect_sorted_rows(on_time_df) == [(cutoff,), (NOON,)]
    assert collect_sorted_rows(quarantined_df) == [
        ("future", future),
        ("late", late),
        ("undated", None),
    ]
