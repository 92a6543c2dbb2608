"""Test that stored tables stay correct across restarts, resent files and zone lookup updates."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill import schemas
from ridemill.operators.frames import literal_frame
from ridemill.plans.demand.by_zone import pickups_by_zone
from ridemill.plans.questions.sheets import answer_stored_label_sheet
from ridemill.plans.revenue.takings import paid_by_zone
from ridemill.plans.warehouse.publishing import publish_monthly_folders
from ridemill.plans.warehouse.refresh import refresh_warehouse
from ridemill.plans.warehouse.resends import replace_resent_files
from ridemill.plans.warehouse.restart import load_unfinished_files
from ridemill.plans.warehouse.update import apply_changes, update_warehouse
from ridemill.plans.warehouse.zone_table import merge_zone_edition
from ridemill.plans.warehouse.zone_totals import ZoneTotals, maintain_zone_totals
from ridemill.schemas import RAW_YELLOW_RESENT_SCHEMA
from ridemill.services import FHV, GREEN, YELLOW
from ridemill.sources import tracked
from ridemill.sources.tables import save_rows
from ridemill.sources.tracked import TrackedTable
from ridemill.sources.versioned import VersionedTable
from ridemill.sources.warehouse import Warehouse
from ridemill.streaming.loading import stream_load_yellow_files
from tests.comparing import collect_sorted_rows, list_parquet_files
from tests.making import ZONES, as_arrow, make_data_dir, append_to_tables, record

FIRST_RESEND = datetime(2020, 1, 1)
SECOND_RESEND = datetime(2020, 2, 1)


def make_delivery(
    spark: SparkSession, delivered_at: datetime | None, **file_fares: list[float]
) -> DataFrame:
    """Build one raw yellow row per fare in each named file, with total_amount equal to the fare."""
    rows = [
        record(
            YELLOW,
            source_file=name,
            delivered_at=delivered_at,
            fare=fare,
            total_amount=fare,
        )
        for name, fares in file_fares.items()
        for fare in fares
    ]
    return spark.createDataFrame(
        as_arrow("yellow_resent", rows), RAW_YELLOW_RESENT_SCHEMA
    )


def read_stored_fares(table: TrackedTable) -> list[tuple]:
    return collect_sorted_rows(table.read().select("source_file", "fare"))


def test_restart_loads_only_uncommitted_files(spark, target):
    table = TrackedTable(spark, target, YELLOW)
    raw_df = make_delivery(spark, None, a=[1], b=[2, 3], c=[4])
    a, b, c = table.pending(raw_df)
    table.commit(table.write([a], raw_df), [a])
    table.write([b], raw_df.filter("fare_amount != 3"))
    assert read_stored_fares(table) == [("a", 1)]

    assert table.load(raw_df) == [b, c]
    assert read_stored_fares(table) == [("a", 1), ("b", 2), ("b", 3), ("c", 4)]
    assert (
        spark.read.parquet(
            *(table.part(load, "trips") for load in table.loads())
        ).count()
        == 4
    )

    files_before = list_parquet_files(target)
    assert table.load(raw_df) == []
    assert list_parquet_files(target) == files_before


def test_failed_load_preserves_previously_committed_files(spark, target, monkeypatch):
    monkeypatch.setattr(tracked, "ROWS_PER_COMMIT", 2)
    table = TrackedTable(spark, target, YELLOW)
    raw_df = make_delivery(spark, None, a=[1], b=[2], c=[3])
    with pytest.raises(SparkRuntimeException, match="passengers does not fit"):
        table.load(
            raw_df.withColumn(
                "passenger_count", F.expr("if(source_file = 'c', 0.5D, 1D)")
            )
        )
    assert read_stored_fares(table) == [("a", 1), ("b", 2)]
    assert [delivery[:3] for delivery in table.load(raw_df)] == [("c", None, 1)]


def test_resend_replaces_only_its_own_file_and_stale_resends_are_ignored(spark, target):
    table = TrackedTable(spark, target, YELLOW)
    table.load(make_delivery(spark, None, kept=[1]))
    initial_files = list_parquet_files(target)
    table.load(make_delivery(spark, None, resent=[2, 3], emptied=[4]))
    table.load(make_delivery(spark, SECOND_RESEND, resent=[5], emptied=[0]))
    assert read_stored_fares(table) == [("kept", 1), ("resent", 5)]
    assert initial_files < list_parquet_files(target)

    assert table.load(make_delivery(spark, FIRST_RESEND, resent=[6, 7])) == []
    assert table.load(make_delivery(spark, SECOND_RESEND, resent=[5])) == []
    assert read_stored_fares(table) == [("kept", 1), ("resent", 5)]


def test_load_raises_when_row_count_changes_without_resend(spark, target):
    table = TrackedTable(spark, target, YELLOW)
    table.load(make_delivery(spark, None, a=[1]))
    with pytest.raises(ValueError, match="loaded with 1 rows and now comes with 2"):
        table.load(make_delivery(spark, None, a=[1, 2]))


def test_load_raises_when_content_changes_without_resend(spark, target):
    table = TrackedTable(spark, target, YELLOW)
    table.load(make_delivery(spark, None, a=[1, 1, 2]))
    assert table.load(make_delivery(spark, None, a=[2, 1, 1])) == []
    with pytest.raises(ValueError, match="comes with 3 of other content"):
        table.load(make_delivery(spark, None, a=[3, 3, 2]))


def test_old_delivery_stays_readable_until_the_new_one_is_committed(spark, target):
    table = TrackedTable(spark, target, YELLOW)
    resent_df = make_delivery(spark, FIRST_RESEND, a=[9])
    table.load(make_delivery(spark, None, a=[1, 2], b=[3]))
    pending = table.pending(resent_df)
    load = table.write(pending, resent_df)
    assert read_stored_fares(table) == [("a", 1), ("a", 2), ("b", 3)]
    table.commit(load, pending)
    assert read_stored_fares(table) == [("a", 9), ("b", 3)]


def test_read_and_load_reject_directory_that_is_not_a_tracked_table(spark, target):
    table = TrackedTable(spark, target, YELLOW)
    raw_df = make_delivery(spark, None, a=[1])
    save_rows(raw_df, target)
    with pytest.raises(FileNotFoundError, match="no yellow load"):
        table.read()
    with pytest.raises(ValueError, match="other than a service table"):
        table.load(raw_df)


def test_output_file_count_is_independent_of_shuffle_partitions_and_deliveries(
    spark, target
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 500)
    raw_df = make_delivery(
        session, None, **{f"file {n}": list(range(1, 50)) for n in range(20)}
    )
    TrackedTable(session, target, YELLOW).load(raw_df)
    assert len(list(Path(target).glob("loads/*/trips/*.parquet"))) <= 2


def test_resend_restart_and_streaming_loads_update_refreshed_warehouse(
    spark, tmp_path, target
):
    def get_row_counts() -> list[int]:
        tables = ("yellow", "green", "fhv", "combined")
        return [Warehouse(spark, target).read(table).count() for table in tables]

    trips = {service.raw_table: [record(service)] for service in (YELLOW, GREEN, FHV)}
    data_dir = make_data_dir(tmp_path, **trips)
    refresh_warehouse(spark, data_dir, target)
    resent_rows = [
        record(YELLOW, delivered_at=FIRST_RESEND, fare=fare) for fare in (1.0, 2.0)
    ]
    replace_resent_files(
        spark, append_to_tables(tmp_path, yellow_resent=resent_rows), f"{target}/yellow"
    )
    assert get_row_counts() == [2, 1, 1, 4]
    append_to_tables(tmp_path, yellow_trips=[record(YELLOW, source_file="april")])
    load_unfinished_files(spark, data_dir, target)
    assert get_row_counts() == [3, 1, 1, 5]
    append_to_tables(tmp_path, yellow_trips=[record(YELLOW, source_file="may")])
    stream_load_yellow_files(spark, data_dir, f"{target}/yellow")
    assert get_row_counts() == [4, 1, 1, 6]


def test_warehouse_update_applies_changes_exactly_once(spark, tmp_path, target):
    data_dir = make_data_dir(
        tmp_path,
        yellow_trips=[record(YELLOW)],
        fhv_trips=[record(FHV)],
        yellow_resent=[
            record(YELLOW, delivered_at=FIRST_RESEND, total_amount=n) for n in (4, 5)
        ],
        zone_lookup=ZONES,
        zone_csv_lines=[(1, "header"), (2, "1,North,Marina,Inner")],
    )
    assert collect_sorted_rows(update_warehouse(spark, data_dir, target)) == [
        ("paid", "Harbour", 13.3, 0),
        ("paid", "Marina", 0, 9),
        ("period", "afternoon", 2, 3),
        ("season", "Spring", 2, 3),
        ("weekday", "Tuesday", 2, 3),
        ("zone", "Harbour", 2, 0),
        ("zone", "Marina", 0, 3),
    ]
    assert Warehouse(spark, target).versions("combined").latest().count() == 3
    files_before = list_parquet_files(target)
    assert (
        apply_changes(spark, data_dir, target)
        .filter("amount_before != amount_after")
        .isEmpty()
    )
    assert list_parquet_files(target) == files_before


def test_reports_use_merged_zone_lookup(spark, tmp_path, target):
    zone_tables = {
        "zone_lookup": ZONES[:1],
        "zone_csv_lines": [(1, "1,North,Marina,Inner")],
    }
    data_dir = make_data_dir(tmp_path, fhv_trips=[record(FHV)], **zone_tables)
    refresh_warehouse(spark, data_dir, target)
    merge_zone_edition(spark, data_dir, target)
    assert collect_sorted_rows(pickups_by_zone(spark, target).select("zone_name")) == [
        ("Marina",)
    ]


def test_maintain_zone_totals_is_idempotent(spark, tmp_path, target):
    resent_rows = [
        record(YELLOW, delivered_at=FIRST_RESEND, total_amount=n) for n in (4, 5)
    ]
    data_dir = make_data_dir(
        tmp_path, yellow_trips=[record(YELLOW)], yellow_resent=resent_rows
    )
    for _ in range(2):
        assert collect_sorted_rows(maintain_zone_totals(spark, data_dir, target)) == [
            (1, 1, 2, 13.3, 9)
        ]


def test_republishing_month_removes_stale_partitions(spark, tmp_path, target):
    green_rows = [record(GREEN), record(GREEN, pickup_time=datetime(2019, 4, 1))]
    publish_monthly_folders(
        spark, make_data_dir(tmp_path / "old", green_trips=green_rows), target
    )
    data_dir = make_data_dir(tmp_path / "new", yellow_trips=[record(YELLOW)])
    result_df = publish_monthly_folders(spark, data_dir, target, month="2019-03")
    assert collect_sorted_rows(result_df.select("service", "pickup_month")) == [
        ("green", 4),
        ("yellow", 3),
    ]


def test_reports_reflect_incremental_warehouse_loads(spark, tmp_path, target):
    data_dir = make_data_dir(
        tmp_path, yellow_trips=[record(YELLOW)], fhv_trips=[record(FHV)]
    )
    Warehouse(spark, target).versions("zones").write(
        literal_frame(spark, ZONES, schemas.ZONES_SCHEMA), 0
    )
    assert load_unfinished_files(spark, data_dir, target).count() == 2
    assert collect_sorted_rows(paid_by_zone(spark, target).select("total_paid")) == [
        (13.3,)
    ]

    append_to_tables(
        tmp_path,
        yellow_trips=[record(YELLOW, source_file="april", total_amount=100.0)],
        yellow_resent=[record(YELLOW, delivered_at=FIRST_RESEND, total_amount=20.0)],
    )
    stream_load_yellow_files(spark, data_dir, f"{target}/yellow")
    replace_resent_files(spark, data_dir, f"{target}/yellow")
    assert collect_sorted_rows(paid_by_zone(spark, target).select("total_paid")) == [
        (120,)
    ]
    assert ("weekday", "Tuesday", 3) in collect_sorted_rows(
        answer_stored_label_sheet(spark, target)
    )


def test_zone_totals_retract_replaced_file_exactly_once(spark, target):
    totals = ZoneTotals(spark, target)
    totals.apply(make_delivery(spark, None, a=[1, 1, 2], b=[4]))
    assert collect_sorted_rows(totals.read()) == [(1, 3, 700)]
    totals.apply(make_delivery(spark, FIRST_RESEND, a=[8]))
    totals.apply(make_delivery(spark, SECOND_RESEND, a=[0]))
    assert collect_sorted_rows(totals.read()) == [(1, 1, 400)]

    files_before = list_parquet_files(target)
    totals.apply(make_delivery(spark, SECOND_RESEND, a=[0]))
    totals.apply(make_delivery(spark, FIRST_RESEND, a=[8]))
    assert list_parquet_files(target) == files_before


def test_zone_totals_recover_from_journal_after_crash(spark, target):
    totals = ZoneTotals(spark, target)
    resent_df = make_delivery(spark, FIRST_RESEND, a=[8])
    totals.apply(make_delivery(spark, None, a=[1], b=[4]))
    totals.apply(resent_df)
    max(Path(target).glob("totals/v*/_SUCCESS")).unlink()
    totals.apply(resent_df)
    assert collect_sorted_rows(totals.read()) == [(1, 2, 1200)]


def test_merge_zone_edition_is_idempotent(spark, awkward, target):
    merged_df = merge_zone_edition(spark, awkward, target)
    stored_df = VersionedTable(spark, f"{target}/zones", schemas.ZONES_SCHEMA).latest()
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        merged_df.select(stored_df.columns)
    )

    files_before = list_parquet_files(f"{target}/zones")
    rerun_df = merge_zone_edition(spark, awkward, target)
    assert {row.action for row in rerun_df.collect()} == {"unchanged", "retained"}
    assert list_parquet_files(f"{target}/zones") == files_before


def test_republishing_month_does_not_read_or_write_other_partitions(
    spark, tmp_path, target
):
    april_row = record(YELLOW, pickup_time=datetime(2019, 4, 1))
    data_dir = make_data_dir(tmp_path, yellow_trips=[record(YELLOW), april_row])
    publish_monthly_folders(spark, data_dir, target)
    (april_file,) = Path(target).glob(
        "service=yellow/pickup_year=2019/pickup_month=4/*.parquet"
    )
    # Corrupt the April partition so that reading or overwriting it fails the test.
    april_file.write_text("unreadable")

    append_to_tables(
        tmp_path,
        yellow_trips=[record(YELLOW, total_amount=20.0), april_row | {"vendorid": 2}],
    )
    result_df = publish_monthly_folders(spark, data_dir, target, month="2019-03")
    assert collect_sorted_rows(
        result_df.filter("pickup_month = 3").select("total_amount")
    ) == [(13.3,), (20,)]
    assert april_file.read_text() == "unreadable"
    (backup_dir,) = Path(target).glob("_history/*/replaced")
    assert collect_sorted_rows(
        spark.read.parquet(str(backup_dir)).select("total_amount")
    ) == [(13.3,)]
