"""Edge case tests for column expressions."""

import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import from_micros, to_micros, trip_duration_seconds
from ridemill.functions.conversion import try_convert
from ridemill.functions.hashing import hash_columns
from ridemill.functions.labels import (
    FHV_LABELS,
    METERED_LABELS,
    canonical_period,
    stored_period,
    stored_season,
)
from ridemill.functions.money import from_cents, sum_cents
from ridemill.operators.frames import literal_frame
from ridemill.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from tests.comparing import collect_sorted_rows


def evaluate(
    spark: SparkSession, expression: Column, rows: list[tuple], **column_types
) -> list:
    df = literal_frame(spark, rows, build_schema(**column_types))
    return [value for (value,) in df.select(expression).collect()]


def parse_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


@pytest.mark.parametrize(
    ("pickup", "dropoff", "metered", "fhv"),
    [
        ("2019-01-01 00:00:00", "2019-02-28 00:00:00", "winter", "Winter"),
        ("2019-02-28 00:00:01", "2019-02-28 00:10:00", "0", "Other"),
        ("2019-05-30 23:59:00", "2019-05-31 00:00:00", "spring", "Summer"),
        ("2019-05-30 23:50:00", "2019-06-01 00:10:00", "0", "Other"),
        ("2019-07-10 10:00:00", "2019-07-10 09:00:00", "summer", "Other"),
        ("2019-09-01 00:00:00", "2019-11-30 00:00:00", "autumn", "Other"),
        ("2019-12-30 12:00:00", "2019-12-30 12:10:00", "winter", "Other"),
        ("2019-12-31 12:00:00", "2019-12-31 12:10:00", "0", "Other"),
        ("2019-01-10 12:00:00", "2019-12-10 12:00:00", "0", "Other"),
        ("2018-07-01 10:00:00", "2018-07-01 10:05:00", "0", "Other"),
        ("2019-01-10 12:00:00", None, "0", "Other"),
    ],
)
def test_stored_season_requires_pickup_and_dropoff_in_same_window(
    spark, pickup, dropoff, metered, fhv
):
    seasons = F.array(
        stored_season(METERED_LABELS, 2019), stored_season(FHV_LABELS, 2019)
    )
    rows = [(parse_timestamp(pickup), parse_timestamp(dropoff))]
    assert evaluate(
        spark, seasons, rows, pickup_time=TIMESTAMP_NTZ, dropoff_time=TIMESTAMP_NTZ
    ) == [[metered, fhv]]


def test_stored_season_uses_given_year(spark):
    rows = [
        (parse_timestamp(day), parse_timestamp(day))
        for day in ("2019-04-01", "2020-04-01", "2020-02-28 12:00")
    ]
    season = stored_season(METERED_LABELS, 2020)
    actual = evaluate(
        spark, season, rows, pickup_time=TIMESTAMP_NTZ, dropoff_time=TIMESTAMP_NTZ
    )
    assert actual == ["0", "spring", "winter"]


@pytest.mark.parametrize(
    ("scheme", "hours"),
    [
        (
            METERED_LABELS,
            {"midnight": 6, "morning": 6, "afternoon": 6, "evening": 6, "0": 1},
        ),
        (
            FHV_LABELS,
            {"Late Night": 4, "Morning": 7, "Afternoon": 5, "Evening": 7, None: 2},
        ),
    ],
)
def test_stored_period_handles_every_hour_and_null(spark, scheme, hours):
    rows = [(datetime(2019, 3, 10, hour, 30),) for hour in range(24)] + [(None,)]
    actual = evaluate(spark, stored_period(scheme, "time"), rows, time=TIMESTAMP_NTZ)
    assert actual == list(Counter(hours).elements())


def test_canonical_period_maps_known_labels_and_nulls_others(spark):
    rows = [
        ("afternoon",),
        ("AFTERNOON",),
        ("midnight",),
        ("Late Night",),
        ("0",),
        (None,),
    ]
    actual = evaluate(spark, canonical_period(F.col("label")), rows, label=STRING)
    assert actual == ["Afternoon", "Afternoon", "Late Night", None, None, None]


def test_durations_ignore_dst_transitions(spark):
    rows = [
        (parse_timestamp(f"{day} 00:30"), parse_timestamp(f"{day} 03:30:00.5"))
        for day in ("2019-03-10", "2019-11-03")
    ]
    actual = evaluate(
        spark,
        trip_duration_seconds(),
        rows,
        pickup_time=TIMESTAMP_NTZ,
        dropoff_time=TIMESTAMP_NTZ,
    )
    assert actual == [10_800.5, 10_800.5]


def test_microseconds_round_trip(spark):
    timestamps = [
        datetime.min,
        parse_timestamp("1969-12-31 23:59:59.5"),
        parse_timestamp("2019-03-10 02:30"),
        datetime.max,
    ]
    df = literal_frame(spark, zip(timestamps), build_schema(time=TIMESTAMP_NTZ))
    assert collect_sorted_rows(df.select(from_micros(to_micros("time")))) == list(
        zip(timestamps)
    )


def test_sum_cents_avoids_floating_point_error(spark):
    total = from_cents(sum_cents("amount"))
    assert evaluate(
        spark, total, [(0.1,)] * 1000 + [(None,), (-0.07,)], amount=DOUBLE
    ) == [99.93]


def test_only_whole_doubles_in_range_convert_to_integers(spark):
    rows = [(2.0,), (-(2.0**63),), (1.5,), (2.0**63,), (math.inf,), (None,)]
    actual = evaluate(
        spark, try_convert(F.col("value"), DOUBLE, LONG), rows, value=DOUBLE
    )
    assert actual == [2, -(2**63), None, None, None, None]


def test_hash_columns_distinguishes_values_shifted_between_columns(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    assert len(
        set(evaluate(spark, hash_columns("x", "y"), rows, x=STRING, y=STRING))
    ) == len(rows)
