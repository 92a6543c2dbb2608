"""Tests that models outperform their baselines on holdout trips without target leakage."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ridemill.plans.models.anomalies import detect_anomalous_trips
from ridemill.plans.models.duration import predict_durations, predict_trip_duration
from ridemill.plans.models.forecast import forecast_zone_demand
from ridemill.plans.models.profiles import cluster_zone_profiles
from ridemill.plans.models.rate_codes import impute_rate_code
from ridemill.plans.models.tipping import predict_card_tipping
from ridemill.schemas import ROUTE_COLUMNS
from ridemill.services import GREEN, YELLOW
from ridemill.sources.warehouse import read_zone_lookup
from tests.comparing import assert_same_rows, collect_sorted_rows, select
from tests.making import (
    NOON,
    make_edge_case_tables,
    make_data_dir,
    append_to_tables,
    record,
)

VALID_DURATION_TRIPS_SQL = (
    "FROM metered_trips WHERE year(pickup_time) = 2019 AND seconds BETWEEN 60 AND 10800"
)
HOLDOUT_FILTER = "pickup_time >= '2019-11-01'"


def read_quality_report(spark: SparkSession, target: str) -> Row:
    return spark.read.parquet(f"{target}/quality").first()


def test_duration_model_beats_median_baseline_and_can_be_reloaded(
    spark, sample, target
):
    predictions_df = predict_trip_duration(spark, sample, target)
    pdf = predictions_df.toArrow().to_pandas()
    [(median,)] = select(
        sample,
        f"SELECT median(seconds) {VALID_DURATION_TRIPS_SQL} AND NOT {HOLDOUT_FILTER}",
    )
    mae = (pdf.actual_seconds - pdf.predicted_seconds).abs().mean()
    baseline_mae = (pdf.actual_seconds - median).abs().mean()
    assert mae <= 0.6 * baseline_mae
    assert read_quality_report(spark, target) == pytest.approx(
        (len(pdf), mae, baseline_mae), rel=0.01
    )

    model = PipelineModel.load(f"{target}/model")
    trips_df = predictions_df.drop("predicted_seconds")
    rescored_df = predict_durations(model, trips_df, read_zone_lookup(spark, sample))
    assert_same_rows(rescored_df, collect_sorted_rows(predictions_df))


def test_every_holdout_trip_gets_a_positive_duration(spark, awkward):
    predictions_df = predict_trip_duration(spark, awkward)
    columns = f"service, pickup_time, {', '.join(ROUTE_COLUMNS)}, distance, seconds"
    expected = select(
        awkward, f"SELECT {columns} {VALID_DURATION_TRIPS_SQL} AND {HOLDOUT_FILTER}"
    )
    assert_same_rows(predictions_df.drop("predicted_seconds"), expected)
    assert all(0 < row.predicted_seconds < math.inf for row in predictions_df.collect())


def test_tipping_model_meets_auc_threshold_and_is_calibrated(spark, sample, target):
    pdf = predict_card_tipping(spark, sample, target).toArrow().to_pandas()
    tipped_count = pdf.tipped.sum()
    untipped_count = (~pdf.tipped).sum()
    auc = (
        pdf.tip_probability.rank()[pdf.tipped].mean() - (tipped_count + 1) / 2
    ) / untipped_count
    assert auc >= 0.68
    assert pdf.tip_probability.mean() == pytest.approx(pdf.tipped.mean(), abs=0.05)
    assert read_quality_report(spark, target).area_under_curve == pytest.approx(
        auc, abs=0.001
    )


def test_every_holdout_card_trip_gets_a_probability(spark, awkward):
    predictions_df = predict_card_tipping(spark, awkward)
    trips_sql = f"""
        SELECT service, pickup_time, pickup_location_id, fare, tip > 0 FROM metered_trips
        WHERE year(pickup_time) = 2019 AND {HOLDOUT_FILTER} AND payment_type = 1 AND tip IS NOT NULL
    """
    assert_same_rows(predictions_df.drop("tip_probability"), select(awkward, trips_sql))
    assert all(0 <= row.tip_probability <= 1 for row in predictions_df.collect())


def test_rate_code_model_beats_majority_class_baseline(spark, sample, target):
    pdf = impute_rate_code(spark, sample, target).toArrow().to_pandas()
    labelled_pdf = pdf.dropna(subset="rate_code_id")
    error_rate = (labelled_pdf.rate_code_id != labelled_pdf.predicted_code).mean()
    baseline_error_rate = (labelled_pdf.rate_code_id != 1).mean()
    assert error_rate <= 0.6 * baseline_error_rate
    assert read_quality_report(spark, target) == pytest.approx(
        (len(pdf), error_rate, baseline_error_rate)
    )


def test_every_non_training_yellow_trip_gets_a_code_seen_in_training(spark, awkward):
    predictions_df = impute_rate_code(spark, awkward)
    trips_sql = f"""
        SELECT source_file, pickup_time, {", ".join(ROUTE_COLUMNS)}, fare, rate_code_id FROM trips
        WHERE service = 'yellow' AND (rate_code_id IS NULL OR pickup_time IS NULL OR {HOLDOUT_FILTER})
    """
    assert_same_rows(predictions_df.drop("predicted_code"), select(awkward, trips_sql))
    assert {row.predicted_code for row in predictions_df.collect()} <= {1, 2, 99}


@pytest.mark.parametrize("code", [3, None])
def test_rate_code_model_handles_zero_or_one_training_trip(spark, tmp_path, code):
    rows = [record(YELLOW, rate_code_id=code), record(YELLOW, rate_code_id=None)]
    predictions_df = impute_rate_code(spark, make_data_dir(tmp_path, yellow_trips=rows))
    assert collect_sorted_rows(predictions_df.select("predicted_code")) == [(code,)]


def test_rate_code_model_distinguishes_high_fare_trips(spark, tmp_path):
    rows = [
        record(YELLOW, fare=fare, rate_code_id=code if n else None, passengers=n)
        for fare, code in ((150.0, 4), (400.0, 5))
        for n in range(20)
    ]
    predictions_df = impute_rate_code(spark, make_data_dir(tmp_path, yellow_trips=rows))
    assert collect_sorted_rows(predictions_df.select("fare", "predicted_code")) == [
        (150, 4),
        (400, 5),
    ]


def test_forecast_beats_historical_mean_baseline(spark, large_sample, target):
    pdf = forecast_zone_demand(spark, large_sample, target).toArrow().to_pandas()
    historical_mean_sql = """
        SELECT pickup_location_id, count(*) / 1336 FROM trips
        WHERE year(pickup_time) = 2019 AND month(pickup_time) < 12 GROUP BY ALL
    """
    baseline_forecast = pdf.locationid.map(
        dict(select(large_sample, historical_mean_sql))
    ).fillna(0)
    sse, baseline_sse = (
        ((pdf.rides - forecast) ** 2).sum()
        for forecast in (pdf.forecast, baseline_forecast)
    )
    assert sse <= 0.7 * baseline_sse
    assert read_quality_report(spark, target) == pytest.approx(
        (len(pdf), sse, baseline_sse)
    )


def test_forecast_covers_every_zone_date_and_period_with_actual_rides(spark, awkward):
    forecast_df = forecast_zone_demand(spark, awkward)
    rides_sql = """
        SELECT locationid, pickup_time::DATE, calendar_period, count(*)
        FROM trips JOIN zone_lookup ON locationid = pickup_location_id
        WHERE year(pickup_time) = 2019 AND month(pickup_time) = 12 GROUP BY ALL
    """
    assert_same_rows(
        forecast_df.where("rides > 0").drop("forecast"), select(awkward, rides_sql)
    )
    assert [0 <= row.forecast < math.inf for row in forecast_df.collect()] == [True] * (
        8 * 31 * 4
    )


@pytest.mark.parametrize(
    ("job", "prediction", "change"),
    [
        (
            predict_trip_duration,
            "predicted_seconds",
            {"dropoff_time": datetime(2019, 12, 5, 14)},
        ),
        (predict_card_tipping, "tip_probability", {"tip": 0.0, "total_amount": 11.3}),
        (
            impute_rate_code,
            "predicted_code",
            {"rate_code_id": 5, "source_file": "other"},
        ),
        (forecast_zone_demand, "forecast", {"pickup_location_id": 3}),
    ],
)
def test_predictions_have_no_target_leakage(spark, tmp_path, job, prediction, change):
    tables = make_edge_case_tables()
    holdout_trip = {
        "pickup_time": datetime(2019, 12, 5, 12),
        "dropoff_time": datetime(2019, 12, 5, 13),
    }

    def get_predictions(dir_name: str, trip: dict) -> DataFrame:
        extra_rows = [record(YELLOW, passengers=n, **trip) for n in range(300)]
        make_data_dir(tmp_path / dir_name, **tables)
        return job(
            spark, append_to_tables(tmp_path / dir_name, yellow_trips=extra_rows)
        ).select(prediction)

    expected = collect_sorted_rows(get_predictions("before", holdout_trip))
    assert_same_rows(
        get_predictions("after", holdout_trip | change), expected, tolerance=1e-6
    )


def test_zone_kmeans_converges_with_low_inertia(spark, data_dir, target):
    hours_sql = """
        SELECT locationid, list(hour(pickup_time))
        FROM trips JOIN zone_lookup ON locationid = pickup_location_id
        WHERE pickup_time IS NOT NULL GROUP BY ALL HAVING count(*) >= 24
    """
    hours_by_zone = dict(select(data_dir, hours_sql))
    profiles = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in hours_by_zone.values()
        ]
    )
    actual = collect_sorted_rows(cluster_zone_profiles(spark, data_dir, target))
    assert [row[:2] for row in actual] == [
        (location_id, len(hours)) for location_id, hours in hours_by_zone.items()
    ]

    cluster_ids, reported_distances = (
        np.array([row[n] for row in actual]) for n in (2, 3)
    )
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert reported_distances == pytest.approx(
        distances[range(len(cluster_ids)), cluster_ids], abs=1e-9
    )
    assert reported_distances == pytest.approx(distances.min(axis=1), abs=1e-9)
    assert (
        reported_distances.sum()
        <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    stored_centroids = [
        centroid for _, centroid in collect_sorted_rows(spark.read.parquet(target))
    ]
    assert np.array(stored_centroids) == pytest.approx(centroids, abs=1e-9)


def test_anomalies_are_flagged_with_expected_reason(spark, tmp_path):
    rng = random.Random(5)
    normal_rows = [
        record(
            YELLOW,
            distance=rng.uniform(1.8, 2.2),
            dropoff_time=NOON + timedelta(seconds=n),
        )
        for n in range(500, 700)
    ]
    anomalies = {
        "distance": {"distance": 900.0},
        "duration": {"dropoff_time": NOON + timedelta(days=1)},
        "fare": {"fare": 400.0, "tip": 80.0, "total_amount": 481.3},
        "tip": {"tip": 200.0, "total_amount": 211.3},
        "total": {"total_amount": 133.0},
    }
    anomalous_rows = [
        record(YELLOW, vendor_id=n, **overrides)
        for n, overrides in enumerate(anomalies.values(), 10)
    ]
    scored_df = detect_anomalous_trips(
        spark, make_data_dir(tmp_path, yellow_trips=normal_rows + anomalous_rows)
    )
    flagged_df = scored_df.where("needs_review").select("vendor_id", "main_reason")
    assert collect_sorted_rows(flagged_df) == list(enumerate(anomalies, 10))


def test_unexplained_amount_accounts_for_green_ehail_fee(spark, tmp_path):
    trip = record(GREEN, ehail_fee=1.95, total_amount=15.25)
    data_dir = make_data_dir(tmp_path, green_trips=[trip])
    assert collect_sorted_rows(
        detect_anomalous_trips(spark, data_dir).select("unexplained")
    ) == [(0,)]


def test_every_metered_trip_gets_a_finite_score(spark, data_dir):
    scored_df = detect_anomalous_trips(spark, data_dir)
    expected = select(
        data_dir, "SELECT service, pickup_time, fare, true FROM metered_trips"
    )
    is_finite = F.col("anomaly_score").between(0, 1e9)
    assert_same_rows(
        scored_df.select("service", "pickup_time", "fare", is_finite), expected
    )
