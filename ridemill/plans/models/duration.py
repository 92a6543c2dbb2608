"""Trip duration prediction from features available at pickup time."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import in_year, trip_duration_seconds
from ridemill.operators.zones import join_zones
from ridemill.plans.models.training import (
    is_before_holdout,
    make_evaluator,
    publish_predictions,
)
from ridemill.schemas import ROUTE_COLUMNS, TIME_COLUMNS
from ridemill.services import DEFAULT_YEAR, METERED_SERVICES
from ridemill.sources.files import join_path
from ridemill.sources.warehouse import read_trips, read_zone_lookup
from ridemill.sources.workspace import checkpoint, make_unique_path, stage

MIN_SECONDS, MAX_SECONDS = 60.0, 10_800.0
MAX_MILES = 100.0
_FEATURES = {
    # The half-mile offset models each trip's fixed time overhead. Binned in steps of 2%.
    "log_miles": "if(distance <= max_miles, rint(ln(distance + 0.5) * 50) / 50, 0)",
    "log_miles_squared": "log_miles * log_miles",
    "faulty_distance": "double(distance > max_miles)",
    "hour": "string(hour(pickup_time))",
    "weekend": "double(weekday(pickup_time) >= 5)",
    "fleet": "service",
    "origin": "coalesce(pickup_borough, '')",
    "destination": "coalesce(dropoff_borough, '')",
}


def _with_features(trips: DataFrame, zones: DataFrame, max_miles: float) -> DataFrame:
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURES.items())
    trips_with_zones = join_zones(trips, zones, "pickup", "dropoff")
    return trips_with_zones.withColumn("max_miles", F.lit(max_miles)).selectExpr(
        "*", *feature_exprs
    )


def train_duration_model(
    trips: DataFrame, zones: DataFrame, max_miles: float = MAX_MILES
) -> PipelineModel:
    """Fit a linear regression on log-transformed ``actual_seconds``.

    Rush hours and boroughs have multiplicative effects on duration, and fitting in log space
    targets the median, which keeps the absolute error low. Trips with identical features are
    aggregated into one weighted example, which gives the same fit from a table of bounded size.
    """
    examples = checkpoint(
        _with_features(trips, zones, max_miles)
        .groupBy(*_FEATURES)
        .agg(F.avg(F.log("actual_seconds")).alias("label"), F.count("*").alias("trips"))
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=509
    )
    regression = LinearRegression(
        weightCol="trips", solver="normal", regParam=1e-4, standardization=False
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def predict_durations(
    model: PipelineModel,
    trips: DataFrame,
    zones: DataFrame,
    max_miles: float = MAX_MILES,
) -> DataFrame:
    """Add ``predicted_seconds`` to trips with a service, pickup time, locations and distance."""
    clamped_seconds = F.least(
        F.greatest(F.exp("prediction"), F.lit(MIN_SECONDS)), F.lit(MAX_SECONDS)
    )
    predictions = model.transform(_with_features(trips, zones, max_miles))
    return predictions.select(
        *trips.columns, clamped_seconds.alias("predicted_seconds")
    )


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
    max_miles: float = MAX_MILES,
) -> DataFrame:
    """Train a duration model on the first ten months of a year and predict the last two.

    Writes the ``model``, ``predictions`` and ``quality`` metrics under ``target``; the metrics
    include a median baseline. If the training set is empty, no model is saved and every prediction
    is ``MIN_SECONDS``. A distance above ``max_miles`` is treated as a meter error: the trip is
    still scored, using its time and locations but not its distance.
    """
    target = target or make_unique_path(spark, "duration-model")
    trips = stage(
        read_trips(
            spark,
            data_dir,
            [*TIME_COLUMNS, *ROUTE_COLUMNS, "distance"],
            METERED_SERVICES,
        )
        .filter(
            in_year("pickup_time", year)
            & trip_duration_seconds().between(MIN_SECONDS, MAX_SECONDS)
        )
        .withColumn("actual_seconds", trip_duration_seconds())
        .drop("dropoff_time"),
        "timed-trips",
    )
    train_df = trips.filter(is_before_holdout(year))
    holdout_df = trips.filter(~is_before_holdout(year))
    (median,) = train_df.agg(F.percentile_approx("actual_seconds", 0.5, 1000)).first()
    if median is None:
        predictions = holdout_df.withColumn("predicted_seconds", F.lit(MIN_SECONDS))
    else:
        zones = read_zone_lookup(spark, data_dir)
        model = train_duration_model(train_df, zones, max_miles)
        model.save(join_path(target, "model"))
        predictions = predict_durations(model, holdout_df, zones, max_miles)
    actual = F.col("actual_seconds")
    evaluator = make_evaluator(
        mean_absolute_error=F.avg(F.abs(actual - F.col("predicted_seconds"))),
        baseline_error=F.avg(F.abs(actual - F.lit(median))),
    )
    return publish_predictions(predictions, evaluator, target)
