"""Tip prediction for card payments. Other trips are excluded because cash tips are not recorded."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import in_year
from ridemill.functions.labels import day_period
from ridemill.operators.zones import join_zones
from ridemill.plans.models.training import is_before_holdout, publish_predictions
from ridemill.services import DEFAULT_YEAR, METERED_SERVICES
from ridemill.sources.warehouse import read_trips, read_zone_lookup
from ridemill.sources.workspace import checkpoint, make_unique_path, stage

MAX_FARE = 150.0
_CARD_PAYMENT_TYPE = 1
_OUTPUT_COLUMNS = ("service", "pickup_time", "pickup_location_id", "fare", "tipped")
_FEATURES = ["service", "vendor", "location", "borough", "period", "price"]
# Scores are rounded to this many decimal places to compute AUC without sorting individual trips.
_SCORE_DIGITS = 4


def _with_features(trips: DataFrame, zones: DataFrame, max_fare: float) -> DataFrame:
    return join_zones(trips, zones, "pickup").withColumns(
        {
            "vendor": F.col("vendor_id").cast("string"),
            "location": F.col("pickup_location_id").cast("string"),
            "borough": F.col("pickup_borough"),
            "period": day_period("pickup_time"),
            "price": F.rint(F.least("fare", F.lit(max_fare)) / 2) / 10,
        }
    )


def train_tipping_model(
    trips: DataFrame, zones: DataFrame, num_trips: int, max_fare: float = MAX_FARE
) -> PipelineModel:
    """Fit a logistic regression for ``tipped``; ``num_trips`` is the row count of ``trips``.

    Trips with identical features are aggregated into one weighted example, so the optimiser iterates
    over a table of bounded size. L2 regularisation shrinks rare locations toward their borough.
    """
    examples = checkpoint(
        _with_features(trips, zones, max_fare)
        .groupBy(*_FEATURES, F.col("tipped").cast("double").alias("label"))
        .count()
    )
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=2**13)
    regression = LogisticRegression(
        weightCol="count",
        regParam=3 / num_trips,
        standardization=False,
        maxIter=40,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def ranking_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the prediction count, tipped share, mean probability and ROC AUC.

    AUC is the probability that a tipped trip ranks above an untipped one; random scores give 0.5.
    """
    score_bins = predictions.groupBy(
        F.round("tip_probability", _SCORE_DIGITS).alias("score")
    ).agg(
        F.count_if("tipped").alias("tipped"),
        F.count_if(~F.col("tipped")).alias("untipped"),
        F.sum("tip_probability").alias("expected"),
    )
    negatives_below = (
        F.sum("untipped").over(Window.orderBy("score")) - F.col("untipped") / 2
    )
    return score_bins.withColumn("outscored", negatives_below).selectExpr(
        "coalesce(sum(tipped + untipped), 0) AS predictions",
        "sum(tipped) / sum(tipped + untipped) AS tipped_share",
        "sum(expected) / sum(tipped + untipped) AS mean_probability",
        "try_divide(sum(tipped * outscored), 1D * sum(tipped) * sum(untipped)) AS area_under_curve",
    )


def predict_card_tipping(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
    max_fare: float = MAX_FARE,
) -> DataFrame:
    """Train a tipping model on card payments from a year's first ten months and score the last two.

    Writes ``predictions`` and ``quality`` metrics under ``target``. If the training set does not
    contain both classes, every trip gets the same probability. The fare feature is capped at
    ``max_fare`` so that meter errors cannot distort the fit.
    """
    columns = [
        "vendor_id",
        "pickup_time",
        "pickup_location_id",
        "payment_type",
        "fare",
        "tip",
    ]
    trips = stage(
        read_trips(spark, data_dir, columns, METERED_SERVICES)
        .filter(
            in_year("pickup_time", year) & (F.col("payment_type") == _CARD_PAYMENT_TYPE)
        )
        .filter("tip IS NOT NULL")
        .withColumn("tipped", F.col("tip") > 0)
        .select(*_OUTPUT_COLUMNS, "vendor_id"),
        "card-trips",
    )
    train_df = trips.filter(is_before_holdout(year))
    holdout_df = trips.filter(~is_before_holdout(year))
    num_trips, num_tipped = train_df.agg(F.count("*"), F.count_if("tipped")).first()
    probability = F.lit((num_tipped + 1) / (num_trips + 2))
    if 0 < num_tipped < num_trips:
        zones = read_zone_lookup(spark, data_dir)
        model = train_tipping_model(train_df, zones, num_trips, max_fare)
        holdout_df = model.transform(_with_features(holdout_df, zones, max_fare))
        probability = vector_to_array(F.col("probability"))[1]
    predictions = holdout_df.select(
        *_OUTPUT_COLUMNS, probability.alias("tip_probability")
    )
    return publish_predictions(
        predictions, ranking_quality, target or make_unique_path(spark, "tipping")
    )
