"""Rate code imputation from a trip's charges and locations."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.operators.zones import join_zones
from ridemill.plans.models.training import (
    is_before_holdout,
    make_evaluator,
    publish_predictions,
)
from ridemill.schemas import ROUTE_COLUMNS
from ridemill.services import DEFAULT_YEAR, YELLOW
from ridemill.sources.warehouse import read_raw_trips, read_zone_lookup
from ridemill.sources.workspace import checkpoint, make_unique_path, stage

_OUTPUT_COLUMNS = ("source_file", "pickup_time", *ROUTE_COLUMNS, "fare", "rate_code_id")
# Fare and distance use log-scale bins, 1% and 9% wide, to limit the number of distinct examples.
_NUMERIC_FEATURES = {
    "price": "floor(log2(fare + 1) * 64)",
    "miles": "floor(log2(distance + 1) * 8)",
    "taxed": "coalesce(signum(mta_tax), 0.5)",
    "tolled": "coalesce(signum(tolls_amount), 0)",
}
_CATEGORICAL_FEATURES = {
    "origin": "concat_ws('/', 'from', pickup_borough, pickup_service_zone)",
    "destination": "concat_ws('/', 'to', dropoff_borough, dropoff_service_zone)",
}


def _with_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    feature_exprs = (
        f"{expr} AS {name}"
        for name, expr in (_NUMERIC_FEATURES | _CATEGORICAL_FEATURES).items()
    )
    return join_zones(trips, zones, "pickup", "dropoff").selectExpr("*", *feature_exprs)


def predict_rate_codes(
    train_df: DataFrame, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Fit a decision tree on ``train_df`` and add ``predicted_code`` to ``trips``.

    A tree works well because rates are rule-based, such as flat or untaxed airport fares. Trips
    with identical features are aggregated into one weighted example before training.
    """
    feature_columns = [*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES]
    examples = (
        _with_features(train_df, zones)
        .groupBy(*feature_columns, "rate_code_id")
        .count()
    )
    examples = examples.withColumnRenamed("rate_code_id", "code")
    # The tree samples split candidates by row position, so a fixed order makes it deterministic.
    num_partitions = int(train_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    examples = examples.repartition(num_partitions, *feature_columns)
    examples = checkpoint(examples.sortWithinPartitions(*feature_columns, "code"))
    index_columns = [f"{name}_index" for name in _CATEGORICAL_FEATURES]
    one_hot_columns = [f"{name}_flags" for name in _CATEGORICAL_FEATURES]
    label_indexer = StringIndexer(inputCol="code", outputCol="label").fit(examples)
    stages = [
        StringIndexer(
            inputCols=list(_CATEGORICAL_FEATURES),
            outputCols=index_columns,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, *one_hot_columns], outputCol="features"
        ),
        DecisionTreeClassifier(
            weightCol="count",
            maxDepth=6,
            maxBins=256,
            minWeightFractionPerNode=2e-4,
            seed=0,
        ),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(examples))
    predicted_code = F.get(
        F.lit(list(label_indexer.labelsArray[0])), F.col("prediction").cast("int")
    ).cast("long")
    predictions = model.transform(_with_features(trips, zones))
    return predictions.select(*trips.columns, predicted_code.alias("predicted_code"))


def impute_rate_code(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Predict missing yellow taxi rate codes from trip features, to improve on mode imputation.

    Trains on trips that have a code and start before November. All other trips are scored, and
    those with a code are used for evaluation. Writes ``predictions`` and ``quality`` metrics under
    ``target``.
    """
    columns = [*_OUTPUT_COLUMNS, "distance", "mta_tax", "tolls_amount"]
    trips = read_raw_trips(spark, data_dir, columns, [YELLOW])
    trips = stage(
        trips.withColumn("rate_code_id", F.col("rate_code_id").try_cast("long")),
        "rates",
    )
    is_training = is_before_holdout(year) & F.isnotnull("rate_code_id")
    train_df = trips.filter(is_training)
    scoring_df = trips.filter(~is_training)
    actual = F.col("rate_code_id")
    mode_code, has_multiple_classes = train_df.agg(
        F.mode(actual, True), F.min(actual) < F.max(actual)
    ).first()
    if has_multiple_classes:
        predictions = predict_rate_codes(
            train_df, scoring_df, read_zone_lookup(spark, data_dir)
        )
    else:
        predictions = scoring_df.withColumn(
            "predicted_code", F.lit(mode_code).cast("long")
        )
    evaluator = make_evaluator(
        error_rate=F.avg((actual != F.col("predicted_code")).cast("int")),
        baseline_error=F.avg((actual != F.lit(mode_code)).cast("int")),
    )
    target = target or make_unique_path(spark, "rate-codes")
    return publish_predictions(
        predictions.select(*_OUTPUT_COLUMNS, "predicted_code"), evaluator, target
    )
