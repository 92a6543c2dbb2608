"""Shared model utilities: the time-based train/holdout split and evaluation against a baseline."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.clock import is_before
from ridemill.sources.files import join_path
from ridemill.sources.tables import write_table

log = logging.getLogger(__name__)


def is_before_holdout(year: int) -> Column:
    """Return whether ``pickup_time`` is before November 1 of ``year``; false if it is null."""
    return F.coalesce(is_before("pickup_time", date(year, 11, 1)), F.lit(False))


def make_evaluator(**metrics: Column) -> Callable[[DataFrame], DataFrame]:
    """Build an evaluator that returns one row with the prediction count and the given metrics."""
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return lambda predictions: predictions.agg(
        F.count("*").alias("predictions"), *metric_columns
    )


def publish_predictions(
    predictions: DataFrame, evaluator: Callable[[DataFrame], DataFrame], target: str
) -> DataFrame:
    """Write the ``predictions`` and ``quality`` tables under ``target``; return the predictions."""
    saved_predictions = write_table(predictions, join_path(target, "predictions"))
    metrics = write_table(evaluator(saved_predictions), join_path(target, "quality"))
    if log.isEnabledFor(logging.INFO):
        log.info("quality of %s: %s", target, metrics.first().asDict())
    return saved_predictions
