"""Apply resent files and zone updates to an existing warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridemill.plans.questions.sheets import aggregate_question_amounts
from ridemill.plans.warehouse.refresh import (
    build_warehouse,
    combine_service_tables,
    get_raw_table_paths,
)
from ridemill.plans.warehouse.zone_table import merge_zone_lines, read_zone_lines
from ridemill.services import DEFAULT_YEAR, YELLOW
from ridemill.session import run_concurrently
from ridemill.sources.raw import read_resent
from ridemill.sources.warehouse import Warehouse, read_zones
from ridemill.sources.workspace import make_unique_path


def apply_changes(
    spark: SparkSession, changes: str, warehouse: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Apply the resent files and zone updates in the ``changes`` directory to a warehouse.

    Each resent file is replaced in full, the zones are upserted, and the combined table is rebuilt
    if stale. The operation is idempotent. Returns ``amount_before`` and ``amount_after`` for every
    ``label`` in the five question reports.
    """
    tables = Warehouse(spark, warehouse)
    # The DataFrame reads a snapshot of the loads committed so far, so updates do not affect it.
    before_df = aggregate_question_amounts(spark, warehouse).withColumnRenamed(
        "amount", "amount_before"
    )
    update_actions = [
        partial(tables.service_table(YELLOW, year).load, read_resent(spark, changes)),
        partial(merge_zone_lines, tables, read_zone_lines(spark, changes)),
    ]
    run_concurrently(spark, update_actions)
    if not tables.is_combined():
        combine_service_tables(spark, warehouse)
    after_df = aggregate_question_amounts(spark, warehouse).withColumnRenamed(
        "amount", "amount_after"
    )
    return before_df.join(after_df, ["question", "label"], "full").fillna(0)


def update_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Build the warehouse if it is missing, then run ``apply_changes`` on the same ``data_dir``."""
    target = target or make_unique_path(spark, "warehouse")
    if not Warehouse(spark, target).exists():
        build_warehouse(
            spark,
            get_raw_table_paths(data_dir),
            read_zones(spark, data_dir),
            target,
            year,
        )
    return apply_changes(spark, data_dir, target, year)
