"""Incrementally match fare reversals to their charges as both arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.clock import day_number
from ridemill.operators.cleaning import normalise
from ridemill.operators.frames import broadcast_if_small, repeat_rows
from ridemill.operators.repeats import count_copies
from ridemill.schemas import (
    DOUBLE,
    SOURCE_FILE_SCHEMA,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ridemill.services import YELLOW
from ridemill.sources.files import join_path
from ridemill.sources.versioned import VersionedTable
from ridemill.sources.workspace import make_unique_path
from ridemill.streaming.runtime import (
    process_available_batches,
    open_daily_log,
    stream_raw,
)

# Join key for matching a reversal to its charge, after negating the reversal's fare.
_MATCH_KEY_SCHEMA = build_schema(
    vendor_id=LONG,
    pickup_time=TIMESTAMP_NTZ,
    dropoff_time=TIMESTAMP_NTZ,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    fare=DOUBLE,
)
_CHARGES_SCHEMA = build_schema(_MATCH_KEY_SCHEMA, SOURCE_FILE_SCHEMA, pickup_day=INT)
_REVERSALS_SCHEMA = build_schema(_CHARGES_SCHEMA, copies=LONG)
_MATCHED_PAIRS_SCHEMA = build_schema(
    _MATCH_KEY_SCHEMA, charge_file=STRING, reversal_file=STRING
)


def _match_reversals(charges: DataFrame, reversals: DataFrame) -> DataFrame:
    """Return one row per charge and matching reversal file, with the reversal count in ``copies``."""
    join_condition = F.expr(
        " AND ".join(
            f"charge.{name} <=> reversal.{name}" for name in _MATCH_KEY_SCHEMA.names
        )
    )
    reversals = broadcast_if_small(reversals, reversals.count())
    matches = charges.alias("charge").join(reversals.alias("reversal"), join_condition)
    return matches.selectExpr(
        *(f"charge.{name}" for name in _MATCH_KEY_SCHEMA.names),
        "charge.source_file AS charge_file",
        "reversal.source_file AS reversal_file",
        "copies",
    )


def stream_match_reversals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match yellow reversals to the charges they cancel, regardless of arrival order.

    A charge can be reversed at any time, so a stream-stream join would keep every row in state
    indefinitely and send all duplicates of a row to one task. Instead, both sides are stored in
    narrow tables, and each batch appends the pairs it completes. Each table is read only for the
    pickup days in the other side's new rows, and charges are not shuffled as long as the
    reversals are small enough to broadcast.
    """
    target = target or make_unique_path(spark, "reversals")
    charges_log = open_daily_log(spark, join_path(target, "charges"), _CHARGES_SCHEMA)
    reversals_log = open_daily_log(
        spark, join_path(target, "reversals"), _REVERSALS_SCHEMA
    )
    pairs_table = VersionedTable(
        spark, join_path(target, "pairs"), _MATCHED_PAIRS_SCHEMA
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        charges_log.write(batch_df.filter("fare > 0"), batch_id)
        negated_reversals = batch_df.filter("fare < 0").withColumn(
            "fare", -F.col("fare")
        )
        reversals_log.write(count_copies(negated_reversals), batch_id)
        new_charges = charges_log.read(start=batch_id)
        new_reversals = reversals_log.read(start=batch_id)
        matches = _match_reversals(new_charges, reversals_log.read_for(new_charges))
        matches = matches.unionByName(
            _match_reversals(
                charges_log.read_for(new_reversals, batch_id), new_reversals
            )
        )
        pairs_table.write(repeat_rows(matches, "copies"), batch_id)

    records = normalise(stream_raw(spark, data_dir, YELLOW, files_per_batch), YELLOW)
    records_with_day = records.withColumn("pickup_day", day_number("pickup_time"))
    process_available_batches(
        records_with_day.select(*_CHARGES_SCHEMA.names), match_batch, target
    )
    return pairs_table.read()
