"""Sessionisation of pickups: consecutive pickups within a given gap belong to the same session.

Time is bucketed into slots as long as the gap. All pickups in a slot share a session, so a plain
aggregation can reduce them to one row, map-side and also in a streaming query. Only these rows are
then sorted per key, and their number is bounded by the time range, even for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import floor_to, from_micros, to_micros


def summarise_slots(
    trips: DataFrame, keys: Sequence[str], gap: int, **sums: Column
) -> DataFrame:
    """Aggregate the ``first`` and ``last`` pickup, ``trips`` and ``sums`` per key and ``slot``.

    ``gap`` and the times are in microseconds. Trips with a null pickup time are excluded.
    """
    return (
        trips.filter("pickup_time IS NOT NULL")
        .withColumn("_instant", to_micros("pickup_time"))
        .groupBy(*keys, floor_to(F.col("_instant"), gap).alias("slot"))
        .agg(
            F.min("_instant").alias("first"),
            F.max("_instant").alias("last"),
            F.count("*").alias("trips"),
            *(sum_expr.alias(name) for name, sum_expr in sums.items()),
        )
    )


def merge_slots_into_sessions(
    slots: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Merge slot summaries into sessions: keys, ``first_pickup``, ``last_pickup`` and the sums."""
    window = Window.partitionBy(*keys).orderBy("slot")
    is_new_session = F.col("first") - F.lag("last").over(window) > gap
    sum_cols = slots.drop(*keys, "slot", "first", "last").columns
    return (
        slots.withColumn("_after_pause", is_new_session)
        .withColumn("_spell", F.count_if("_after_pause").over(window))
        .groupBy(*keys, "_spell")
        .agg(
            from_micros(F.min("first")).alias("first_pickup"),
            from_micros(F.max("last")).alias("last_pickup"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_spell")
    )
