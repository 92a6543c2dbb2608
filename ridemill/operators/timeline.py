"""Exact questions about events in time order, safe for keys that hold most of the rows.

A window over all events of a key would sort a busy location in one task. These operators first
count events per key and ``instant`` (in microseconds), then order them only within a short slice
of time. What a slice needs from its neighbours comes from one summary row per slice, or from a
copy of their edges, so no task sees more than a slice's instants or a key's slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.functions.clock import DAY, HOUR, MINUTE, floor_to, to_micros
from ridemill.operators.frames import shared


def _with_hour(instants: DataFrame) -> DataFrame:
    return instants.withColumn("_hour", floor_to(F.col("instant"), HOUR))


def earliest_peak(height: Column, instant: Column) -> Column:
    """A value whose maximum is the greatest ``height`` with its first ``instant``, as fields."""
    peak = F.struct(
        height.alias("height"), (-instant).alias("earliness"), instant.alias("instant")
    )
    return F.when(height.isNotNull(), peak)


def count_by_instant(rows: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Count rows as ``events`` per key and ``instant``, leaving out null keys and times."""
    return (
        rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, time)))
        .groupBy(*keys, to_micros(time).alias("instant"))
        .agg(F.count("*").alias("events"))
    )


def count_events_in_ranges(
    instants: DataFrame, keys: Sequence[str], **ranges: tuple[int, int]
) -> DataFrame:
    """Add, for each named range of offsets (both ends included), the key's events within it.

    Each count is the difference of two running sums, so its cost does not grow with the number of
    events in range. Slices are four times as long as the reach; a quarter of the rows is copied.
    """
    back = min(0, *(start for start, _ in ranges.values()))
    ahead = max(0, *(end for _, end in ranges.values()))
    width = 4 * (ahead - back + 1)
    instant = F.col("instant")
    seen_from = F.sequence(
        floor_to(instant - ahead, width), floor_to(instant - back, width), F.lit(width)
    )
    in_order = Window.partitionBy(*keys, "_slice").orderBy("instant")

    def events_until(offset: int) -> Column:
        frame = in_order.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("events").over(frame), F.lit(0))

    counts = {
        name: events_until(end) - events_until(start - 1)
        for name, (start, end) in ranges.items()
    }
    return (
        instants.withColumn("_slice", F.explode(seen_from))
        .withColumns(counts)
        .filter(F.col("_slice") == floor_to(instant, width))
        .drop("_slice")
    )


def summarise_gaps(instants: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``events``, the ``gaps`` between its instants, ``gaps_over_hour`` and ``longest``.

    ``longest`` holds the gap's ``height`` and starting ``instant``, and is null without gaps.
    """
    instant = F.col("instant")
    within_hour = Window.partitionBy(*keys, "_hour").orderBy("instant")
    hours = (
        _with_hour(instants)
        .withColumn("gap", F.lead("instant").over(within_hour) - instant)
        .groupBy(*keys, "_hour")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("instants"),
            F.min("instant").alias("first"),
            F.max("instant").alias("last"),
            F.max(earliest_peak(F.col("gap"), instant)).alias("longest"),
        )
    )
    across_hours = Window.partitionBy(*keys).orderBy("_hour")
    longest = F.greatest("longest", earliest_peak(F.col("gap"), F.col("last")))
    return (
        hours.withColumn("gap", F.lead("first").over(across_hours) - F.col("last"))
        .groupBy(*keys)
        .agg(
            F.sum("events").alias("events"),
            (F.sum("instants") - 1).alias("gaps"),
            F.count_if(F.col("gap") > HOUR).alias("gaps_over_hour"),
            F.max(longest).alias("longest"),
        )
    )


def daily_peaks(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and ``day``, the ``peak`` of a level that moves by ``change`` at each ``instant``.

    The result's ``instant`` is the first with that level. The level is only looked at where there
    is a row, so callers add a change of 0 at each midnight. No task orders more than the instants
    of one minute, the minutes of one day, or the days of one key.
    """

    def running_sum(order: str, *within: str) -> Column:
        in_order = Window.partitionBy(*keys, *within).orderBy(order)
        return F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0))

    # One number that orders by rise and then by earliness keeps this a hash aggregation.
    rank = F.expr(f"rise * {MINUTE} - (instant - minute)")
    minutes = (
        changes.groupBy(*keys, "instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", floor_to(F.col("instant"), MINUTE))
        .withColumn("rise", running_sum("instant", "minute"))
        .groupBy(*keys, "minute")
        .agg(F.sum("change").alias("change"), F.max(rank).alias("best"))
        .withColumn("delay", F.pmod(-F.col("best"), MINUTE))
        .withColumn("day", floor_to(F.col("minute"), DAY))
    )
    above_closing = F.expr(f"(best + delay) div {MINUTE} - change")
    days = (
        minutes.withColumn("rise", running_sum("minute", "day") + above_closing)
        .withColumn("top", F.max("rise").over(Window.partitionBy(*keys, "day")))
        .groupBy(*keys, "day", "top")
        .agg(
            F.sum("change").alias("change"),
            F.expr("min(if(rise = top, minute + delay, NULL)) AS instant"),
        )
    )
    peak = running_sum("day") - F.col("change") + F.col("top")
    return days.select(*keys, "day", peak.alias("peak"), "instant")


def asof_join_next(events: DataFrame, keys: Sequence[str], is_sought: str) -> DataFrame:
    """An as-of join within one frame: from each other event to the next sought one of its key.

    Returns one row per key and ``instant`` at which other events happen, with their number,
    ``events``, and ``next_instant``, which is strictly later or null. Keys must not be null.
    """
    instants = events.groupBy(*keys, "instant").agg(
        F.count_if(~F.col(is_sought)).alias("events"),
        F.when(F.bool_or(is_sought), F.col("instant")).alias("sought"),
    )
    instants = _with_hour(shared(instants))

    def next_sought(order: str, *within: str) -> Column:
        later = Window.partitionBy(*keys, *within).orderBy(F.desc(order))
        return F.min("sought").over(later.rowsBetween(Window.unboundedPreceding, -1))

    hours = (
        instants.groupBy(*keys, "_hour")
        .agg(F.min("sought").alias("sought"), F.sum("events").alias("events"))
        .withColumn("after_hour", next_sought("_hour"))
        .filter("events > 0")
        .select(*keys, "_hour", "after_hour")
    )
    return (
        instants.withColumn("in_hour", next_sought("instant", "_hour"))
        .filter("events > 0")
        .join(hours, [*keys, "_hour"])
        .selectExpr(
            *keys, "instant", "events", "coalesce(in_hour, after_hour) AS next_instant"
        )
    )
