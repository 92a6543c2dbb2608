"""Wall-clock arithmetic that does not depend on the session time zone.

Trip timestamps have no time zone. Spark's ``timestampdiff`` and ``date_trunc`` convert them through
the session time zone, which shifts them around DST transitions. These helpers use integer
microseconds since the wall-clock epoch, 1970-01-01 00:00:00, instead.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(time_col: str) -> Column:
    """Convert a timestamp column to epoch microseconds."""
    return F.expr(f"({time_col} - {_EPOCH}) div {_MICROSECOND}")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def midnight_micros(day: date) -> int:
    """Return the start of ``day`` in epoch microseconds."""
    return (day - date(1970, 1, 1)).days * DAY


def day_number(time_col: str) -> Column:
    """Return the number of days from 1970-01-01 to the date of ``time_col``."""
    return F.unix_date(F.to_date(time_col))


def floor_to(micros: Column, width: int) -> Column:
    """Round ``micros`` down to a multiple of ``width`` microseconds."""
    return micros - F.pmod(micros, F.lit(width))


def trip_duration_seconds() -> Column:
    """Return the time from ``pickup_time`` to ``dropoff_time`` in fractional seconds."""
    return F.expr(f"((dropoff_time - pickup_time) div {_MICROSECOND}) / {SECOND}")


def date_range(start_date: date, end_date: date) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    offsets = f"sequence(0, {(end_date - start_date).days})"
    return F.expr(f"transform({offsets}, n -> date_add(DATE '{start_date}', n))")


def is_before(time_col: str, day: date) -> Column:
    """Check whether ``time_col`` is before the start of ``day``."""
    return F.expr(f"{time_col} < TIMESTAMP_NTZ '{day}'")


def in_year(time_col: str, year: int) -> Column:
    """Check whether ``time_col`` is in ``year``, using a range for Parquet predicate pushdown."""
    return ~is_before(time_col, date(year, 1, 1)) & is_before(
        time_col, date(year + 1, 1, 1)
    )


def in_month(time_col: str, start: date) -> Column:
    """Check whether ``time_col`` is in the month beginning on ``start``. See ``in_year``."""
    return ~is_before(time_col, start) & is_before(
        time_col, (start + timedelta(days=31)).replace(day=1)
    )
