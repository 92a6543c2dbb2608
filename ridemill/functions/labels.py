"""Season, period-of-day and weekday labels.

There are two kinds. *Stored* labels are written to the service tables by the load jobs: each
service has its own scheme, and the schemes differ in spelling and range boundaries.
*Calendar* labels use the same rules for all services and are derived from a single timestamp.
"""

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# (start, end, label) for an inclusive range of months or hours.
LabelRange = tuple[int, int, str]


@dataclass(frozen=True)
class LabelScheme:
    """A service's stored label ranges, with defaults for trips that match no range."""

    seasons: tuple[LabelRange, ...]
    other_season: str
    periods: tuple[LabelRange, ...]
    other_period: str | None


DAY_PERIODS = (
    (0, 5, "midnight"),
    (6, 11, "morning"),
    (12, 17, "afternoon"),
    (18, 23, "evening"),
)
CALENDAR_SEASONS = (
    (1, 2, "Winter"),
    (3, 5, "Spring"),
    (6, 8, "Summer"),
    (9, 11, "Autumn"),
    (12, 12, "Winter"),
)
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Labels expected by consumers of the yellow and green tables.
METERED_LABELS = LabelScheme(
    seasons=(
        (1, 2, "winter"),
        (3, 5, "spring"),
        (6, 8, "summer"),
        (9, 11, "autumn"),
        (12, 12, "winter"),
    ),
    other_season="0",
    periods=DAY_PERIODS,
    other_period="0",
)
# Labels expected by consumers of the fhv table. Note that Summer is March to May and hour 23
# has no period.
FHV_LABELS = LabelScheme(
    seasons=((1, 2, "Winter"), (3, 5, "Summer")),
    other_season="Other",
    periods=(
        (0, 3, "Late Night"),
        (4, 10, "Morning"),
        (11, 15, "Afternoon"),
        (16, 22, "Evening"),
    ),
    other_period=None,
)
# Maps lowercase stored period labels to the canonical labels used in reports.
CANONICAL_PERIODS = {
    "midnight": "Late Night",
    "morning": "Morning",
    "afternoon": "Afternoon",
    "evening": "Evening",
}


def _sql_literal(label: str | None) -> str:
    return "NULL" if label is None else repr(label)


def _lookup_range_label(
    index_expr: str, ranges: Sequence[LabelRange], default: str | None = None
) -> Column:
    """Look up a label in a small constant array, so ``index_expr`` is evaluated once per row."""
    labels = {n: label for start, end, label in ranges for n in range(start, end + 1)}
    literals = ", ".join(_sql_literal(labels.get(n)) for n in range(max(labels) + 1))
    return F.expr(
        f"coalesce(get(array({literals}), {index_expr}), {_sql_literal(default)})"
    )


def stored_season(scheme: LabelScheme, year: int) -> Column:
    """Return the season of ``year`` that contains both ``pickup_time`` and ``dropoff_time``.

    A season ends at 00:00:00 on its last day, so trips later that day get the default label.
    """
    branches = []
    for first, last, label in scheme.seasons:
        start = date(year, first, 1)
        end = date(year, last, calendar.monthrange(year, last)[1])
        in_range = f"BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        branches.append(
            f"WHEN pickup_time {in_range} AND dropoff_time {in_range} THEN {label!r}"
        )
    return F.expr(f"CASE {' '.join(branches)} ELSE {scheme.other_season!r} END")


def stored_period(scheme: LabelScheme, time_col: str) -> Column:
    """Return the service-specific period label for the hour of ``time_col``."""
    return _lookup_range_label(f"hour({time_col})", scheme.periods, scheme.other_period)


def stored_labels(scheme: LabelScheme, year: int) -> dict[str, Column]:
    """Return the four label columns added to each trip at load time."""
    return {
        "season": stored_season(scheme, year),
        "pickup_period": stored_period(scheme, "pickup_time"),
        "dropoff_period": stored_period(scheme, "dropoff_time"),
        "day_of_week": weekday_name("pickup_time"),
    }


def calendar_season(time_col: str) -> Column:
    """Return the season for the month of ``time_col`` in any year, or null for null input."""
    return _lookup_range_label(f"month({time_col})", CALENDAR_SEASONS)


def day_period(time_col: str) -> Column:
    """Return the six-hour period of the day for ``time_col``, or null for null input."""
    return _lookup_range_label(f"hour({time_col})", DAY_PERIODS)


def weekday_name(time_col: str) -> Column:
    """Return the full English day name for ``time_col``, or null for null input."""
    return weekday_name_from_number(f"dayofweek({time_col})")


def weekday_name_from_number(day_expr: str) -> Column:
    """Return the full English day name for a weekday number from 1 (Sunday) to 7."""
    return _lookup_range_label(
        day_expr, [(n, n, name) for n, name in enumerate(WEEKDAYS, start=1)]
    )


def calendar_labels(time_col: str) -> dict[str, Column]:
    """Return the service-independent season, period and weekday labels for ``time_col``."""
    return {
        "season": calendar_season(time_col),
        "period": day_period(time_col),
        "weekday": weekday_name(time_col),
    }


def canonical_period(period: Column) -> Column:
    """Normalize a stored period label to its canonical form, ignoring case.

    Labels that are not keys of ``CANONICAL_PERIODS`` become null, including fhv's ``Late Night``.
    """
    mapping = F.create_map(
        *(F.lit(text) for pair in CANONICAL_PERIODS.items() for text in pair)
    )
    return F.try_element_at(mapping, F.lower(period))
