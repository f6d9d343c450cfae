"""Expressions for wall-clock timestamps and trip durations.

``timestampdiff``, ``date_trunc`` and ``window`` convert ``timestamp_ntz`` values via the session time zone, which shifts
times that fall in a daylight saving gap. These expressions avoid that conversion, so results match in every session.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions import to_column, reused

MICROS_PER_SECOND = 1_000_000

# Accepted timestamp formats: yyyy-M-d or M/d/yyyy in the years 1678 to 2261, with an optional time of day.
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIME_PATTERN = r"(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?)?"
_YEAR_FIRST_PATTERN = rf"^{_YEAR_PATTERN}-\d\d?-\d\d?{_TIME_PATTERN}\z"
_MONTH_FIRST_PATTERN = rf"^(\d\d?)/(\d\d?)/({_YEAR_PATTERN})({_TIME_PATTERN})\z"


@reused
def parse_time(text: Column | str) -> Column:
    """Parse a timestamp, returning null if invalid. The format is detected per value, so a file may mix formats.

    The format is validated first because a bare cast would read ``70014`` as a year and ignore a time zone offset.
    """
    text = to_column(text)
    year_first_text = F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2$4")
    return (
        F.when(text.rlike(_YEAR_FIRST_PATTERN), text)
        .when(text.rlike(_MONTH_FIRST_PATTERN), year_first_text)
        .try_cast("timestamp_ntz")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"trip times have no zone, so {timestamp!r} must have none")
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


@reused
def has_both_times() -> Column:
    """Check whether a parsed row has non-null start and end timestamps."""
    return F.isnotnull("started_at") & F.isnotnull("ended_at")


@reused
def duration_us(
    start: Column | str = "started_at", end: Column | str = "ended_at"
) -> Column:
    """Return ``end - start`` in integer microseconds, so threshold comparisons are exact."""
    return (
        (to_column(end) - to_column(start)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def epoch_us(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since 1970-01-01."""
    return duration_us(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its wall-clock hour."""
    return F.timestamp_add(
        "HOUR",
        F.hour(timestamp),
        to_column(timestamp).cast("date").cast("timestamp_ntz"),
    )


def micros_to_seconds(micros: Column | str) -> Column:
    """Convert microseconds to fractional seconds."""
    return to_column(micros) / MICROS_PER_SECOND


def micros_to_minutes(micros: Column | str) -> Column:
    """Convert microseconds to fractional minutes."""
    return micros_to_seconds(micros) / 60


@dataclass(frozen=True)
class DurationRange:
    """Inclusive range of the trip durations used in averages.

    The default excludes false starts under a minute and rentals over an hour.
    """

    min_sec: float = 60
    max_sec: float = 3600

    def __post_init__(self) -> None:
        if not 0 <= self.min_sec <= self.max_sec:
            raise ValueError(
                f"a duration band needs 0 <= min_sec <= max_sec, got {self}"
            )

    @property
    def min_us(self) -> int:
        return round(self.min_sec * MICROS_PER_SECOND)

    @property
    def max_us(self) -> int:
        return round(self.max_sec * MICROS_PER_SECOND)

    def duration_us(self) -> Column:
        """Return the trip duration in microseconds, or null if it is out of range.

        The result is a double because a few billion trips would overflow a sum of integer microseconds.
        """
        duration = duration_us()
        return F.when(
            duration.between(self.min_us, self.max_us), duration.cast("double")
        )

    def mean_minutes(self) -> Column:
        """Aggregate the group's in-range durations to a mean in minutes, or null if there are none."""
        return micros_to_minutes(F.avg(self.duration_us()))


DEFAULT_DURATION_RANGE = DurationRange()
