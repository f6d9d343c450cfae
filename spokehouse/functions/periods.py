"""Calendar expressions for months, seasons and days of the week."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions import to_column, reused

Seasons = Mapping[str, Sequence[int]]

# Meteorological seasons of the northern hemisphere, in report order.
SEASONS: Seasons = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
    "Winter": (12, 1, 2),
}


def month_to_season(
    month: Column | str = "month", seasons: Seasons = SEASONS
) -> Column:
    """Return the season name for a month, or null for an invalid month number."""
    month = to_column(month)
    return F.coalesce(
        *(F.when(month.isin(*months), season) for season, months in seasons.items())
    )


def month_start(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Return the first day of the month."""
    return F.make_date(year, month, F.lit(1))


def month_label(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Format the month as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", year, month)


@reused
def month_index(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Count the months since January of year 0, so consecutive months differ by one across year boundaries."""
    return to_column(year) * 12 + to_column(month) - 1


def year_month_from_index(index: Column | str = "month_index") -> dict[str, Column]:
    """Convert a month index to ``year`` and ``month`` columns for ``withColumns``."""
    index = to_column(index)
    return {
        "year": F.floor(index / 12).cast("int"),
        "month": (F.pmod(index, 12) + 1).cast("int"),
    }


def year_month_from_time(timestamp: Column | str = "started_at") -> dict[str, Column]:
    """Convert a timestamp or date to ``year`` and ``month`` columns for ``withColumns``."""
    return {"year": F.year(timestamp), "month": F.month(timestamp)}


def is_weekend(date: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def days_in_year(year: Column | str) -> Column:
    """Return the number of days in the year: 365, or 366 in a leap year."""
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))


def weekend_days_in_year(year: Column | str) -> Column:
    """Count the year's weekend days: 104 from the 52 full weeks, plus any in the remaining one or two days."""
    first_day = month_start(year, F.lit(1))
    has_leap_weekend_day = (days_in_year(year) == 366) & is_weekend(
        F.date_add(first_day, 1)
    )
    return 104 + is_weekend(first_day).cast("int") + has_leap_weekend_day.cast("int")
