"""Weather inputs for the models: one row per day, with missing readings imputed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.reports.demand import with_weather

# Readings outside these ranges, including NaN, are sensor errors and are treated as missing.
VALID_READING_RANGES = {
    "temp_c": (-60, 60),
    "precip_mm": (0, 1000),
    "wind_kph": (0, 300),
}


def impute_weather(
    weather: DataFrame, first_day: date, last_day: date, known_until: date
) -> DataFrame:
    """Return ``trip_date`` and the weather readings for each day in the range.

    Missing readings are imputed with the calendar-month mean. Only dates up to ``known_until`` contribute to that mean,
    so held-out data cannot leak into training.
    """
    start_date = F.lit(first_day.isoformat()).cast("date")
    day_offsets = weather.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    )
    is_known = F.col("trip_date") <= known_until
    month_window = Window.partitionBy(F.month("trip_date"))
    imputed_cols = {}
    for name, bounds in VALID_READING_RANGES.items():
        reading = F.when(F.col(name).between(*bounds), F.col(name))
        imputed_cols[name] = F.coalesce(
            reading, F.avg(F.when(is_known, reading)).over(month_window), F.lit(0.0)
        )
    date_spine = day_offsets.select(
        F.date_add(start_date, F.col("id").cast("int")).alias("trip_date")
    )
    return with_weather(date_spine, weather).withColumns(imputed_cols)
