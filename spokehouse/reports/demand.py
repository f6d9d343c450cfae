"""Daily trip demand joined with weather data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.series import fill_gaps
from spokehouse.reports.ridership import total_trips

WEATHER_READINGS = ("temp_c", "precip_mm", "wind_kph")


def daily_series(trips: DataFrame, key: str) -> DataFrame:
    """Return ``total_trips`` per key and epoch ``day``, gap-filled between each key's first and last start date."""
    day = F.unix_date(F.col("started_at").cast("date"))
    counts = (
        trips.filter(F.isnotnull("started_at"))
        .groupBy(key, day.alias("day"))
        .agg(total_trips())
    )
    return fill_gaps(counts, key, "day", "total_trips")


def with_weather(daily_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join weather readings on ``trip_date``. With one row per date, the weather table is safe to broadcast."""
    return daily_df.join(
        F.broadcast(weather.withColumnRenamed("weather_date", "trip_date")),
        "trip_date",
        "left",
    )


def daily_demand_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return gap-filled daily trip counts per feed, with a seven-day lag, a trailing seven-day mean and weather."""
    feed_window = Window.partitionBy("feed").orderBy("day")
    series = daily_series(trips, "feed").withColumns(
        {
            "trip_date": F.date_from_unix_date("day"),
            "trips_week_before": F.lag("total_trips", 7).over(feed_window),
            "mean_7_days": F.avg("total_trips").over(feed_window.rowsBetween(-6, 0)),
        }
    )
    columns = [
        "feed",
        "trip_date",
        "total_trips",
        "trips_week_before",
        "mean_7_days",
        *WEATHER_READINGS,
    ]
    return with_weather(series, weather).select(columns)
