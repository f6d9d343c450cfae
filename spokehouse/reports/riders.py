"""Rider type reports. Labels are normalised before grouping to merge spelling variants; null labels are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.labels import MAIN_RIDER_TYPES, rider_type
from spokehouse.functions.periods import (
    SEASONS,
    Seasons,
    days_in_year,
    is_weekend,
    month_start,
    month_to_season,
    weekend_days_in_year,
)
from spokehouse.functions.times import DEFAULT_DURATION_RANGE, DurationRange
from spokehouse.reports.ridership import total_trips


def _with_rider_type(trips: DataFrame) -> DataFrame:
    return trips.filter(F.isnotnull("member_casual")).withColumn(
        "rider_type", rider_type()
    )


def rider_type_by_month(trips: DataFrame) -> DataFrame:
    """Count trips by month and rider type, in chronological order."""
    counts = (
        _with_rider_type(trips)
        .groupBy("year", "month", "rider_type")
        .agg(total_trips())
    )
    return counts.orderBy("year", "month", "rider_type")


def rider_type_pivot(
    trips: DataFrame, rider_types: Sequence[str] = MAIN_RIDER_TYPES
) -> DataFrame:
    """Pivot monthly trip counts to a column for each of ``rider_types``, plus ``other_types``. Empty cells are null."""
    rider_col = F.col("rider_type")
    conditions = {
        **{name: rider_col == name for name in rider_types},
        "other_types": ~rider_col.isin(*rider_types),
    }
    counts = (
        F.sum(F.when(condition, 1)).alias(name)
        for name, condition in conditions.items()
    )
    pivoted = _with_rider_type(trips).groupBy("year", "month").agg(*counts)
    return (
        pivoted.select(month_start().alias("year_month"), "*")
        .drop("year", "month")
        .orderBy("year_month")
    )


def rider_mix_by_year(trips: DataFrame) -> DataFrame:
    """Return each rider type's share of annual trips and its trip growth over the previous calendar year."""
    trip_count = F.col("total_trips")
    previous_year_window = (
        Window.partitionBy("rider_type").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        _with_rider_type(trips)
        .groupBy("year", "rider_type")
        .agg(total_trips())
        .withColumn(
            "share", trip_count / F.sum(trip_count).over(Window.partitionBy("year"))
        )
        .withColumn(
            "yoy_growth", trip_count / F.sum(trip_count).over(previous_year_window) - 1
        )
    )


def rider_seasonality(trips: DataFrame, seasons: Seasons = SEASONS) -> DataFrame:
    """Return mean monthly trips by rider type and season, with the seasonal index and peak-to-trough ratio."""
    by_season = (
        rider_type_by_month(trips)
        .groupBy("rider_type", month_to_season("month", seasons).alias("season"))
        .agg(F.sum("total_trips").alias("trips"), F.count("*").alias("months"))
    )
    rider_window = Window.partitionBy("rider_type")
    season_mean = F.col("trips") / F.col("months")
    overall_mean = F.sum("trips").over(rider_window) / F.sum("months").over(
        rider_window
    )
    return by_season.select(
        "rider_type",
        "season",
        season_mean.alias("mean_monthly_trips"),
        (season_mean / overall_mean).alias("seasonal_index"),
        (
            F.max(season_mean).over(rider_window)
            / F.min(season_mean).over(rider_window)
        ).alias("peak_to_trough"),
    )


def weekday_weekend_profile(
    trips: DataFrame, duration_range: DurationRange = DEFAULT_DURATION_RANGE
) -> DataFrame:
    """Aggregate trips by year, day type, start hour and rider type, in total and per calendar day of that day type."""
    hourly_stats = (
        _with_rider_type(trips)
        .filter(F.isnotnull("started_at"))
        .groupBy(
            F.year("started_at").alias("start_year"),
            F.when(is_weekend("started_at"), "weekend")
            .otherwise("weekday")
            .alias("day_type"),
            F.hour("started_at").alias("start_hour"),
            "rider_type",
        )
        .agg(total_trips(), duration_range.mean_minutes().alias("avg_duration_min"))
    )
    weekend_days = weekend_days_in_year("start_year")
    day_count = F.when(F.col("day_type") == "weekend", weekend_days).otherwise(
        days_in_year("start_year") - weekend_days
    )
    trips_per_day = (F.col("total_trips") / day_count).alias("trips_per_day")
    return hourly_stats.select(
        "start_year",
        "day_type",
        "start_hour",
        "rider_type",
        "total_trips",
        trips_per_day,
        "avg_duration_min",
    )
