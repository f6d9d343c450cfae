"""Entry points for running reports on a dataset directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.reports import audits, charts, demand, durations, riders, ridership
from spokehouse.sources.dataset import read_table, read_trips
from spokehouse.sources.scratch import scratch_path


def analysis_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five chart tables to scratch space and return all their data points."""
    report_dir = scratch_path(spark, "reports")
    charts.write_chart_tables(read_trips(spark, data_dir), report_dir)
    return charts.chart_points(spark, report_dir)


def monthly_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month with its season."""
    return ridership.monthly_ridership(read_trips(spark, data_dir))


def monthly_series_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts with chart positions, year ticks, colours and legend order."""
    return ridership.monthly_series_annotations(read_trips(spark, data_dir))


def season_peaks_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the most and fewest trips per feed and year."""
    return ridership.season_peaks_by_year(read_trips(spark, data_dir))


def lockdown_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridership before, during and after the lockdown years 2020 and 2021."""
    return ridership.period_comparison(
        read_trips(spark, data_dir), date(2020, 1, 1), date(2021, 12, 31)
    )


def ridership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and mean duration by year, season and rider type, with all subtotals."""
    return ridership.ridership_rollup(read_trips(spark, data_dir))


def recovery_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly trip counts and mean duration since 2020 with the same month of 2019."""
    return ridership.recovery_against_baseline(read_trips(spark, data_dir))


def ridership_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each feed's monthly trip counts into trend, seasonal and remainder components."""
    return ridership.ridership_decomposition(read_trips(spark, data_dir))


def duration_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean trip duration by season."""
    return durations.duration_by_season(read_trips(spark, data_dir))


def duration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean trip duration by month."""
    return durations.duration_by_month(read_trips(spark, data_dir))


def duration_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that the duration range filter excludes from averages."""
    return durations.duration_band_audit(read_trips(spark, data_dir))


def duration_shift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's change in mean duration from 2019 into within-segment and mix effects."""
    return durations.duration_shift_attribution(read_trips(spark, data_dir))


def duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to trip durations since 2022."""
    return durations.duration_trend(read_trips(spark, data_dir))


def duration_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a level shift in each feed's trip durations started and ended."""
    return durations.duration_regimes(read_trips(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duration percentiles by season and rider type."""
    return durations.duration_percentiles(read_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and upper percentiles of duration, including long trips."""
    return durations.approx_duration_quantiles(read_trips(spark, data_dir))


def rider_type_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by month and rider type."""
    return riders.rider_type_by_month(read_trips(spark, data_dir))


def rider_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly trip counts to one column per rider type."""
    return riders.rider_type_pivot(read_trips(spark, data_dir))


def rider_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider type's share of annual trips and year-over-year trip growth."""
    return riders.rider_mix_by_year(read_trips(spark, data_dir))


def rider_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonality metrics for each rider type."""
    return riders.rider_seasonality(read_trips(spark, data_dir))


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend ridership by hour and rider type."""
    return riders.weekday_weekend_profile(read_trips(spark, data_dir))


def daily_demand_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily demand per feed, joined with weather data."""
    return demand.daily_demand_weather(
        read_trips(spark, data_dir), read_table(spark, data_dir, "daily_weather")
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each column by year."""
    return audits.column_completeness(read_trips(spark, data_dir))


def period_source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips whose start month differs from their partition month."""
    return audits.find_partition_mismatches(read_trips(spark, data_dir))


def month_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or low-volume feed-months and whether an archive is available to backfill them."""
    listings = read_table(spark, data_dir, "bucket_listings")
    held_files = read_table(spark, data_dir, "held_files")
    return audits.month_coverage_audit(
        read_trips(spark, data_dir), listings, held_files
    )
