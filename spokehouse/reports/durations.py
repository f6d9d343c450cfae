"""Trip duration reports. Averages include only trips within a :class:`DurationRange`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.labels import MAIN_RIDER_TYPES, rider_type
from spokehouse.functions.periods import SEASONS, Seasons, month_start, month_to_season
from spokehouse.functions.times import (
    DEFAULT_DURATION_RANGE,
    DurationRange,
    duration_us,
    micros_to_minutes,
    micros_to_seconds,
    timestamp_ntz_literal,
)
from spokehouse.operators.ranking import exact_percentiles
from spokehouse.operators.series import split_into_three_segments

_SECONDS_PER_YEAR = 365.25 * 24 * 3600


def _with_band_metrics(trips: DataFrame, duration_range: DurationRange) -> DataFrame:
    """Add ``start_month``, ``band_us`` (the duration if in range, else null) and ``band_trips`` (1 if in range, else 0)."""
    with_durations = trips.withColumns(
        {"start_month": F.month("started_at"), "band_us": duration_range.duration_us()}
    )
    return with_durations.withColumn("band_trips", F.isnotnull("band_us").cast("long"))


def duration_by_season(
    trips: DataFrame,
    duration_range: DurationRange = DEFAULT_DURATION_RANGE,
    seasons: Seasons = SEASONS,
) -> DataFrame:
    """Return mean duration by start season across all years. A season without trips gets a row with null averages."""
    return season_means(_with_band_metrics(trips, duration_range), seasons)


def season_means(totals: DataFrame, seasons: Seasons = SEASONS) -> DataFrame:
    """Compute :func:`duration_by_season` from ``band_trips`` and ``band_us`` totals per ``start_month``."""
    season_structs = []
    for rank, (name, months) in enumerate(seasons.items(), start=1):
        in_season = F.col("start_month").isin(*months)
        mean_us = F.try_divide(
            F.sum(F.when(in_season, F.col("band_us"))),
            F.sum(F.when(in_season, F.col("band_trips"))),
        )
        season_structs.append(
            F.struct(
                F.lit(name).alias("season"),
                F.lit(rank).alias("season_rank"),
                micros_to_seconds(mean_us).alias("avg_duration_sec"),
            )
        )
    means = totals.agg(F.array(*season_structs).alias("seasons"))
    mean_minutes = F.col("avg_duration_sec") / 60
    return means.select(
        F.inline("seasons"), F.array_max("seasons.avg_duration_sec").alias("longest")
    ).select(
        "season",
        "season_rank",
        "avg_duration_sec",
        mean_minutes.alias("avg_duration_min"),
        F.bround(mean_minutes, 1)
        .cast("decimal(18,1)")
        .cast("string")
        .alias("bar_label"),
        (F.col("longest") / 60).alias("max_duration_min"),
    )


def duration_by_month(
    trips: DataFrame, duration_range: DurationRange = DEFAULT_DURATION_RANGE
) -> DataFrame:
    """Return mean duration for each month with an in-range trip, in chronological order."""
    return month_means(_with_band_metrics(trips, duration_range))


def month_means(totals: DataFrame) -> DataFrame:
    """Compute :func:`duration_by_month` from ``band_trips`` and ``band_us`` totals."""
    means = totals.groupBy("year", "month").agg(
        month_start().alias("month_start"),
        micros_to_seconds(F.try_divide(F.sum("band_us"), F.sum("band_trips"))).alias(
            "avg_duration_sec"
        ),
    )
    means = means.filter(F.isnotnull("avg_duration_sec")).withColumn(
        "avg_duration_min", F.col("avg_duration_sec") / 60
    )
    return means.orderBy("year", "month")


def duration_band_audit(
    trips: DataFrame, duration_range: DurationRange = DEFAULT_DURATION_RANGE
) -> DataFrame:
    """Return monthly trip counts inside and outside the duration range, with unfiltered and in-range mean durations."""
    duration = F.col("duration_us")
    in_range = duration.between(duration_range.min_us, duration_range.max_us)
    audit = (
        trips.withColumn("duration_us", duration_us())
        .groupBy("year", "month")
        .agg(
            F.count_if(duration.isNull()).alias("no_time"),
            F.count_if(duration < 0).alias("negative"),
            F.count_if((duration >= 0) & (duration < duration_range.min_us)).alias(
                "too_short"
            ),
            F.count_if(in_range).alias("in_band"),
            F.count_if(duration > duration_range.max_us).alias("too_long"),
            micros_to_seconds(F.avg(duration)).alias("avg_all_sec"),
            micros_to_seconds(F.avg(F.when(in_range, duration))).alias("avg_band_sec"),
        )
    )
    return audit.orderBy("year", "month")


def duration_shift_attribution(
    trips: DataFrame,
    base_year: int = 2019,
    duration_range: DurationRange = DEFAULT_DURATION_RANGE,
) -> DataFrame:
    """Decompose each year's change in mean duration from the base year into two effects, in minutes.

    Trips fall into six segments: member, casual or other riders, on weekdays or weekends. ``within_effect_min`` comes
    from duration changes within segments, and ``mix_effect_min`` from changes in each segment's share of trips.
    """
    rider = F.when(
        F.col("rider_type").isin(*MAIN_RIDER_TYPES), F.col("rider_type")
    ).alias("rider")
    segment_totals = (
        trips.withColumns(
            {"band_us": duration_range.duration_us(), "rider_type": rider_type()}
        )
        .filter(F.isnotnull("band_us"))
        .groupBy(
            "year",
            rider,
            (F.weekday(F.col("started_at").cast("date")) >= 5).alias("is_weekend"),
        )
        .agg(
            F.count("*").alias("trips"),
            micros_to_minutes(F.sum("band_us")).alias("minutes"),
        )
    )
    # These windows are cheap because the input has at most six rows per year.
    base_trips, base_minutes = (
        F.sum(F.when(F.col("year") == base_year, F.col(name)))
        for name in ("trips", "minutes")
    )
    windows = {
        "base_duration_min": Window.partitionBy(),
        "base_of_kind": Window.partitionBy("rider", "is_weekend"),
    }
    mean_minutes = F.sum("minutes") / F.sum("trips")
    within_effect = F.zeroifnull(
        F.sum(F.col("minutes") - F.col("trips") * F.col("base_of_kind"))
    ) / F.sum("trips")
    return (
        segment_totals.withColumns(
            {
                name: base_minutes.over(window) / base_trips.over(window)
                for name, window in windows.items()
            }
        )
        .filter((F.col("year") != base_year) & F.isnotnull("base_duration_min"))
        .groupBy("year")
        .agg(
            F.sum("trips").alias("band_trips"),
            mean_minutes.alias("avg_duration_min"),
            F.max("base_duration_min").alias("base_duration_min"),
            within_effect.alias("within_effect_min"),
        )
        .withColumn(
            "mix_effect_min",
            F.expr("avg_duration_min - base_duration_min - within_effect_min"),
        )
    )


def duration_trend(
    trips: DataFrame,
    since: datetime = datetime(2022, 1, 1),
    duration_range: DurationRange = DEFAULT_DURATION_RANGE,
) -> DataFrame:
    """Fit a linear regression of duration in minutes on start time in years from ``since``, per main rider type."""
    origin = timestamp_ntz_literal(since)
    points = trips.filter(F.col("started_at") >= origin).select(
        rider_type().alias("rider_type"),
        micros_to_minutes(duration_range.duration_us()).alias("minutes"),
        (
            micros_to_seconds(duration_us(origin, "started_at")) / _SECONDS_PER_YEAR
        ).alias("years"),
    )
    valid_years = F.when(F.isnotnull("minutes"), F.col("years"))
    has_time_variance = F.min(valid_years) < F.max(valid_years)
    return (
        points.filter(F.col("rider_type").isin(*MAIN_RIDER_TYPES))
        .groupBy("rider_type")
        .agg(
            F.count("minutes").alias("band_trips"),
            F.when(has_time_variance, F.regr_slope("minutes", "years")).alias(
                "slope_min_per_year"
            ),
            F.when(has_time_variance, F.regr_intercept("minutes", "years")).alias(
                "intercept_min"
            ),
        )
        .filter(F.col("band_trips") > 0)
    )


def duration_regimes(
    trips: DataFrame,
    min_months: int = 3,
    duration_range: DurationRange = DEFAULT_DURATION_RANGE,
) -> DataFrame:
    """Split each feed's monthly mean durations into three regimes to detect when a level shift starts and ends."""
    monthly_means = (
        trips.groupBy("feed", "year", "month")
        .agg(
            month_start().alias("month_start"),
            duration_range.mean_minutes().alias("minutes"),
        )
        .filter(F.isnotnull("minutes"))
    )
    return (
        split_into_three_segments(
            monthly_means, "feed", "month_start", "minutes", min_months
        )
        .groupBy("feed", F.col("run").alias("regime"))
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.avg("minutes").alias("mean_duration_min"),
        )
    )


def duration_percentiles(
    trips: DataFrame,
    duration_range: DurationRange = DEFAULT_DURATION_RANGE,
    seasons: Seasons = SEASONS,
) -> DataFrame:
    """Return the exact quartiles and 95th percentile of duration by start season and rider type."""
    durations = trips.select(
        month_to_season(F.month("started_at"), seasons).alias("season"),
        rider_type().alias("rider_type"),
        micros_to_seconds(duration_range.duration_us()).alias("seconds"),
    )
    percentiles = {"p25_sec": 25, "median_sec": 50, "p75_sec": 75, "p95_sec": 95}
    result = exact_percentiles(
        durations, ["season", "rider_type"], "seconds", percentiles, bucket_width=1
    )
    return result.withColumnRenamed("row_count", "band_trips")


def approx_duration_quantiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of all non-negative durations using a single mergeable sketch."""
    quantiles = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}
    duration = F.col("seconds")
    valid_duration = F.when(duration >= 0, duration)
    monthly_quantiles = (
        trips.withColumn("seconds", micros_to_seconds(duration_us()))
        .groupBy("year", "month")
        .agg(
            F.count(valid_duration).alias("timed_trips"),
            F.percentile_approx(
                valid_duration, list(quantiles.values()), round(1 / rank_error)
            ).alias("estimates"),
        )
        .filter(F.col("timed_trips") > 0)
    )
    estimates = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return monthly_quantiles.select("year", "month", "timed_trips", *estimates)
