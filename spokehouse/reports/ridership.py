"""Trip volume reports by month, season and year."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.labels import MAIN_RIDER_TYPES, rider_type
from spokehouse.functions.periods import (
    SEASONS,
    Seasons,
    month_index,
    month_label,
    month_start,
    year_month_from_index,
    month_to_season,
)
from spokehouse.functions.times import (
    DEFAULT_DURATION_RANGE,
    DurationRange,
    micros_to_minutes,
)
from spokehouse.operators.series import fill_gaps

# The colour of each season's bars in the ridership chart.
SEASON_COLOURS = {
    "Spring": "#58D68D",
    "Summer": "#F5B041",
    "Autumn": "#AF7AC5",
    "Winter": "#5DADE2",
}


def total_trips() -> Column:
    """Return a row count aggregate aliased as ``total_trips``."""
    return F.count("*").alias("total_trips")


def monthly_counts(trips: DataFrame) -> DataFrame:
    """Return ``total_trips`` per year and month."""
    return trips.groupBy("year", "month").agg(total_trips())


def monthly_ridership(trips: DataFrame, seasons: Seasons = SEASONS) -> DataFrame:
    """Return monthly trip counts in chronological order, with each month's season, label and start date."""
    return label_months(monthly_counts(trips), seasons)


def label_months(counts: DataFrame, seasons: Seasons = SEASONS) -> DataFrame:
    """Compute :func:`monthly_ridership` from pre-aggregated monthly counts."""
    return counts.orderBy("year", "month").select(
        "year",
        "month",
        "total_trips",
        month_to_season("month", seasons).alias("season"),
        month_label().alias("year_month"),
        month_start().alias("month_start"),
        F.expr("total_trips div 1000").alias("trips_thousands"),
    )


def monthly_series_annotations(
    trips: DataFrame,
    seasons: Seasons = SEASONS,
    colours: Mapping[str, str] = SEASON_COLOURS,
) -> DataFrame:
    """Return monthly trip counts with bar chart annotations: position, January year tick, colour and legend order."""
    return annotate_months(monthly_counts(trips), seasons, colours)


def annotate_months(
    counts: DataFrame,
    seasons: Seasons = SEASONS,
    colours: Mapping[str, str] = SEASON_COLOURS,
) -> DataFrame:
    """Compute :func:`monthly_series_annotations` from monthly counts. The windows process only one row per month."""
    colour_map = F.map_from_arrays(F.lit(list(colours)), F.lit(list(colours.values())))
    series = counts.withColumns(
        {
            "series_position": F.row_number().over(Window.orderBy("year", "month")) - 1,
            "year_tick": F.when(F.col("month") == 1, F.col("year").cast("string")),
            "season": month_to_season("month", seasons),
        }
    )
    first_seen = F.min("series_position").over(Window.partitionBy("season"))
    annotated = series.withColumn("first_seen", first_seen).select(
        "year",
        "month",
        "total_trips",
        "series_position",
        "year_tick",
        "season",
        F.try_element_at(colour_map, "season").alias("colour"),
        F.dense_rank().over(Window.orderBy("first_seen")).alias("legend_rank"),
    )
    return annotated.orderBy("series_position")


def monthly_overview(
    trips: DataFrame,
    duration_range: DurationRange = DEFAULT_DURATION_RANGE,
    **measures: Column,
) -> DataFrame:
    """Return monthly total, member and casual trip counts, mean duration and any extra aggregates in ``measures``."""
    overview = (
        trips.withColumn("rider_type", rider_type())
        .groupBy("year", "month")
        .agg(
            month_to_season().alias("season"),
            total_trips(),
            duration_range.mean_minutes().alias("avg_duration_min"),
            F.count_if(F.col("rider_type") == "member").alias("member_trips"),
            F.count_if(F.col("rider_type") == "casual").alias("casual_trips"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
    return overview.orderBy("year", "month")


def season_peaks_by_year(trips: DataFrame, seasons: Seasons = SEASONS) -> DataFrame:
    """Return the peak and trough months per feed and year, with their seasons. Ties go to the earlier month."""
    counts = trips.groupBy("feed", "year", "month").agg(total_trips())
    yearly_stats = counts.groupBy("feed", "year").agg(
        F.count("*").cast("int").alias("months_present"),
        F.min_by("month", F.col("month") - 12 * F.col("total_trips")).alias(
            "peak_month"
        ),
        F.max("total_trips").alias("peak_trips"),
        F.min_by("month", F.col("month") + 12 * F.col("total_trips")).alias(
            "trough_month"
        ),
        F.min("total_trips").alias("trough_trips"),
    )
    return yearly_stats.select(
        "feed",
        "year",
        "months_present",
        "peak_month",
        "peak_trips",
        month_to_season("peak_month", seasons).alias("peak_season"),
        "trough_month",
        "trough_trips",
        month_to_season("trough_month", seasons).alias("trough_season"),
    )


def period_comparison(
    trips: DataFrame,
    start_date: date,
    end_date: date,
    duration_range: DurationRange = DEFAULT_DURATION_RANGE,
) -> DataFrame:
    """Compare volume, duration and casual share of trips starting before, during and after an inclusive date range."""
    trip_date = F.col("started_at").cast("date")
    phase = (
        F.when(trip_date < start_date, "before")
        .when(trip_date <= end_date, "during")
        .otherwise("after")
    )
    monthly_totals = (
        trips.filter(F.isnotnull("started_at"))
        .withColumn("band_us", duration_range.duration_us())
        .groupBy(phase.alias("phase"), F.trunc(trip_date, "month"))
        .agg(
            F.count("*").alias("trips"),
            F.count("band_us").alias("band_trips"),
            F.sum("band_us").alias("band_us"),
            F.count_if(rider_type() == "casual").alias("casual_trips"),
        )
    )
    return monthly_totals.groupBy("phase").agg(
        F.sum("trips").alias("total_trips"),
        F.avg("trips").alias("trips_per_month"),
        micros_to_minutes(F.try_divide(F.sum("band_us"), F.sum("band_trips"))).alias(
            "avg_duration_min"
        ),
        (F.sum("casual_trips") / F.sum("trips")).alias("casual_share"),
    )


def ridership_rollup(
    trips: DataFrame,
    duration_range: DurationRange = DEFAULT_DURATION_RANGE,
    seasons: Seasons = SEASONS,
) -> DataFrame:
    """Return trip counts and mean duration by year, season and rider type, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for season and 1 for rider type. Trips are
    pre-aggregated so that the cube doesn't expand every trip into eight rows.
    """
    dimensions = ["year", "season", "rider_type"]
    pre_aggregated = (
        trips.withColumns(
            {
                "season": month_to_season("month", seasons),
                "rider_type": rider_type(),
                "band_us": duration_range.duration_us(),
            }
        )
        .groupBy(dimensions)
        .agg(
            F.count("*").alias("trips"),
            F.count("band_us").alias("band_trips"),
            F.sum("band_us").alias("band_us"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("trips").alias("total_trips"),
        micros_to_minutes(F.try_divide(F.sum("band_us"), F.sum("band_trips"))).alias(
            "avg_duration_min"
        ),
    )
    return cube.select("rolled_up", *dimensions, "total_trips", "avg_duration_min")


def recovery_against_baseline(
    trips: DataFrame,
    baseline_year: int = 2019,
    duration_range: DurationRange = DEFAULT_DURATION_RANGE,
) -> DataFrame:
    """Compare monthly member and casual volume and duration in later years with the same month of the baseline year."""
    monthly_stats = (
        trips.withColumn("rider_type", rider_type())
        .filter(
            (F.col("year") >= baseline_year)
            & F.col("rider_type").isin(*MAIN_RIDER_TYPES)
        )
        .groupBy("year", "month", "rider_type")
        .agg(total_trips(), F.avg(duration_range.duration_us()).alias("mean_us"))
    )

    def get_baseline(col_name: str) -> Column:
        month_window = Window.partitionBy("month", "rider_type")
        return F.max(F.when(F.col("year") == baseline_year, F.col(col_name))).over(
            month_window
        )

    with_baseline = monthly_stats.withColumns(
        {
            "baseline_trips": get_baseline("total_trips"),
            "baseline_us": get_baseline("mean_us"),
        }
    )
    return with_baseline.filter(F.col("year") > baseline_year).select(
        "year",
        "month",
        "rider_type",
        "total_trips",
        "baseline_trips",
        F.try_divide("total_trips", "baseline_trips").alias("trips_ratio"),
        F.try_divide("mean_us", "baseline_us").alias("duration_ratio"),
    )


def feed_month_series(trips: DataFrame) -> DataFrame:
    """Return monthly ``total_trips`` per feed, zero-filling gaps between the feed's first and last month."""
    counts = trips.groupBy("feed", month_index().alias("month_index")).agg(
        total_trips()
    )
    return fill_gaps(counts, "feed", "month_index", "total_trips").withColumns(
        year_month_from_index()
    )


def ridership_decomposition(trips: DataFrame) -> DataFrame:
    """Decompose each feed's monthly trip counts into trend, seasonal factor and remainder (classical multiplicative)."""
    feed_window = Window.partitionBy("feed").orderBy("month_index")

    def centred_rolling_sum(half_width: int) -> Column:
        return F.sum("total_trips").over(
            feed_window.rowsBetween(-half_width, half_width)
        )

    has_full_window = F.count("*").over(feed_window.rowsBetween(-6, 6)) == 13
    month_window = Window.partitionBy("feed", "month")
    return (
        feed_month_series(trips)
        .withColumn(
            "trend",
            F.when(
                has_full_window, (centred_rolling_sum(5) + centred_rolling_sum(6)) / 24
            ),
        )
        .withColumn(
            "seasonal_factor",
            F.avg(F.try_divide("total_trips", "trend")).over(month_window),
        )
        .withColumn(
            "remainder",
            F.try_divide("total_trips", F.col("trend") * F.col("seasonal_factor")),
        )
        .select(
            "feed",
            "year",
            "month",
            "total_trips",
            "trend",
            "seasonal_factor",
            "remainder",
        )
    )
