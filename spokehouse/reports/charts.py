"""Analysis job: write one table for each of the five standard charts from a single pass over the trips."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.functions.labels import rider_type
from spokehouse.functions.periods import month_label
from spokehouse.functions.times import DEFAULT_DURATION_RANGE, DurationRange
from spokehouse.reports import durations, ridership
from spokehouse.schema import DATE, DOUBLE, INT, LONG, STRING, struct
from spokehouse.sources.scratch import materialise
from spokehouse.sources.table import Table

_MONTH_FIELDS = struct(year=INT, month=INT)
_AVG_DURATION_FIELDS = struct(avg_duration_sec=DOUBLE, avg_duration_min=DOUBLE)


@dataclass(frozen=True)
class Chart:
    """A chart's table schema and the columns to plot. By default, the x-axis is the month and there is a single series."""

    schema: StructType
    y: str
    x: str | None = None
    series: str | None = None


CHARTS = {
    "monthly_bars": Chart(
        struct(
            _MONTH_FIELDS,
            total_trips=LONG,
            series_position=INT,
            year_tick=STRING,
            season=STRING,
            colour=STRING,
            legend_rank=INT,
        ),
        y="total_trips",
        series="season",
    ),
    "monthly_line": Chart(
        struct(
            _MONTH_FIELDS,
            total_trips=LONG,
            year_month=STRING,
            month_start=DATE,
            trips_thousands=LONG,
        ),
        y="total_trips",
    ),
    "season_duration": Chart(
        struct(
            struct(season=STRING, season_rank=INT),
            _AVG_DURATION_FIELDS,
            bar_label=STRING,
            max_duration_min=DOUBLE,
        ),
        y="avg_duration_min",
        x="season",
    ),
    "monthly_duration": Chart(
        struct(_MONTH_FIELDS, struct(month_start=DATE), _AVG_DURATION_FIELDS),
        y="avg_duration_min",
    ),
    "rider_types": Chart(
        struct(_MONTH_FIELDS, rider_type=STRING, total_trips=LONG),
        y="total_trips",
        series="rider_type",
    ),
}


def chart_table(spark: SparkSession, report_dir: str, name: str) -> Table:
    """Return the table for the named chart in :data:`CHARTS`."""
    return Table(spark, f"{report_dir}/{name}", CHARTS[name].schema)


def write_chart_tables(
    trips: DataFrame,
    report_dir: str,
    duration_range: DurationRange = DEFAULT_DURATION_RANGE,
) -> None:
    """Write the five chart tables under ``report_dir``, overwriting any previous output."""
    totals = materialise(
        trips.withColumn("band_us", duration_range.duration_us())
        .groupBy(
            "year",
            "month",
            F.month("started_at").alias("start_month"),
            rider_type().alias("rider_type"),
        )
        .agg(
            ridership.total_trips(),
            F.count("band_us").alias("band_trips"),
            F.sum("band_us").alias("band_us"),
        )
    )
    trip_sum = F.sum("total_trips").alias("total_trips")
    monthly_counts = totals.groupBy("year", "month").agg(trip_sum)
    chart_data = {
        "monthly_bars": ridership.annotate_months(monthly_counts),
        "monthly_line": ridership.label_months(monthly_counts),
        "season_duration": durations.season_means(totals),
        "monthly_duration": durations.month_means(totals),
        "rider_types": totals.filter(F.isnotnull("rider_type"))
        .groupBy("year", "month", "rider_type")
        .agg(trip_sum),
    }
    spark = trips.sparkSession
    with ThreadPoolExecutor(len(chart_data)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(
                    chart_table(spark, report_dir, name).replace
                ),
                df,
            )
            for name, df in chart_data.items()
        ]
    for future in futures:
        future.result()


def chart_points(spark: SparkSession, report_dir: str) -> DataFrame:
    """Return the points of all stored charts in long format: ``report``, ``x_label``, ``series`` and ``y_value``."""

    def read_points(name: str, chart: Chart) -> DataFrame:
        return (
            chart_table(spark, report_dir, name)
            .read()
            .select(
                F.lit(name).alias("report"),
                (F.col(chart.x) if chart.x else month_label()).alias("x_label"),
                (F.col(chart.series) if chart.series else F.lit("all")).alias("series"),
                F.col(chart.y).cast("double").alias("y_value"),
            )
        )

    return reduce(
        DataFrame.union, (read_points(name, chart) for name, chart in CHARTS.items())
    )
