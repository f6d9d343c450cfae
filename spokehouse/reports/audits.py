"""Data quality audits for the trips table: missing months, partition mismatches and column completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.names import is_zip, parse_standard_feed_month
from spokehouse.functions.periods import SEASONS, Seasons, month_index, month_to_season
from spokehouse.reports.ridership import feed_month_series, total_trips
from spokehouse.schema import FEED_MONTH_KEY, RECORD_SCHEMA
from spokehouse.sources.listings import listed_archives


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and null count along with the total row count, computed in a single pass."""
    profiles = [
        f"named_struct('column_name', '{name}', 'data_type', '{dtype}', "
        f"'total_trips', count(*), 'null_rows', count(*) - count(`{name}`))"
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(f"array({', '.join(profiles)}) AS profiles").select(
        F.inline("profiles")
    )


def time_ranges(trips: DataFrame) -> DataFrame:
    """Return the min and max start and end times per month and raw rider label, which lookups can use for pruning."""
    return trips.groupBy("year", "month", "member_casual").agg(
        total_trips(),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.min("ended_at").alias("first_end"),
        F.max("ended_at").alias("last_end"),
    )


def loaded_feed_months(trips_with_source: DataFrame) -> DataFrame:
    """Return the trip count and the first and last start time per feed-month and ``source_file``."""
    return trips_with_source.groupBy(*FEED_MONTH_KEY, "source_file").agg(
        total_trips(),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
    )


def column_completeness(trips: DataFrame) -> DataFrame:
    """Return the non-null fraction and exact distinct count per year and record column.

    The columns are unpivoted into one value column per data type and pre-aggregated by value, which avoids data skew
    from a frequent value or a high-volume year.
    """
    type_names = list(
        dict.fromkeys(field.dataType.typeName() for field in RECORD_SCHEMA)
    )
    stack_args = []
    for field in RECORD_SCHEMA:
        stack_args += [
            f"'{field.name}'",
            *(
                field.name if type_name == field.dataType.typeName() else "NULL"
                for type_name in type_names
            ),
        ]
    stack_expr = f"stack({len(RECORD_SCHEMA)}, {', '.join(stack_args)}) AS (column_name, {', '.join(type_names)})"
    value_counts = (
        trips.selectExpr("year", stack_expr)
        .groupBy("year", "column_name", *type_names)
        .count()
    )
    is_null = F.expr(" AND ".join(f"{type_name} IS NULL" for type_name in type_names))
    row_count = F.sum("count")
    null_count = F.sum(F.when(is_null, F.col("count")).otherwise(0))
    return value_counts.groupBy("year", "column_name").agg(
        row_count.alias("total_trips"),
        null_count.alias("null_rows"),
        ((row_count - null_count) / row_count).alias("filled_share"),
        F.count_if(~is_null).alias("distinct_values"),
    )


def find_partition_mismatches(
    trips: DataFrame, seasons: Seasons = SEASONS
) -> DataFrame:
    """Count trips whose partition month differs from their start month, which the two loaders partition differently."""
    month_pairs = trips.groupBy(
        "year",
        "month",
        F.year("started_at").alias("start_year"),
        F.month("started_at").alias("start_month"),
    ).agg(total_trips())
    return month_pairs.withColumns(
        {
            "months_late": month_index() - month_index("start_year", "start_month"),
            "season_differs": month_to_season("month", seasons)
            != month_to_season("start_month", seasons),
        }
    ).filter(F.col("months_late") != 0)


def find_incomplete_months(trips: DataFrame, low_volume_factor: int = 10) -> DataFrame:
    """Return the feed-months with no trips or unusually few, labelled "missing" or "thin" in ``problem``.

    A month is "thin" if its trip count is below the feed's average for non-empty months divided by
    ``low_volume_factor``. This usually means a few out-of-month rows are blocking the loaders from adding the full export.
    """
    trip_count = F.col("total_trips")
    feed_window = Window.partitionBy("feed")
    is_low_volume = trip_count * low_volume_factor * F.count_if(trip_count > 0).over(
        feed_window
    ) < F.sum(trip_count).over(feed_window)
    months = feed_month_series(trips).withColumn(
        "problem", F.when(trip_count == 0, "missing").when(is_low_volume, "thin")
    )
    return months.filter(F.isnotnull("problem")).select(
        *FEED_MONTH_KEY, "total_trips", "problem"
    )


def month_coverage_audit(
    trips: DataFrame, listings: DataFrame, held: DataFrame
) -> DataFrame:
    """Flag whether each month from :func:`find_incomplete_months` has an archive ``listed`` or downloaded (``held``)."""
    available = listed_archives(listings).select(
        "file_name", F.lit(True).alias("on_offer")
    )
    downloaded = held.filter(is_zip("file_name")).select(
        "file_name", F.lit(False).alias("on_offer")
    )
    archives = (
        available.unionByName(downloaded)
        .withColumns(parse_standard_feed_month("file_name"))
        .groupBy(FEED_MONTH_KEY)
        .agg(
            F.bool_or("on_offer").alias("listed"),
            F.bool_or(~F.col("on_offer")).alias("held"),
        )
    )
    return (
        find_incomplete_months(trips)
        .join(archives, FEED_MONTH_KEY, "left")
        .fillna(False, ["listed", "held"])
    )
