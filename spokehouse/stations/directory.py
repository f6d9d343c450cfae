"""Station attributes derived from trips: names, position and period of activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import usable_point
from spokehouse.functions.periods import month_start
from spokehouse.operators.joins import LookupTable

_ENDPOINT_COLUMNS = {
    "station_id": ("start_station_id", "end_station_id"),
    "name": ("start_station_name", "end_station_name"),
    "time": ("started_at", "ended_at"),
    "lat": ("start_lat", "end_lat"),
    "lng": ("start_lng", "end_lng"),
    "departures": ("1L", "0L"),
    "arrivals": ("0L", "1L"),
}


def extract_station_events(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot trips into one row per station departure or arrival, in a single scan of only the requested columns.

    The result has ``station_id``, ``departures`` and ``arrivals`` (1 or 0), and ``extra_columns``: any of the
    endpoint's ``name``, ``time``, ``lat`` and ``lng``, and any other trip column.
    """
    columns = ["station_id", "departures", "arrivals", *extra_columns]
    start_exprs, end_exprs = zip(
        *(_ENDPOINT_COLUMNS.get(name, (name, name)) for name in columns)
    )
    events = trips.selectExpr(
        f"stack(2, {', '.join(start_exprs + end_exprs)}) AS ({', '.join(columns)})"
    )
    return events.filter(F.isnotnull("station_id"))


def _most_frequent(column: str, count: Column) -> Column:
    """Aggregate to the non-null value of ``column`` with the highest count, breaking ties by lowest value."""
    return F.min(F.when(F.isnotnull(column), F.struct(-count, column)))[column]


def station_directory(trips: DataFrame) -> DataFrame:
    """Return each station's most frequent name, mean position, first and last seen times, departures and arrivals."""
    is_valid_point = usable_point("lat", "lng")
    totals = [F.sum(name).alias(name) for name in ("departures", "arrivals")]
    stats_by_name = (
        extract_station_events(trips, "name", "time", "lat", "lng")
        .groupBy("station_id", "name")
        .agg(
            *(
                F.sum(F.when(is_valid_point, F.col(axis))).alias(axis)
                for axis in ("lat", "lng")
            ),
            F.count_if(is_valid_point).alias("points"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
            *totals,
        )
    )
    return stats_by_name.groupBy("station_id").agg(
        _most_frequent("name", F.col("departures") + F.col("arrivals")).alias(
            "station_name"
        ),
        *(
            F.try_divide(F.sum(axis), F.sum("points")).alias(axis)
            for axis in ("lat", "lng")
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *totals,
    )


def station_name_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names, using each month's most frequent name to ignore rare spellings."""
    monthly_names = (
        trips.select(
            F.col("start_station_id").alias("station_id"),
            "start_station_name",
            "year",
            "month",
        )
        .filter(F.isnotnull("station_id") & F.isnotnull("start_station_name"))
        .groupBy("station_id", "year", "month", "start_station_name")
        .count()
        .groupBy("station_id", month_start().alias("valid_from"))
        .agg(_most_frequent("start_station_name", F.col("count")).alias("station_name"))
    )
    station_window = Window.partitionBy("station_id").orderBy("valid_from")
    name_changed = ~F.col("station_name").eqNullSafe(
        F.lag("station_name").over(station_window)
    )
    return (
        monthly_names.withColumn("renamed", name_changed)
        .filter("renamed")
        .select(
            "station_id",
            F.row_number().over(station_window).alias("version_no"),
            "station_name",
            "valid_from",
            F.lead("valid_from").over(station_window).alias("valid_to"),
        )
    )


def station_positions(trips: DataFrame) -> DataFrame:
    """Return ``station_id``, ``lat`` and ``lng``, averaging the valid trip start coordinates of each station."""
    return (
        trips.filter(
            F.isnotnull("start_station_id") & usable_point("start_lat", "start_lng")
        )
        .groupBy(F.col("start_station_id").alias("station_id"))
        .agg(F.avg("start_lat").alias("lat"), F.avg("start_lng").alias("lng"))
    )


def backfill_coordinates(trips: DataFrame) -> DataFrame:
    """Return all trips, replacing missing or invalid coordinates with the station's position where it is known.

    Legacy exports have no coordinates at all. ``start_filled`` and ``end_filled`` flag the backfilled points.
    """
    position_lookup = LookupTable(station_positions(trips), ["station_id"])
    backfilled_trips = trips
    for endpoint in ("start", "end"):
        join_key = F.when(
            ~usable_point(f"{endpoint}_lat", f"{endpoint}_lng"),
            F.col(f"{endpoint}_station_id"),
        )
        replacements = {
            f"{endpoint}_{axis}": F.coalesce(axis, f"{endpoint}_{axis}")
            for axis in ("lat", "lng")
        }
        backfilled_trips = (
            position_lookup.attach(backfilled_trips.withColumn("station_id", join_key))
            .withColumns({**replacements, f"{endpoint}_filled": F.isnotnull("lat")})
            .drop("station_id", "lat", "lng")
        )
    return backfilled_trips.select(*trips.columns, "start_filled", "end_filled")
