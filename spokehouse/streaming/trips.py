"""Streaming jobs that incrementally update reports as trips are appended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.periods import year_month_from_time, month_to_season
from spokehouse.functions.times import (
    DEFAULT_DURATION_RANGE,
    DurationRange,
    hour_start,
    micros_to_minutes,
)
from spokehouse.operators.merge import increment_counts
from spokehouse.schema import DOUBLE, INT, LONG, STRING, TIME, TRIPS_SCHEMA, struct
from spokehouse.sources.table import Table, WriteId
from spokehouse.stations.directory import extract_station_events
from spokehouse.streaming.landing import Landing

MONTHLY_REPORT_SCHEMA = struct(
    year=INT,
    month=INT,
    season=STRING,
    total_trips=LONG,
    band_trips=LONG,
    avg_duration_min=DOUBLE,
)
HOURLY_FLOW_SCHEMA = struct(
    station_id=STRING,
    hour_start=TIME,
    departures=LONG,
    arrivals=LONG,
    year=INT,
    month=INT,
)

_EVENT_COLUMNS = ["departures", "arrivals"]


def start_monthly_report(
    landing: Landing, report: Table, band: DurationRange = DEFAULT_DURATION_RANGE
) -> StreamingQuery:
    """Maintain trip counts and mean duration per month in a :data:`MONTHLY_REPORT_SCHEMA` table.

    Trips are partially aggregated before the shuffle and the state is one row per month, so a few state partitions
    are enough at any scale.
    """
    monthly_df = (
        landing.rows(TRIPS_SCHEMA)
        .withColumn("band_us", band.duration_us())
        .groupBy("year", "month")
        .agg(
            month_to_season().alias("season"),
            F.count("*").alias("total_trips"),
            F.count("band_us").alias("band_trips"),
            micros_to_minutes(F.avg("band_us")).alias("avg_duration_min"),
        )
    )

    def overwrite_report(batch_df: DataFrame, write_id: WriteId) -> None:
        report.replace(batch_df, write_id=write_id)

    return landing.start(
        monthly_df, overwrite_report, output_mode="complete", state_partitions=4
    )


def start_station_hourly_flow(landing: Landing, flow: Table) -> StreamingQuery:
    """Maintain departures and arrivals per station and wall-clock hour in a monthly :data:`HOURLY_FLOW_SCHEMA` table.

    The table is the only state. A batch rewrites only the affected partitions, so bucket the table by ``station_id``.
    """

    def aggregate_hourly(batch_df: DataFrame) -> DataFrame:
        hourly_df = batch_df.groupBy("station_id", "hour_start").agg(
            *(F.sum(name).alias(name) for name in _EVENT_COLUMNS)
        )
        return hourly_df.withColumns(year_month_from_time("hour_start"))

    events_df = extract_station_events(landing.rows(TRIPS_SCHEMA), "time").filter(
        F.isnotnull("time")
    )
    events_df = events_df.select(
        "station_id", hour_start("time").alias("hour_start"), *_EVENT_COLUMNS
    )
    return landing.start(
        events_df,
        lambda batch_df, write_id: increment_counts(
            flow, batch_df, _EVENT_COLUMNS, write_id
        ),
        prepare=aggregate_hourly,
    )


def station_hourly_flow(flow: Table) -> DataFrame:
    """Return the stored hourly counts with each station's net flow (arrivals minus departures)."""
    return flow.read().select(
        "station_id",
        "hour_start",
        *_EVENT_COLUMNS,
        (F.col("arrivals") - F.col("departures")).alias("net_flow"),
    )
