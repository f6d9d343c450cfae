"""Queries that backfill the streaming jobs from a dataset folder. Each function takes ``(spark, data_dir)``.

The landing folder, checkpoint and output are created in scratch space, and the result is read from the stored output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.names import is_zip
from spokehouse.functions.periods import month_index
from spokehouse.functions.times import epoch_us
from spokehouse.outcomes import log_outcomes
from spokehouse.schema import DELIVERED_TRIPS_SCHEMA, FEED_MONTH_KEY
from spokehouse.sources.dataset import read_table, read_trips, create_seeded_trip_table
from spokehouse.sources.scratch import materialise, scratch_path
from spokehouse.sources.table import Table
from spokehouse.streaming import archives, records, trips
from spokehouse.streaming.backfill import backfill
from spokehouse.streaming.landing import Landing


def _create_landing_zone(spark: SparkSession) -> Landing:
    return Landing(
        spark, scratch_path(spark, "landing"), scratch_path(spark, "progress")
    )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dataset's archives in publication order and return the rows appended to its trips."""
    table = create_seeded_trip_table(spark, data_dir)
    report = Table(spark, scratch_path(spark, "report"), archives.STREAM_REPORT_SCHEMA)
    archives_df = read_table(spark, data_dir, "trip_archives").filter(
        is_zip("object_key")
    )
    start_query = partial(archives.start_archive_ingest, table=table, report=report)
    landing = _create_landing_zone(spark)
    backfill(
        archives_df,
        epoch_us("published_at"),
        landing,
        start_query,
        land=archives.land_archives,
    )
    log_outcomes("archive stream", archives.report_empty_archives(landing))
    return table.read().filter("source_file IS NOT NULL")


def stream_listing_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all listing pages and return the download queue."""
    queue = Table(spark, scratch_path(spark, "queue"), archives.DOWNLOAD_QUEUE_SCHEMA)
    start_query = partial(
        archives.start_listing_discovery,
        held=read_table(spark, data_dir, "held_files"),
        queue=queue,
    )
    backfill(
        read_table(spark, data_dir, "bucket_listings"),
        epoch_us("fetched_at"),
        _create_landing_zone(spark),
        start_query,
    )
    return queue.read()


def stream_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trips and return monthly ridership and mean duration."""
    report = Table(spark, scratch_path(spark, "report"), trips.MONTHLY_REPORT_SCHEMA)
    history_df = read_trips(spark, data_dir).select(
        "started_at", "ended_at", "year", "month"
    )
    backfill(
        history_df,
        month_index(),
        _create_landing_zone(spark),
        partial(trips.start_monthly_report, report=report),
    )
    return report.read()


def stream_station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trips and return hourly departures, arrivals and net flow per station."""
    flow = Table(
        spark,
        scratch_path(spark, "flow"),
        trips.HOURLY_FLOW_SCHEMA,
        monthly=True,
        bucket_by="station_id",
    )
    history_df = read_trips(spark, data_dir).select(
        "start_station_id", "started_at", "end_station_id", "ended_at", "year", "month"
    )
    backfill(
        history_df,
        month_index(),
        _create_landing_zone(spark),
        partial(trips.start_station_hourly_flow, flow=flow),
    )
    return trips.station_hourly_flow(flow)


def stream_rider_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered rows and return deduplicated daily trip counts by rider type."""
    counts = Table(
        spark,
        scratch_path(spark, "counts"),
        records.RIDER_TYPE_COUNTS_SCHEMA,
        monthly=True,
    )
    start_query = partial(records.start_rider_type_counts, counts=counts)
    backfill(
        read_table(spark, data_dir, "modern_rows"),
        epoch_us("received_at"),
        _create_landing_zone(spark),
        start_query,
    )
    return counts.read().drop("year", "month")


def stream_late_row_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered rows and return the accepted, late and invalid row counts per source file."""
    sinks = records.RoutingSinks.below(spark, scratch_path(spark, "routes"))
    loaded_months_df = materialise(
        read_trips(spark, data_dir).select(FEED_MONTH_KEY).distinct()
    )
    start_query = partial(
        records.start_late_row_routing, loaded=loaded_months_df, routes=sinks
    )
    backfill(
        read_table(spark, data_dir, "modern_rows"),
        epoch_us("received_at"),
        _create_landing_zone(spark),
        start_query,
    )
    return sinks.tally()


def stream_ride_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all exports and their revisions and return the latest version of each ride."""
    rides = Table(
        spark, scratch_path(spark, "rides"), DELIVERED_TRIPS_SCHEMA, monthly=True
    )
    start_query = partial(records.start_ride_upsert, rides=rides)
    backfill(
        read_table(spark, data_dir, "modern_rows"),
        epoch_us("received_at"),
        _create_landing_zone(spark),
        start_query,
    )
    return rides.read()
