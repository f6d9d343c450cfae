"""Entry points that run the load and repair jobs on a dataset folder. Each function takes ``(spark, data_dir)``.

The dataset is never modified: tables are written to scratch space and results are read back from there, so each
function is a dry run of its job.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.headers import EXACT_ALIASES
from spokehouse.functions.times import timestamp_ntz_literal
from spokehouse.plans import bulk, csv_folder, deliveries, full_run, incremental, repair
from spokehouse.plans.summary import MonthlySummary
from spokehouse.reports import audits, ridership
from spokehouse.schema import DELIVERED_TRIPS_SCHEMA, TRIP_COLUMNS
from spokehouse.sources import dataset
from spokehouse.sources.dataset import read_table, read_trips
from spokehouse.sources.listings import listed_archives
from spokehouse.sources.scratch import scratch_path
from spokehouse.sources.table import Table
from spokehouse.sources.trip_table import TripTable

# An additional export format: file names may have any suffix after "tripdata", and headers are upper-cased or as below.
VARIED_NAMES = (
    r"(?is)(?P<year>[0-9]{4})(?P<month>[0-9]{2})-(?P<feed>[^-]*)-tripdata.*\.zip"
)
VARIED_HEADERS = {
    "started_at": ["Trip Start Date (local)", "Trip Started_At (local)"],
    "ended_at": ["Trip End Date (local)", "Trip Ended_At (local)"],
    "member_casual": [" Member type", " member_casual"],
}


def create_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the trips table, append the dataset's trips, rerun the creation, and profile the stored columns."""
    table = dataset.new_trip_table(spark).create()
    table.append(read_trips(spark, data_dir).to(table.trips().schema))
    return audits.profile_columns(table.create().trips())


def bulk_load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the dataset's archives and return the resulting table."""
    table = dataset.new_trip_table(spark)
    bulk.bulk_load(dataset.create_archive_folder(spark, data_dir), table)
    return table.read()


def bulk_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load into a table seeded with the dataset's trips and return each archive's load status."""
    return bulk.bulk_load(
        dataset.create_archive_folder(spark, data_dir),
        dataset.create_seeded_trip_table(spark, data_dir),
    )


def configured_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archives recursively with extra header aliases and a broader file name pattern, and return the table."""
    aliases = {
        name: [*exact, *map(str.upper, exact), *VARIED_HEADERS.get(name, ())]
        for name, exact in EXACT_ALIASES.items()
    }
    folder = dataset.create_archive_folder(spark, data_dir)
    table = dataset.new_trip_table(spark)
    bulk.bulk_load(
        folder, table, aliases=aliases, name_pattern=VARIED_NAMES, recursive=True
    )
    return table.read()


def _run_incremental_ingest(
    spark: SparkSession, data_dir: str, table: TripTable
) -> DataFrame:
    available_archives = listed_archives(read_table(spark, data_dir, "bucket_listings"))
    store = read_table(spark, data_dir, "trip_archives")
    return incremental.incremental_ingest(
        available_archives,
        store,
        dataset.create_download_folder(spark, data_dir),
        table,
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the incremental loader appends to the dataset's trips."""
    table = dataset.create_seeded_trip_table(spark, data_dir)
    _run_incremental_ingest(spark, data_dir, table)
    return table.read().filter(F.isnotnull("source_file"))


def incremental_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental loader and return the load status and row count for each new archive and month."""
    return _run_incremental_ingest(
        spark, data_dir, dataset.create_seeded_trip_table(spark, data_dir)
    )


def retry_unloaded_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the downloaded archives whose month was never loaded and return the status of each."""
    store = read_table(spark, data_dir, "trip_archives")
    downloads = dataset.create_download_folder(spark, data_dir)
    return incremental.retry_unloaded_downloads(
        store, downloads, dataset.create_seeded_trip_table(spark, data_dir)
    )


def csv_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's extracted CSV files and return the resulting table."""
    table = dataset.new_trip_table(spark)
    csv_folder.load_csv_folder(dataset.create_csv_folder(spark, data_dir), table)
    return table.read().withColumnRenamed("source_file", "file_name")


def trips_read_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimise the table layout for selective reads and return the stored time range per month and rider label."""
    table = dataset.create_seeded_trip_table(spark, data_dir)
    table.arrange()
    return audits.time_ranges(table.trips())


def maintain_read_layout(
    spark: SparkSession,
    data_dir: str,
    new_since: datetime = datetime(2025, 7, 16),
    instalments: int = 3,
) -> DataFrame:
    """Optimise the old trips, append the new ones, and count rows rewritten per month by each of two maintenance runs."""
    trips = read_trips(spark, data_dir)
    table = dataset.new_trip_table(spark)
    is_new = (F.col("started_at") >= timestamp_ntz_literal(new_since)).eqNullSafe(True)
    table.append(trips.filter(~is_new))
    table.maintain()
    for batch_index in range(instalments):
        table.append(
            trips.filter(is_new & (F.month("started_at") % instalments == batch_index))
        )
    rewritten = {
        "rows_rewritten": table.maintain(),
        "rows_rewritten_again": table.maintain(),
    }

    monthly_stats = (
        table.trips()
        .groupBy("year", "month")
        .agg(
            ridership.total_trips(),
            F.count_if(is_new).alias("new_trips"),
            F.min("started_at").alias("first_start"),
            F.max("ended_at").alias("last_end"),
        )
    )
    for name, rows in rewritten.items():
        monthly_stats = monthly_stats.join(
            rows.groupBy("year", "month").agg(F.count("*").alias(name)),
            ["year", "month"],
            "left",
        )
    return monthly_stats.fillna(0, list(rewritten))


def selective_trip_reads(
    spark: SparkSession,
    data_dir: str,
    period: tuple[int, int] = (2023, 7),
    start_range: tuple[datetime, datetime] = (
        datetime(2021, 6, 24),
        datetime(2021, 7, 1),
    ),
    end_range: tuple[datetime, datetime] = (
        datetime(2024, 12, 30),
        datetime(2025, 1, 3),
    ),
    rider: str = "Unknown",
) -> DataFrame:
    """Query each of the optimised table's four access paths and union the results, labelled by ``lookup``."""
    table = dataset.create_seeded_trip_table(spark, data_dir)
    table.arrange()
    lookups = {
        "period": table.in_month(*period),
        "start_range": table.started_between(*start_range),
        "end_range": table.ended_between(*end_range),
        "rider": table.with_label(rider),
    }
    return reduce(
        DataFrame.union,
        (
            rows.select(F.lit(name).alias("lookup"), "*")
            for name, rows in lookups.items()
        ),
    )


def archives_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bulk pipeline from the dataset's archives to the chart tables, and return a monthly overview of the trips."""
    table = dataset.new_trip_table(spark)
    full_run.run_bulk_pipeline(
        dataset.create_archive_folder(spark, data_dir),
        table,
        scratch_path(spark, "reports"),
    )
    return ridership.monthly_overview(table.trips())


def listing_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the trips and chart tables from the dataset's bucket listing, and return a monthly overview of the trips."""
    available_archives = listed_archives(read_table(spark, data_dir, "bucket_listings"))
    store = read_table(spark, data_dir, "trip_archives")
    downloads = dataset.create_download_folder(spark, data_dir)
    table = dataset.create_seeded_trip_table(spark, data_dir)
    full_run.run_incremental_pipeline(
        available_archives, store, downloads, table, scratch_path(spark, "reports")
    )
    overview = ridership.monthly_overview(
        table.read(), new_trips=F.count("source_file")
    )
    return overview.select(
        "year",
        "month",
        "total_trips",
        "new_trips",
        "avg_duration_min",
        "member_trips",
        "casual_trips",
    )


def _read_raw_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "legacy_rows"), read_table(
        spark, data_dir, "modern_rows"
    )


def harmonise_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the raw legacy and modern rows to the common target schema."""
    return deliveries.harmonise_schemas(*_read_raw_rows(spark, data_dir))


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed timestamps, month and duration of the raw rows with valid start and end times."""
    return deliveries.clean_timestamps(*_read_raw_rows(spark, data_dir))


def stated_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the durations reported in legacy files with those recomputed from their timestamps."""
    return deliveries.audit_reported_durations(
        read_table(spark, data_dir, "legacy_rows")
    )


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows into accepted and quarantine tables, and return the quarantined rows."""
    accepted = Table(
        spark, scratch_path(spark, "accepted"), DELIVERED_TRIPS_SCHEMA, monthly=True
    )
    quarantine = Table(
        spark, scratch_path(spark, "quarantine"), deliveries.QUARANTINE_SCHEMA
    )
    deliveries.quarantine_invalid_rows(
        *_read_raw_rows(spark, data_dir), accepted, quarantine
    )
    return quarantine.read().select(
        "origin", "source_file", "line_no", "raw_start", "raw_end", "reason"
    )


def skip_loaded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which months of each delivered file are appended to the dataset's trips."""
    return deliveries.append_new_months(
        read_table(spark, data_dir, "modern_rows"),
        dataset.create_seeded_trip_table(spark, data_dir),
    )


def mend_thin_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing or incomplete feed-months from the dataset's archives and report on each."""
    return repair.backfill_incomplete_months(
        dataset.create_archive_folder(spark, data_dir),
        dataset.create_seeded_trip_table(spark, data_dir),
    )


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite reissued feed-months with their latest delivered files and report on every feed-month."""
    modern_rows = read_table(spark, data_dir, "modern_rows")
    return repair.replace_reissued_months(
        modern_rows, dataset.create_seeded_trip_table(spark, data_dir)
    )


def reissue_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rides in loaded months the latest delivered files add, withdraw or correct, and the changed columns."""
    return repair.build_reissue_change_log(
        read_table(spark, data_dir, "modern_rows"), read_trips(spark, data_dir)
    )


def upsert_revised_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered rides and return all trips, each marked as updated, inserted or kept."""
    table = dataset.create_seeded_trip_table(spark, data_dir)
    upsert_outcomes = repair.upsert_revised_rides(
        read_table(spark, data_dir, "modern_rows"), table
    )
    trips = table.read()
    is_upserted = F.isnotnull("source_file")
    unchanged = trips.filter(~is_upserted).withColumn("outcome", F.lit("kept"))
    return unchanged.unionByName(
        trips.filter(is_upserted).join(upsert_outcomes, repair.RIDE_KEY)
    ).select(*TRIP_COLUMNS, "outcome")


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated trips to a table and return it."""
    table = Table(
        spark,
        scratch_path(spark, "deduplicated"),
        repair.DEDUPLICATED_TRIPS_SCHEMA,
        monthly=True,
    )
    table.replace(repair.deduplicate_trips(read_trips(spark, data_dir)), distinct=True)
    return table.read()


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly summary of the trips, refresh it with the delivered rows, and return it."""
    summary = MonthlySummary(spark, scratch_path(spark, "summary"))
    summary.rebuild(read_trips(spark, data_dir))
    summary.refresh(
        deliveries.parse_valid_records(read_table(spark, data_dir, "modern_rows"))
    )
    return summary.read()
