"""End-to-end pipelines, from archives to chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.plans.bulk import bulk_load
from spokehouse.plans.incremental import incremental_ingest
from spokehouse.reports.charts import write_chart_tables
from spokehouse.sources.downloads import DownloadFolder
from spokehouse.sources.trip_table import TripTable


def run_bulk_pipeline(archive_dir: str, table: TripTable, report_dir: str) -> DataFrame:
    """Create the table if absent, bulk-load the archives, optimise it for reads and write the five chart tables.

    Returns the load report. Idempotent: a rerun writes no trips and produces the same reports.
    """
    report = bulk_load(archive_dir, table.create())
    table.maintain()
    write_chart_tables(table.trips(), report_dir)
    return report


def run_incremental_pipeline(
    listing: DataFrame,
    object_store: DataFrame,
    downloads: DownloadFolder,
    table: TripTable,
    report_dir: str,
) -> DataFrame:
    """Run the scheduled update: ingest new files in ``listing``, optimise the table and refresh the five chart tables.

    Returns the load report. Data that is already optimised isn't rewritten, so a run with no new files writes no trips.
    """
    report = incremental_ingest(listing, object_store, downloads, table)
    table.maintain()
    write_chart_tables(table.trips(), report_dir)
    return report
