"""Load monthly bike-share exports into one Parquet table and analyse it with Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.catalogue import discover_queries
from spokehouse.outcomes import log
from spokehouse.plans.bulk import bulk_load
from spokehouse.plans.csv_folder import load_csv_folder
from spokehouse.plans.full_run import run_bulk_pipeline, run_incremental_pipeline
from spokehouse.plans.incremental import incremental_ingest, retry_unloaded_downloads
from spokehouse.plans.repair import backfill_incomplete_months
from spokehouse.reports.charts import chart_points, write_chart_tables
from spokehouse.session import build_session
from spokehouse.sources.archives import unpack_archives
from spokehouse.sources.downloads import DownloadFolder
from spokehouse.sources.files import list_files
from spokehouse.sources.listings import listed_archives, read_listing_pages
from spokehouse.sources.table import Table
from spokehouse.sources.trip_table import TripTable
from spokehouse.streaming.archives import (
    STREAM_REPORT_SCHEMA,
    archive_ingest_report,
    start_archive_ingest,
)
from spokehouse.streaming.landing import Landing

_HELP = {
    "table": "folder of the trips table",
    "archives": "folder of ZIP archives",
    "csv_dir": "folder of unpacked CSV files",
    "store": "the publisher's folder or bucket",
    "downloads": "folder for the fetched archives",
    "listings": "folder of saved XML listing pages; without it the store itself is listed",
    "aliases": 'further headers as JSON, such as {"started_at": ["Start time", "started_at"]}',
    "pattern": "regular expression for archive names, with the named groups feed, year and month",
    "reports": "folder for the chart tables",
    "state": "folder for the stream's progress and report",
    "interval": "keep running and look for new files this often, such as '5 minutes'",
    "name": "one of the names that the 'queries' command prints",
    "dataset": "folder with one <table>.parquet per input table",
}


def _open_existing_table(spark: SparkSession, table: str) -> TripTable:
    trip_table = TripTable(spark, table)
    if not trip_table.exists():
        raise SystemExit(f"there is no trips table in {table}")
    return trip_table


def create(spark: SparkSession, table: str) -> None:
    """Create the trips table if it does not exist."""
    TripTable(spark, table).create()


def load(
    spark: SparkSession,
    archives: str,
    table: str,
    aliases: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Bulk-load a directory of monthly archives, skipping months already in the table."""
    return bulk_load(
        archives,
        TripTable(spark, table),
        aliases=json.loads(aliases or "{}"),
        name_pattern=pattern,
    )


def load_csv(spark: SparkSession, csv_dir: str, table: str) -> DataFrame:
    """Append a directory of extracted CSV files to the table."""
    return load_csv_folder(csv_dir, TripTable(spark, table))


def _list_available_archives(
    spark: SparkSession, store: str, listings: str | None
) -> tuple[DataFrame, DataFrame]:
    files_df = list_files(spark, store, recursive=True)
    return (
        listed_archives(read_listing_pages(spark, listings)) if listings else files_df
    ), files_df


def ingest(
    spark: SparkSession,
    store: str,
    downloads: str,
    table: str,
    listings: str | None = None,
    aliases: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Download new archives from the store and append the months missing from the table."""
    ingest_args = (
        *_list_available_archives(spark, store, listings),
        DownloadFolder(spark, downloads),
        TripTable(spark, table),
    )
    return incremental_ingest(
        *ingest_args, aliases=json.loads(aliases or "{}"), name_pattern=pattern
    )


def update(
    spark: SparkSession,
    store: str,
    downloads: str,
    table: str,
    reports: str,
    listings: str | None = None,
) -> DataFrame:
    """Run the incremental pipeline: ingest, cluster the new rows and analyse."""
    available_df, files_df = _list_available_archives(spark, store, listings)
    return run_incremental_pipeline(
        available_df,
        files_df,
        DownloadFolder(spark, downloads),
        TripTable(spark, table),
        reports,
    )


def retry(spark: SparkSession, store: str, downloads: str, table: str) -> DataFrame:
    """Re-fetch and load downloaded archives whose month was never loaded."""
    return retry_unloaded_downloads(
        list_files(spark, store),
        DownloadFolder(spark, downloads),
        TripTable(spark, table),
    )


def mend(spark: SparkSession, archives: str, table: str) -> DataFrame:
    """Backfill months from archives if they are missing or were skipped because of a few spillover rows."""
    return backfill_incomplete_months(archives, _open_existing_table(spark, table))


def watch(
    spark: SparkSession,
    archives: str,
    state: str,
    table: str,
    interval: str | None = None,
) -> DataFrame:
    """Stream archives from a landing directory into the table, resuming from the last checkpoint."""
    landing_zone = Landing(spark, archives, f"{state}/progress", interval)
    report_table = Table(spark, f"{state}/report", STREAM_REPORT_SCHEMA)
    start_archive_ingest(
        landing_zone, TripTable(spark, table), report_table
    ).awaitTermination()
    return archive_ingest_report(landing_zone, report_table)


def unpack(spark: SparkSession, archives: str, csv_dir: str) -> DataFrame:
    """Extract the CSV file from each archive."""
    return unpack_archives(list_files(spark, archives, recursive=True), csv_dir)


def arrange(spark: SparkSession, table: str) -> None:
    """Cluster the rows added since the last run for fast reads by period, start, end and rider label."""
    _open_existing_table(spark, table).arrange()


def compact(spark: SparkSession, table: str) -> None:
    """Rewrite the table as a single batch, dropping superseded rows."""
    _open_existing_table(spark, table).compact()


def unused(spark: SparkSession, table: str) -> None:
    """Print the table's unused directories, which are safe to delete while no job is running."""
    for unused_dir in _open_existing_table(spark, table).unused_folders():
        print(unused_dir)


def analyse(spark: SparkSession, table: str, reports: str) -> DataFrame:
    """Write the data tables for the five standard charts."""
    write_chart_tables(_open_existing_table(spark, table).trips(), reports)
    return chart_points(spark, reports)


def run(spark: SparkSession, archives: str, table: str, reports: str) -> DataFrame:
    """Run the bulk pipeline: create, load, cluster and analyse the table."""
    return run_bulk_pipeline(archives, TripTable(spark, table), reports)


def query(spark: SparkSession, name: str, dataset: str) -> DataFrame:
    """Run a named query on a dataset directory without modifying it."""
    if name not in discover_queries():
        raise SystemExit(f"there is no query called {name}")
    return discover_queries()[name](spark, dataset)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    ingest_jobs = create, load, load_csv, ingest, retry, mend, watch, unpack
    for job in (*ingest_jobs, arrange, compact, unused, analyse, run, update, query):
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            subparser.add_argument(
                f"--{name}" if parameter.default is None else name, help=_HELP[name]
            )
        subparser.add_argument(
            "--output", help="save the whole result as Parquet in this new folder"
        )
        subparser.set_defaults(job=job)
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Save its result if ``--output`` is given; otherwise print the first rows."""
    options = vars(_build_parser().parse_args(argv))
    if options.pop("command") == "queries":
        for name, query_fn in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job = options.pop("job")
    output_dir = options.pop("output")
    result_df = job(build_session(), **options)
    if result_df is not None and output_dir:
        result_df.write.parquet(output_dir)
    elif result_df is not None:
        result_df.show(100, truncate=False)
