"""Queries over the listings, archives and headers in a dataset folder. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.outcomes import log_outcomes
from spokehouse.sources import archives, inspection, listings
from spokehouse.sources.dataset import create_archive_folder, read_table
from spokehouse.sources.files import list_files
from spokehouse.sources.scratch import scratch_path


def listing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives found in the saved listing pages."""
    return listings.listing_manifest(read_table(spark, data_dir, "bucket_listings"))


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available archives that haven't been downloaded."""
    available = listings.listed_archives(read_table(spark, data_dir, "bucket_listings"))
    return listings.pending_archives(
        available, read_table(spark, data_dir, "held_files")
    )


def republished_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives that the publisher has replaced under the same name."""
    pages = read_table(spark, data_dir, "bucket_listings")
    return listings.republished_archives(
        pages, read_table(spark, data_dir, "held_files")
    )


def download_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded files whose size differs from the listed size."""
    pages = read_table(spark, data_dir, "bucket_listings")
    return listings.download_integrity_audit(
        pages, read_table(spark, data_dir, "held_files")
    )


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every archive's CSV into a scratch folder and return the inventory."""
    return archives.unpack_archives(
        read_table(spark, data_dir, "trip_archives"), scratch_path(spark, "unpacked")
    )


def archive_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of all archives, each with its source file's header. Invalid archives are logged."""
    scan = inspection.scan_archive_records(
        list_files(spark, create_archive_folder(spark, data_dir), recursive=True)
    )
    log_outcomes("record scan", scan.faults)
    return scan.records


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CSV file's headers to the columns of the unified schema."""
    return inspection.resolve_headers(read_table(spark, data_dir, "csv_files"))


def schema_drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of header changes for each feed."""
    return inspection.schema_drift_timeline(
        read_table(spark, data_dir, "trip_archives")
    )
