"""Access to datasets: directories with one Parquet file or subdirectory per table, named ``<table>.parquet``.

Datasets are read-only. For jobs that need working directories or tables, this module creates them in scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import schema
from spokehouse.sources.downloads import DownloadFolder
from spokehouse.sources.files import save_files
from spokehouse.sources.scratch import scratch_path
from spokehouse.sources.trip_table import TripTable

TABLE_SCHEMAS = {
    "trips": schema.TRIPS_SCHEMA,
    "trip_archives": schema.TRIP_ARCHIVES_SCHEMA,
    "bucket_listings": schema.BUCKET_LISTINGS_SCHEMA,
    "held_files": schema.HELD_FILES_SCHEMA,
    "csv_files": schema.CSV_FILES_SCHEMA,
    "legacy_rows": schema.LEGACY_ROWS_SCHEMA,
    "modern_rows": schema.MODERN_ROWS_SCHEMA,
    "daily_weather": schema.DAILY_WEATHER_SCHEMA,
    "postal_zones": schema.POSTAL_ZONES_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips fact table, stored as either plain Parquet or a loader-managed :class:`TripTable`."""
    table = TripTable(spark, table_path(data_dir, "trips"))
    return table.trips() if table.exists() else read_table(spark, data_dir, "trips")


def create_archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the dataset's archives, named by object key, to a new scratch directory and return its path."""
    output_dir = scratch_path(spark, "archives")
    save_files(
        read_table(spark, data_dir, "trip_archives").select("object_key", "content"),
        "object_key",
        output_dir,
    )
    return output_dir


def create_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the dataset's extracted CSV exports to a new scratch directory and return its path."""
    output_dir = scratch_path(spark, "csv")
    files = read_table(spark, data_dir, "csv_files").select(
        "file_name", F.col("body").cast("binary").alias("content")
    )
    save_files(files, "file_name", output_dir)
    return output_dir


def new_trip_table(spark: SparkSession) -> TripTable:
    """Return a handle to a trips table at a new scratch path, without creating the table."""
    return TripTable(spark, scratch_path(spark, "trips"))


def create_seeded_trip_table(spark: SparkSession, data_dir: str) -> TripTable:
    """Create a table seeded with the dataset's trips. Plain Parquet is read in place; a :class:`TripTable` is copied."""
    source = TripTable(spark, table_path(data_dir, "trips"))
    target = new_trip_table(spark)
    if not source.exists():
        return target.create(base=source.path)
    target.append(source.trips())
    return target


def create_download_folder(spark: SparkSession, data_dir: str) -> DownloadFolder:
    """Create a download folder with its registry seeded from the dataset's ``held_files`` table."""
    return DownloadFolder(spark, scratch_path(spark, "downloads")).create(
        table_path(data_dir, "held_files")
    )
