"""A download folder that stores archives by base name and tracks them in a registry table."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions import to_sql_string_list
from spokehouse.functions.names import is_zip
from spokehouse.operators.joins import LookupTable
from spokehouse.operators.merge import get_latest_per_key
from spokehouse.schema import HELD_FILES_SCHEMA
from spokehouse.sources import paths
from spokehouse.sources.files import FileStats, list_files, save_files
from spokehouse.sources.table import Table

# Maximum number of keys to push down as a filter, which lets the source scan skip row groups with no matching key.
_MAX_PUSHDOWN_KEYS = 20_000


class DownloadFolder:
    """A folder that tracks downloads in a registry, so old files can be deleted without being downloaded again."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = paths.qualify_path(spark, path)
        self._register = Table(spark, f"{self.path}/register", HELD_FILES_SCHEMA)

    def create(self, seed_path: str | None = None) -> Self:
        """Initialise the folder if it has no registry yet.

        The registry is seeded from the Parquet dataset at ``seed_path`` if given, otherwise from the folder's archives.
        """
        if not self._register.exists():
            paths.make_folder(self.spark, self.path)
            if not seed_path:
                existing_archives = list_files(self.spark, self.path).filter(
                    is_zip("object_key")
                )
                self.record(
                    existing_archives.withColumnRenamed("object_key", "file_name"),
                    FileStats.of(existing_archives),
                )
            self._register.create(base=seed_path)
        return self

    def held(self) -> DataFrame:
        """Return the latest download of each ``file_name``, with ``downloaded_at`` and ``size_bytes``."""
        return get_latest_per_key(self.history(), ["file_name"], ["downloaded_at"])

    def history(self) -> DataFrame:
        """Return the full history, one row per download, with the same columns as :meth:`held`."""
        return self._register.read()

    def fetch(
        self, requested: LookupTable, source_files: DataFrame
    ) -> tuple[DataFrame, FileStats]:
        """Copy each requested ``object_key`` from ``source_files`` into this folder under its ``file_name``.

        Returns a DataFrame of the copied files and their :class:`FileStats`. Keys missing from the source are skipped.
        """
        columns = (
            ["object_key", "content"]
            if "content" in source_files.columns
            else ["object_key", "path", "size"]
        )
        if "content" in columns and requested.row_count <= _MAX_PUSHDOWN_KEYS:
            keys = (
                row["object_key"]
                for row in requested.table.select("object_key").collect()
            )
            source_files = source_files.filter(
                f"object_key IN ({to_sql_string_list(keys)})"
            )
        matched_files = requested.match(source_files.select(columns)).select(
            "file_name", *columns
        )
        return save_files(matched_files, "file_name", self.path)

    def record(self, downloaded_files: DataFrame, stats: FileStats) -> None:
        """Append downloaded files to the registry. Nothing is written if there are none."""
        if stats.files:
            self._register.append(
                downloaded_files.withColumns(
                    {"downloaded_at": F.localtimestamp(), "size_bytes": F.col("size")}
                )
            )
