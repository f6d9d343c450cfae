"""List, read and write raw files on the executors.

A *file DataFrame* has one row per file, with either its bytes in ``content`` or its ``path`` and ``size``.
Spark's ``binaryFile`` source isn't used: it skips empty files, which must be reported, and loads each file fully into
memory, with a 2 GiB limit. Opening a path inside the task streams a file of any size, and lets a join filter out files
before they are opened.
"""

from __future__ import annotations

import io
import math
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import reduce
from itertools import islice
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.schema import LONG, STRING, struct
from spokehouse.sources import paths
from spokehouse.sources.scratch import materialise_with_metrics

CHUNK_BYTES = 1 << 20
# About half a million trips when zipped.
BYTES_PER_TASK = 16 << 20
# Opening a file on remote storage takes about as long as decoding this many bytes.
_OPEN_COST_BYTES = 8 << 10
_LISTING_BATCH_ROWS = 50_000

# Temporary files that are still being written or were orphaned by a failed task. Listings skip them.
_TEMP_FILE_RE = re.compile(r"\.[0-9a-f]{32}\.draft")

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StoreError(Exception):
    """A storage read failed. This doesn't mean the file is invalid, so the task fails and Spark retries it."""


class _StoreFile(io.RawIOBase):
    """A file wrapper that raises ``StoreError`` on read failures, as distinct from ``OSError`` on corrupt content."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = (0, self._file.tell(), self._file.size())[whence]
        if origin + offset < 0:
            raise OSError("seek before the start of the file")
        return self._file.seek(origin + offset)

    def readinto(self, buffer: Any) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StoreError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()


def iter_folder_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield ``(path, size)`` for each non-temporary file in a folder and ``(path, None)`` for each subfolder.

    Locally mounted folders are listed lazily. For other file systems, Arrow only returns the full listing at once.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(fs.FileSelector(folder)):
            if not _TEMP_FILE_RE.fullmatch(info.base_name):
                yield info.path, info.size if info.is_file else None
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            if not _TEMP_FILE_RE.fullmatch(entry.name):
                # The entry may have been deleted since it was listed, or may be a broken symlink.
                with suppress(FileNotFoundError):
                    yield entry.path, None if entry.is_dir() else entry.stat().st_size


class TaskFileAccess:
    """Task-scoped file access that caches one connection per file system."""

    def __init__(self) -> None:
        self._stores: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a fully qualified URI to its file system and the path within it."""
        scheme, authority, path = re.fullmatch(
            r"(?s)([^:/]+):(?://([^/]*))?(.*)", uri
        ).groups()
        if scheme == "file":
            return fs.LocalFileSystem(), path
        root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
        if root not in self._stores:
            self._stores[root] = fs.FileSystem.from_uri(root)
        filesystem, prefix = self._stores[root]
        return filesystem, prefix.rstrip("/") + path

    def open(self, file: dict[str, Any]) -> BinaryIO:
        """Open an input stream for one row of a file DataFrame."""
        if "content" in file:
            return io.BytesIO(file["content"] or b"")
        filesystem, path = self.locate(file["path"])
        return io.BufferedReader(_StoreFile(filesystem.open_input_file(path)))

    @contextmanager
    def create(self, uri: str) -> Iterator[BinaryIO]:
        """Write to a hidden temporary file and rename it on success, so a failed task exposes no partial output."""
        filesystem, path = self.locate(uri)
        folder = posixpath.dirname(path)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        stream = filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
        except BaseException:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, path)


def safe_join(folder: str, name: str) -> str:
    """Join a relative name to a folder. Names come from input data, so path traversal is rejected."""
    if {"", ".", ".."}.intersection(name.split("/")):
        raise ValueError(f"not a plain relative path: {name!r}")
    return f"{folder}/{name}"


class FileStats(NamedTuple):
    """Statistics for a file DataFrame: the number of ``files``, and the ``total`` and ``largest`` size in bytes."""

    files: int = 0
    total: int = 0
    largest: int = 0

    @staticmethod
    def measures() -> dict[str, Column]:
        """Return the aggregate expression for each field."""
        return {
            "files": F.count("*"),
            "total": F.zeroifnull(F.sum("size")),
            "largest": F.zeroifnull(F.max("size")),
        }

    @classmethod
    def of(cls, files: DataFrame) -> FileStats:
        """Compute statistics for files referenced by path."""
        return cls(*files.agg(*cls.measures().values()).first())

    def plus(self, other: FileStats) -> FileStats:
        """Return the combined statistics of both sets of files."""
        return FileStats(
            self.files + other.files,
            self.total + other.total,
            max(self.largest, other.largest),
        )


def task_count(spark: SparkSession, num_files: int, total_bytes: int) -> int:
    """Return the number of tasks needed to use every core and keep each task short, capped at the file count."""
    tasks_by_size = math.ceil(
        (total_bytes + num_files * _OPEN_COST_BYTES) / BYTES_PER_TASK
    )
    return max(
        1, min(num_files, max(spark.sparkContext.defaultParallelism, tasks_by_size))
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files referenced by path. Files with inline content stay in their source partitions."""
    if "content" in files.columns:
        return files
    stats = FileStats.of(files)
    return files.repartition(task_count(files.sparkSession, stats.files, stats.total))


def list_files(
    spark: SparkSession, folder: str, *, recursive: bool = False
) -> DataFrame:
    """Snapshot a folder listing as a file DataFrame: ``object_key`` (relative to the folder), ``path`` and ``size``.

    Storage listings are paginated, so each folder is listed by one task. Subfolders at the same depth are listed in
    parallel.
    """
    folder = paths.qualify_path(spark, folder).rstrip("/")

    def iter_entry_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = TaskFileAccess().locate(folder)
        for subfolder in (
            name for batch in batches for name in batch["object_key"].to_pylist()
        ):
            entries = iter_folder_entries(filesystem, f"{root}/{subfolder}".rstrip("/"))
            while page := list(islice(entries, _LISTING_BATCH_ROWS)):
                keys = [path[len(root) + 1 :] for path, _ in page]
                sizes = [size for _, size in page]
                yield pa.record_batch(
                    {"object_key": keys, "size": pa.array(sizes, pa.int64())}
                )

    levels = []
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("object_key"))
    while True:
        listing = folders.mapInArrow(
            iter_entry_batches, struct(object_key=STRING, size=LONG)
        )
        level, metrics = materialise_with_metrics(
            listing, folders=F.count_if(F.isnull("size"))
        )
        levels.append(level.filter(F.isnotnull("size")))
        if not (recursive and metrics["folders"]):
            path = F.concat(F.lit(f"{folder}/"), "object_key").alias("path")
            return reduce(DataFrame.union, levels).select("object_key", path, "size")
        folders = level.filter(F.isnull("size")).repartition(
            task_count(spark, metrics["folders"], 0)
        )


def save_files(
    files: DataFrame, name_column: str, folder: str
) -> tuple[DataFrame, FileStats]:
    """Copy every file in a file DataFrame to ``folder``, under the relative name in ``name_column``.

    Returns a file DataFrame of the copies, with all other columns preserved, and their size statistics.
    """
    folder = paths.make_folder(files.sparkSession, folder)
    passthrough_schema = files.drop("content", "path", "size").schema

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_access = TaskFileAccess()
        for batch in batches:
            target_paths, sizes = [], []
            for file in batch.to_pylist():
                target_paths.append(safe_join(folder, file[name_column]))
                with file_access.open(file) as source, file_access.create(
                    target_paths[-1]
                ) as target:
                    shutil.copyfileobj(source, target, CHUNK_BYTES)
                    sizes.append(target.tell())
            copies = batch.select(passthrough_schema.names).append_column(
                "path", pa.array(target_paths, pa.string())
            )
            yield copies.append_column("size", pa.array(sizes, pa.int64()))

    copies = repartition_files(files).mapInArrow(
        copy_files, struct(passthrough_schema, path=STRING, size=LONG)
    )
    copies, metrics = materialise_with_metrics(copies, **FileStats.measures())
    return copies, FileStats(**metrics)
