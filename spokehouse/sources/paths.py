"""Folder and small-file operations on the session's configured Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it doesn't exist and return its fully qualified path."""
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the paths in a small folder in descending name order. Returns an empty list if the folder doesn't exist."""
    filesystem, hadoop_path = resolve(spark, folder)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else ()
    )
    return sorted((status.getPath().toString() for status in statuses), reverse=True)


def qualify_literal_path(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but reject paths that Spark's readers would interpret as glob patterns."""
    qualified_path = qualify_path(spark, path)
    if not set(qualified_path).isdisjoint("*?[]{}\\"):
        raise ValueError(
            f"Spark would read this location as a glob pattern: {qualified_path}"
        )
    return qualified_path


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Raises ``FileExistsError`` if the path already exists.

    With concurrent writers, this is only guaranteed on file systems where rename doesn't overwrite, such as HDFS.
    """
    filesystem, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
