"""Spark session configuration. These settings affect only performance, never results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# Cap listing parallelism; a file stream would otherwise launch one listing task per file in a batch.
_FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"
}

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load generates more classes than the default codegen cache holds, so every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Spark renders every new query plan for listeners, and the default explain mode is the slowest.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column expression takes longer than running a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **_FILE_LISTING_SETTINGS,
}

SETTINGS_LOCK = RLock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("spokehouse").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for keys the user hasn't set. Each is reference-counted and unset once no thread is using it."""
    with SETTINGS_LOCK:
        applied_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with SETTINGS_LOCK:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def preserve_shuffle_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Prevent AQE from coalescing a small shuffle into one partition, for stages with a high cost per byte."""
    return session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
    )


def tune_for_many_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit listing tasks for file streams and disable the file metadata cache, whose entries they never reuse.

    A file source reads these settings from the caller's session on every batch, so the context must outlive the stream.
    """
    return session_defaults(
        spark,
        {
            **_FILE_LISTING_SETTINGS,
            "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
        },
    )
