"""Store intermediate results on the cluster's shared storage, so they survive executor loss.

All data is written to new, randomly named folders under ``spark.checkpoint.dir``. Only those folders are ever deleted,
and only by the application that created them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spokehouse.session import is_local
from spokehouse.sources import paths

_application_folders: dict[str | None, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is None and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if checkpoint_dir not in _application_folders:
        parent = checkpoint_dir or f"file:{tempfile.gettempdir()}"
        folder = paths.make_folder(spark, f"{parent}/spokehouse-{uuid.uuid4().hex}")
        filesystem, hadoop_path = paths.resolve(spark, folder)
        filesystem.deleteOnExit(hadoop_path)
        _application_folders[checkpoint_dir] = folder
    return _application_folders[checkpoint_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or the enclosing :func:`scratch_scope` exits."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder and delete it when the context exits."""
    folder = paths.make_folder(spark, scratch_path(spark, "temporary"))
    try:
        yield folder
    finally:
        filesystem, hadoop_path = paths.resolve(spark, folder)
        filesystem.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data materialised in this context, so long-running streams don't accumulate it."""
    with temporary_folder(spark) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed once and its lineage is truncated."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialise_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialise`, but also collect aggregate metrics during the write."""
    observation = Observation()
    materialised = materialise(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialised, observation.get
