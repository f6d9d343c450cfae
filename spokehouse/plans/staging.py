"""Staging steps shared by all file loaders: decode each file once, count its rows, and select a file for each month."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.headers import HeaderRule
from spokehouse.functions.periods import month_index, year_month_from_time
from spokehouse.functions.times import has_both_times
from spokehouse.operators.harmonise import parse_blocks
from spokehouse.outcomes import ADDED, ALREADY_LOADED, SUPERSEDED
from spokehouse.schema import FEED_MONTH_KEY
from spokehouse.sources.exports import error_name, error_rank, read_blocks
from spokehouse.sources.files import FileStats
from spokehouse.sources.scratch import (
    materialise,
    materialise_with_metrics,
    temporary_folder,
)


@dataclass(frozen=True)
class StagedFiles:
    """Decoded files staged for loading. ``rows`` contains at least one row per ``source_file``."""

    rows: DataFrame

    @property
    def records(self) -> DataFrame:
        """The typed records with valid start and end times, including ``source_file`` and ``row_index``.

        An error can occur partway through a file, so records from failed files are still included; loaders filter
        these down to the files they select.
        """
        return self.rows.filter(has_both_times()).drop("fault")

    def file_totals(self) -> DataFrame:
        """Return ``fault``, ``valid_rows`` and ``invalid_rows`` per ``source_file``. Both counts are 0 for a failed file."""
        error = error_name(F.min(error_rank()))

        def count_rows(condition: Column) -> Column:
            return F.when(
                error.isNull(), F.count_if(F.isnotnull("row_index") & condition)
            ).otherwise(0)

        valid_count = count_rows(has_both_times()).alias("valid_rows")
        invalid_count = count_rows(~has_both_times()).alias("invalid_rows")
        return self.rows.groupBy("source_file").agg(
            error.alias("fault"), valid_count, invalid_count
        )

    def month_totals(self) -> tuple[DataFrame, list[int]]:
        """Return the ``row_count`` of valid records per ``source_file`` and start ``year`` and ``month``.

        A file with a ``fault`` or with no valid records gets one row with a null month and a count of 0. Also returns
        the distinct month indexes.
        """
        file_window = Window.partitionBy("source_file")
        year_month = F.struct("year", "month")
        is_valid = F.isnull("fault") & F.isnotnull("year")
        totals = (
            self.rows.withColumns(
                year_month_from_time(F.when(has_both_times(), F.col("started_at")))
            )
            .groupBy("source_file", "year", "month")
            .agg(
                F.count("row_index").alias("row_count"),
                F.min(error_rank()).alias("fault"),
            )
            .withColumns(
                {
                    "fault": error_name(F.min("fault").over(file_window)),
                    "last": F.max(year_month).over(file_window),
                }
            )
            .filter(is_valid | (year_month == F.col("last")))
            .withColumns(
                {
                    name: F.when(is_valid, F.col(name))
                    for name in ("year", "month", "row_count")
                }
            )
            .select(
                "source_file",
                "fault",
                "year",
                "month",
                F.zeroifnull("row_count").alias("row_count"),
            )
        )
        totals, metrics = materialise_with_metrics(
            totals, months=F.collect_set(month_index())
        )
        return totals, metrics["months"]


@contextmanager
def stage_files(
    files: DataFrame,
    rule: HeaderRule,
    *,
    zipped: bool,
    synthetic_ids: bool,
    volume: FileStats | None = None,
) -> Iterator[StagedFiles]:
    """Decode a DataFrame of files into typed records and stage them in scratch space, which is cleaned up on exit."""
    parsed = parse_blocks(
        read_blocks(files, zipped=zipped, volume=volume),
        rule,
        synthetic_ids=synthetic_ids,
    )
    with temporary_folder(files.sparkSession) as folder:
        yield StagedFiles(materialise(parsed, f"{folder}/records"))


def prefetch_staged_files(
    contexts: Sequence[AbstractContextManager[StagedFiles]],
) -> Iterator[StagedFiles]:
    """Enter each :func:`stage_files` context in order, prefetching the next while the caller processes the current one.

    Planning and committing a load is a series of small jobs that leave most cores idle. Close the iterator after use.
    """
    with ExitStack() as exit_stack, ThreadPoolExecutor(1) as pool:
        future = None
        for context, next_context in zip(contexts, [*contexts[1:], None]):
            staged = future.result() if future else exit_stack.enter_context(context)
            with exit_stack.pop_all():
                if next_context:
                    # The worker thread inherits the caller's job group and scratch scope.
                    enter_context = inheritable_thread_target(staged.rows.sparkSession)(
                        exit_stack.enter_context
                    )
                    future = pool.submit(
                        copy_context().run, enter_context, next_context
                    )
                yield staged


def mark_loaded(df: DataFrame, loaded: DataFrame) -> DataFrame:
    """Add an ``is_loaded`` column that flags rows whose feed-month is in ``loaded``."""
    flagged = df.join(
        loaded.withColumn("is_loaded", F.lit(True)), FEED_MONTH_KEY, "left"
    )
    return flagged.fillna({"is_loaded": False})


def assign_load_status(
    candidates: DataFrame, loaded: DataFrame, precedence: Sequence[Column | str]
) -> DataFrame:
    """Add a ``status`` to ``candidates`` (one row per file and feed-month) so that each feed-month is loaded only once.

    All candidates for a feed-month in ``loaded`` are skipped. Otherwise, the first by ``precedence`` is selected.
    """
    rank = F.row_number().over(Window.partitionBy(FEED_MONTH_KEY).orderBy(*precedence))
    status = (
        F.when(F.col("is_loaded"), ALREADY_LOADED)
        .when(rank == 1, ADDED)
        .otherwise(SUPERSEDED)
    )
    return (
        mark_loaded(candidates, loaded).withColumn("status", status).drop("is_loaded")
    )
