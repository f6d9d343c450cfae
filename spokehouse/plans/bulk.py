"""Bulk load a folder of monthly archives into the trips table, loading each feed-month once.

File and column names are treated as authoritative. Headers must match exactly, and every record is stored under the
month in its archive's name, so months already in the table can be skipped without opening their archives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.headers import (
    Aliases,
    HeaderRule,
    make_alias_rule,
    exact_headers,
)
from spokehouse.functions.names import (
    is_zip,
    make_file_name_parser,
    parse_standard_feed_month,
)
from spokehouse.functions.periods import month_index
from spokehouse.operators.joins import LookupTable
from spokehouse.outcomes import ALREADY_LOADED, BAD_NAME, LOADED, log_outcomes
from spokehouse.plans.staging import mark_loaded, stage_files
from spokehouse.schema import FEED_MONTH_KEY
from spokehouse.sources.files import FileStats, list_files
from spokehouse.sources.scratch import materialise
from spokehouse.sources.table import collect_month_indexes
from spokehouse.sources.trip_table import TRIPS_WITH_LINEAGE_SCHEMA, TripTable

# Archive bytes committed per batch, which determines how much work an interruption can lose.
LOAD_BATCH_BYTES = 512 << 30


def list_archives_with_feed_month(
    spark: SparkSession,
    archive_dir: str,
    name_pattern: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """List a folder's ``.zip`` files, or all files if given ``name_pattern``, with the feed-month from each name."""
    files = list_files(spark, archive_dir, recursive=recursive)
    if name_pattern:
        return files.withColumns(make_file_name_parser(name_pattern)("object_key"))
    return files.filter(is_zip("object_key")).withColumns(
        parse_standard_feed_month("object_key")
    )


def bulk_load(
    archive_dir: str,
    table: TripTable,
    *,
    aliases: Aliases | None = None,
    name_pattern: str | None = None,
    recursive: bool = False,
    step_bytes: int = LOAD_BATCH_BYTES,
) -> DataFrame:
    """Load the ``.zip`` files in ``archive_dir``, including subfolders if ``recursive``, and return a per-file report.

    Each feed-month is loaded from the first archive, by name, with a valid row. Batches of whole months are committed
    atomically, so a rerun resumes an interrupted load. For exports with other headers or file names, pass ``aliases``
    (see :func:`make_alias_rule`) or a ``name_pattern`` (see :func:`make_file_name_parser`).

    The report has ``object_key``, ``feed``, ``year``, ``month``, ``status``, ``rows_added`` and ``rows_dropped``.
    """
    rule = make_alias_rule(aliases) if aliases else exact_headers
    archives = list_archives_with_feed_month(
        table.spark, archive_dir, name_pattern, recursive
    )
    if table.exists():
        archives = materialise(
            mark_loaded(archives, table.feed_months(collect_month_indexes(archives)))
        )
    else:
        archives = archives.withColumn("is_loaded", F.lit(False))
        table.create()

    should_load = F.isnotnull("feed") & ~F.col("is_loaded")
    skipped = archives.filter(~should_load).select(
        "object_key",
        *FEED_MONTH_KEY,
        F.when(F.col("is_loaded"), ALREADY_LOADED).otherwise(BAD_NAME).alias("status"),
        F.lit(0).cast("long").alias("rows_added"),
        F.lit(0).cast("long").alias("rows_dropped"),
    )
    report = reduce(
        DataFrame.unionByName,
        load_in_batches(archives.filter(should_load), table.append, rule, step_bytes),
        skipped,
    )
    log_outcomes("bulk load", report)
    return report


def load_in_batches(
    archives: DataFrame,
    append: Callable[..., object],
    rule: HeaderRule = exact_headers,
    step_bytes: int = LOAD_BATCH_BYTES,
) -> list[DataFrame]:
    """Load archives from :func:`list_archives_with_feed_month` in batches and return one report per batch.

    Rows are written with ``append``, a callable like ``Table.append``.
    """
    return [
        _load_batch(
            archives.filter(month_index().between(first_month, last_month)),
            stats,
            append,
            rule,
        )
        for first_month, last_month, stats in _plan_batches(archives, step_bytes)
    ]


def _plan_batches(
    archives: DataFrame, step_bytes: int
) -> list[tuple[int, int, FileStats]]:
    """Return each batch's first and last month index and file stats. A batch ends once it reaches ``step_bytes``."""
    batches: list[tuple[int, int, FileStats]] = []
    for month, *metrics in sorted(
        archives.groupBy(month_index()).agg(*FileStats.measures().values()).collect()
    ):
        has_capacity = batches and batches[-1][2].total < step_bytes
        first_month, _, stats = (
            batches.pop() if has_capacity else (month, month, FileStats())
        )
        batches.append((first_month, month, stats.plus(FileStats(*metrics))))
    return batches


def _load_batch(
    archives: DataFrame,
    stats: FileStats,
    append: Callable[..., object],
    rule: HeaderRule,
) -> DataFrame:
    with stage_files(
        archives, rule, zipped=True, synthetic_ids=True, volume=stats
    ) as staged:
        preceding_files = (
            Window.partitionBy(FEED_MONTH_KEY)
            .orderBy("source_file")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_duplicate = F.sum("valid_rows").over(preceding_files) > 0
        is_loaded = F.col("status") == LOADED
        report = (
            staged.file_totals()
            .join(
                archives.select(
                    F.col("object_key").alias("source_file"), *FEED_MONTH_KEY
                ),
                "source_file",
            )
            .withColumn(
                "status",
                F.when(is_duplicate, ALREADY_LOADED).otherwise(
                    F.coalesce("fault", F.lit(LOADED))
                ),
            )
            .select(
                "source_file",
                *FEED_MONTH_KEY,
                "status",
                F.when(is_loaded, F.col("valid_rows")).otherwise(0).alias("rows_added"),
                F.when(is_loaded, F.col("invalid_rows"))
                .otherwise(0)
                .alias("rows_dropped"),
            )
        )
        files_to_load = LookupTable(
            report, ["source_file"], where=F.col("rows_added") > 0
        )
        if files_to_load.row_count:
            append(
                files_to_load.match(staged.records).select(
                    TRIPS_WITH_LINEAGE_SCHEMA.names
                ),
                clustered=files_to_load.is_broadcast,
            )
    return files_to_load.stored.withColumnRenamed("source_file", "object_key")
