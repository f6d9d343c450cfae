"""Streaming jobs that discover and ingest archives as they are published."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.headers import loose_headers
from spokehouse.functions.names import feed_of, is_zip
from spokehouse.functions.times import epoch_us
from spokehouse.operators.ranking import collect_rows_at_positions
from spokehouse.outcomes import ADDED, log_outcomes
from spokehouse.plans.incremental import (
    MONTH_REPORT_SCHEMA,
    ARCHIVES_PER_STEP,
    append_months,
    plan_month_loads,
)
from spokehouse.plans.staging import StagedFiles, prefetch_staged_files, stage_files
from spokehouse.schema import (
    BUCKET_LISTINGS_SCHEMA,
    FEED_MONTH_KEY,
    STRING,
    TIME,
    struct,
)
from spokehouse.sources import paths
from spokehouse.sources.archives import BAD_ARCHIVE
from spokehouse.sources.files import FileStats, list_files, save_files
from spokehouse.sources.listings import listed_archives
from spokehouse.sources.scratch import (
    materialise,
    materialise_with_metrics,
    scratch_path,
)
from spokehouse.sources.table import Table, WriteId
from spokehouse.sources.trip_table import TripTable
from spokehouse.streaming.landing import Landing

# An object key can land more than once, so ``version`` identifies each file: <key>@<hash of the landing path>.
STREAM_REPORT_SCHEMA = struct(MONTH_REPORT_SCHEMA, version=STRING, micro_batch=STRING)
DOWNLOAD_QUEUE_SCHEMA = struct(file_name=STRING, object_key=STRING, first_listed=TIME)

# land_archives names files <publication time>~<URL-encoded key>. File systems limit file name length, so long names
# are split across nested folders. The last segment keeps the file extension.
_TIMESTAMPED_NAME_PATTERN = (
    r"^(\d{4}-\d\d-\d\dT\d\d_\d\d_\d\d(?:\.\d+)?)~([^/]+(?:/~[^/]+)*)\z"
)
_NAME_CONTINUATION = "/~"
_NAME_SEGMENT_PATTERN = "(.{180})(?=.{4})"

# A write number holds the micro-batch ID in its high bits and the batch's cumulative archive count in its low bits.
_ARCHIVE_BITS = 32


def land_archives(archives: DataFrame, folder: str) -> None:
    """Write a DataFrame of files with ``object_key`` and ``published_at`` columns to a landing folder.

    File names include the publication time, because parallel copies arrive in no particular order.
    """
    timestamp = F.translate(F.col("published_at").cast("string"), " :", "T_")
    encoded_key = F.regexp_replace(
        F.url_encode("object_key"), _NAME_SEGMENT_PATTERN, f"$1{_NAME_CONTINUATION}"
    )
    named_df = archives.withColumn("name", F.concat(timestamp, F.lit("~"), encoded_key))
    save_files(named_df.drop("object_key", "published_at"), "name", folder)


def _parse_landing_paths(files_df: DataFrame, landing: Landing) -> DataFrame:
    """Parse ``object_key`` and ``published_at``. Files without a timestamp get their relative path and a null time."""
    relative_path = F.substr(
        "path",
        F.char_length(F.lit(paths.qualify_path(landing.spark, landing.folder))) + 2,
    )
    timestamp, encoded_key = (
        F.nullif(
            F.regexp_extract(relative_path, _TIMESTAMPED_NAME_PATTERN, group), F.lit("")
        )
        for group in (1, 2)
    )
    return files_df.withColumns(
        {
            "object_key": F.coalesce(
                F.try_url_decode(F.replace(encoded_key, F.lit(_NAME_CONTINUATION))),
                relative_path,
            ),
            "published_at": F.translate(timestamp, "_", ":").try_cast("timestamp_ntz"),
        }
    )


class _CommitStep(NamedTuple):
    """A group of archives that are committed together."""

    archives: DataFrame
    volume: FileStats
    write_id: WriteId

    @property
    def name(self) -> str:
        return f"{self.write_id.writer}/{self.write_id.number}"


def _step_number(boundaries: Sequence[Row], first_step: int = 0) -> Column:
    """Build a binary search expression that maps the ``turn`` sort key to its step number.

    ``boundaries`` holds the first sort key of each step after ``first_step``.
    """
    if not boundaries:
        return F.lit(first_step)
    middle = len(boundaries) // 2
    pivot = F.struct(
        *(
            F.lit(value).alias(name)
            for name, value in boundaries[middle].asDict().items()
        )
    )
    upper_half = _step_number(boundaries[middle + 1 :], first_step + middle + 1)
    return F.when(
        F.col("turn") < pivot, _step_number(boundaries[:middle], first_step)
    ).otherwise(upper_half)


def _split_into_steps(
    archives: DataFrame, batch_write_id: WriteId, step_archives: int
) -> list[_CommitStep]:
    """Split a batch's archives into commit steps, ordered by ``turn``.

    Steps are written to separate partitions, so that no step scans the whole backlog.
    """

    def make_write_id(cumulative_count: int) -> WriteId:
        return WriteId(
            batch_write_id.writer,
            batch_write_id.number << _ARCHIVE_BITS | cumulative_count,
        )

    spark = archives.sparkSession
    batch_stats = FileStats.of(archives)
    if not (split_offsets := range(step_archives, batch_stats.files, step_archives)):
        return [_CommitStep(archives, batch_stats, make_write_id(batch_stats.files))]
    boundaries = [
        row["turn"]
        for row in collect_rows_at_positions(
            archives.select("turn"), "turn", split_offsets
        )
    ]
    numbered_df = archives.withColumn("step", _step_number(boundaries))
    folder = scratch_path(spark, "steps")
    numbered_df.repartition(len(split_offsets) + 1, "step").write.partitionBy(
        "step"
    ).parquet(folder)
    step_stats = (
        numbered_df.groupBy("step").agg(*FileStats.measures().values()).collect()
    )
    return [
        _CommitStep(
            spark.read.schema(archives.schema).parquet(f"{folder}/step={step_number}"),
            FileStats(*metrics),
            make_write_id(cumulative_count),
        )
        for cumulative_count, (step_number, *metrics) in zip(
            [*split_offsets, batch_stats.files], sorted(step_stats), strict=True
        )
    ]


def _added_months(report: Table, steps: Sequence[_CommitStep]) -> DataFrame:
    """Return the feed-months that the given committed steps added to the table."""
    added_df = report.read().filter(
        F.col("micro_batch").isin([step.name for step in steps])
        & (F.col("status") == ADDED)
    )
    return added_df.withColumn("feed", feed_of("object_key")).select(FEED_MONTH_KEY)


def start_archive_ingest(
    landing: Landing,
    table: TripTable,
    report: Table,
    step_archives: int = ARCHIVES_PER_STEP,
) -> StreamingQuery:
    """Append landed archives to the table, loading each feed-month from the first archive that has rows for it.

    Within a batch, archives are ordered by publication time (falling back to file modification time), then by key. A
    backlog is committed in that order, ``step_archives`` at a time, so an interruption loses at most one step and the
    decoding of the next. Existing trips are scanned once per batch, regardless of the number of steps. Each archive's
    outcome is recorded in ``report``, a table with the schema :data:`STREAM_REPORT_SCHEMA`. The report is written
    before the trip rows, so a replayed step reuses its original load plan.
    """
    unversioned_key = F.regexp_replace("object_key", r"@\w+\z", "")
    stage_archives = partial(
        stage_files, rule=loose_headers, zipped=True, synthetic_ids=False
    )

    def write_load_plan(
        step: _CommitStep, staged: StagedFiles, loaded_months_df: DataFrame | None
    ) -> None:
        plan_df = plan_month_loads(
            step.archives, staged, table, ["turn"], loaded=loaded_months_df
        )
        report_columns = {
            "version": F.col("object_key"),
            "object_key": unversioned_key,
            "micro_batch": F.lit(step.name),
        }
        report.append(plan_df.withColumns(report_columns), step.write_id)

    def commit_step(step: _CommitStep, staged: StagedFiles) -> None:
        plan_df = report.read().filter(F.col("micro_batch") == step.name)
        plan_df = append_months(
            staged,
            plan_df,
            F.col("status") == ADDED,
            table,
            step.write_id,
            staged_as="version",
        )
        log_outcomes("archive stream", plan_df)

    def load_steps(steps: list[_CommitStep]) -> None:
        existing_months_df, steps_since_scan = None, []
        with closing(
            prefetch_staged_files(
                [stage_archives(step.archives, volume=step.volume) for step in steps]
            )
        ) as prefetched:
            for step, staged in zip(steps, prefetched):
                if not report.has_applied(step.write_id):
                    # With a single step, it is cheaper to scan only the months that the step has rows for.
                    if existing_months_df is None and len(steps) > 1:
                        existing_months_df = materialise(table.feed_months())
                    write_load_plan(
                        step,
                        staged,
                        (
                            None
                            if existing_months_df is None
                            else existing_months_df.union(
                                _added_months(report, steps_since_scan)
                            )
                        ),
                    )
                    steps_since_scan.append(step)
                commit_step(step, staged)

    def load_batch(archives: DataFrame, batch_write_id: WriteId) -> None:
        arrival_us = epoch_us(
            F.coalesce("published_at", F.col("modified_at").cast("timestamp_ntz"))
        )
        versions_df = archives.withColumn(
            "turn", F.struct(arrival_us.alias("arrival"), "object_key", "path")
        )
        versions_df = versions_df.withColumn(
            "object_key", F.concat_ws("@", "object_key", F.md5("path"))
        )
        load_steps(
            [
                step
                for step in _split_into_steps(
                    versions_df, batch_write_id, step_archives
                )
                if not table.has_applied(step.write_id)
            ]
        )

    return landing.start(
        _parse_landing_paths(landing.files("*.zip"), landing), load_batch
    )


def report_empty_archives(landing: Landing) -> DataFrame:
    """Return report rows for zero-byte archives in the landing folder, which Spark's file source skips."""
    files_df = list_files(landing.spark, landing.folder, recursive=True)
    empty_files_df = _parse_landing_paths(
        files_df.filter(is_zip("path") & (F.col("size") == 0)), landing
    )
    return empty_files_df.select(
        "object_key", F.lit(BAD_ARCHIVE).alias("status"), F.lit(0).alias("row_count")
    )


def archive_ingest_report(landing: Landing, report: Table) -> DataFrame:
    """Return the ingestion outcome of every archive that has landed so far."""
    return report.read().unionByName(
        report_empty_archives(landing), allowMissingColumns=True
    )


def _get_earliest_listings(entries: DataFrame) -> DataFrame:
    earliest_df = entries.groupBy("file_name").agg(
        F.min(F.struct("first_listed", "object_key")).alias("first")
    )
    return earliest_df.select("file_name", "first.object_key", "first.first_listed")


def start_listing_discovery(
    landing: Landing, held: DataFrame, queue: Table
) -> StreamingQuery:
    """Maintain a :data:`DOWNLOAD_QUEUE_SCHEMA` table of archive names found in landed listing pages but not in ``held``.

    Each name keeps its earliest listing, so out-of-order and duplicate pages are safe. New names are appended; the
    queue is rewritten only when an out-of-order page contains an earlier listing for an existing entry.
    """

    def upsert_listings(listings_df: DataFrame, write_id: WriteId) -> None:
        listing = F.struct("first_listed", "object_key")
        changes_df = (
            listings_df.join(held.select("file_name"), "file_name", "left_anti")
            .join(
                queue.read().select("file_name", listing.alias("queued")),
                "file_name",
                "left",
            )
            .filter(F.isnull("queued") | (listing < F.col("queued")))
        )
        changes_df, metrics = materialise_with_metrics(
            changes_df, moved=F.count("queued")
        )
        if metrics["moved"]:
            queue.replace(
                _get_earliest_listings(
                    queue.read().unionByName(changes_df.drop("queued"))
                ),
                write_id=write_id,
            )
        else:
            queue.append(changes_df, write_id)

    entries = listed_archives(landing.rows(BUCKET_LISTINGS_SCHEMA)).withColumnRenamed(
        "fetched_at", "first_listed"
    )
    return landing.start(entries, upsert_listings, prepare=_get_earliest_listings)
