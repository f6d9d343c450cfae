"""Incremental loader: download new archives from the object store and append the months missing from the table.

Months are derived from the data rather than from file names. Headers are matched loosely, each record is partitioned by
the month of its start time, and rider labels are normalised during ingestion.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.headers import Aliases, make_alias_rule, loose_headers
from spokehouse.functions.labels import rider_type
from spokehouse.functions.names import feed_of, parse_feed_month, make_file_name_parser
from spokehouse.functions.periods import year_month_from_time
from spokehouse.operators.joins import LookupTable
from spokehouse.outcomes import (
    ADDED,
    ALREADY_LOADED,
    LOADED,
    NO_ROWS,
    NOT_FOUND,
    log_outcomes,
)
from spokehouse.plans.staging import StagedFiles, assign_load_status, stage_files
from spokehouse.schema import FEED_MONTH_KEY, INT, LONG, STRING, struct
from spokehouse.sources.downloads import DownloadFolder
from spokehouse.sources.listings import pending_archives
from spokehouse.sources.table import WriteId, collect_month_indexes
from spokehouse.sources.trip_table import TripTable

# One row per archive and start month. An archive with no valid records gets a single row with a null month.
MONTH_REPORT_SCHEMA = struct(
    object_key=STRING, year=INT, month=INT, status=STRING, row_count=LONG
)

# Approximate number of archives committed per batch, which limits the work lost if a run is interrupted.
ARCHIVES_PER_STEP = 10_000


def incremental_ingest(
    available_archives: DataFrame,
    store: DataFrame,
    downloads: DownloadFolder,
    table: TripTable,
    *,
    aliases: Aliases | None = None,
    name_pattern: str | None = None,
    step_archives: int = ARCHIVES_PER_STEP,
) -> DataFrame:
    """Download and load each available ``object_key`` whose file name has not been downloaded yet.

    ``store`` is the DataFrame of files to download from. If several archives contain rows for a new feed-month, the one
    named after that month takes precedence, then the lowest key, so a few out-of-month rows can't block the full export.
    A backlog is processed in batches of whole feeds. Downloads are recorded only after their rows are committed, so an
    interrupted run keeps its completed batches and is safe to rerun. Returns a report in :data:`MONTH_REPORT_SCHEMA`.

    ``aliases`` replaces loose header matching, and ``name_pattern`` overrides parsing for the file names it matches.
    """
    rule = make_alias_rule(aliases) if aliases else loose_headers
    name_parts = parse_feed_month("object_key")
    if name_pattern:
        name_parts = {
            name: F.coalesce(value, name_parts[name])
            for name, value in make_file_name_parser(name_pattern)("object_key").items()
        }
    matches_file_month = name_parts["year"].eqNullSafe(F.col("year")) & name_parts[
        "month"
    ].eqNullSafe(F.col("month"))
    precedence = [matches_file_month.desc(), "object_key"]
    feed = name_parts["feed"]

    pending = LookupTable(
        pending_archives(available_archives, downloads.create().history()).drop(
            "key_count"
        ),
        ["object_key"],
    )
    num_batches = max(1, math.ceil(pending.row_count / step_archives))
    reports = []
    for batch_index in range(num_batches):
        in_batch = F.pmod(F.hash(feed), F.lit(num_batches)) == batch_index
        batch = (
            LookupTable(pending.table.filter(in_batch), ["object_key"])
            if num_batches > 1
            else pending
        )
        fetched, file_stats = downloads.fetch(batch, store)
        with stage_files(
            fetched, rule, zipped=True, synthetic_ids=False, volume=file_stats
        ) as staged:
            load_plan = plan_month_loads(batch.table, staged, table, precedence, feed)
            reports.append(
                append_months(
                    staged, load_plan, F.col("status") == ADDED, table, feed=feed
                )
            )
        downloads.record(fetched, file_stats)
    report = reduce(DataFrame.unionByName, reports)
    log_outcomes("incremental ingest", report)
    return report


def plan_month_loads(
    archives: DataFrame,
    staged: StagedFiles,
    table: TripTable,
    precedence: Sequence[Column | str],
    feed: Column | None = None,
    loaded: DataFrame | None = None,
) -> DataFrame:
    """Return the load status of each archive and month against the current table, in :data:`MONTH_REPORT_SCHEMA`.

    ``precedence`` ranks archives that contain the same feed-month and may reference any column of ``archives``.
    ``feed`` overrides the default expression that extracts the feed from ``object_key``. If the table's distinct
    feed-months are already known, pass them as ``loaded`` to avoid scanning its trips.
    """
    feed = feed_of("object_key") if feed is None else feed
    totals, months = staged.month_totals()
    totals = totals.withColumnRenamed("source_file", "object_key")
    if loaded is None:
        loaded = table.feed_months(months)
    else:
        staged_feed_months = F.broadcast(
            totals.withColumn("feed", feed).select(FEED_MONTH_KEY)
        )
        loaded = loaded.join(staged_feed_months, FEED_MONTH_KEY, "left_semi")
    candidates = archives.join(totals, "object_key", "left")
    load_plan = assign_load_status(
        candidates.withColumn("feed", feed), loaded, precedence
    )
    failure_status = F.when(F.isnull("row_count"), NOT_FOUND).when(
        F.isnull("year"), F.coalesce("fault", F.lit(NO_ROWS))
    )
    outcome_columns = {
        "status": F.coalesce(failure_status, "status"),
        "row_count": F.zeroifnull("row_count"),
    }
    return load_plan.withColumns(outcome_columns).select(MONTH_REPORT_SCHEMA.names)


def append_months(
    staged: StagedFiles,
    report: DataFrame,
    condition: Column,
    table: TripTable,
    write_id: WriteId | None = None,
    staged_as: str = "object_key",
    feed: Column | None = None,
) -> DataFrame:
    """Atomically append the staged records of each report row (archive, year and month) that matches ``condition``.

    ``staged_as`` is the column holding each file's staged name, if that differs from ``object_key``. Returns a
    materialised copy of the report, which remains readable after the staged files are deleted.
    """
    feed = feed_of("object_key") if feed is None else feed
    keyed_report = report.withColumns({"source_file": F.col(staged_as), "feed": feed})
    months = LookupTable(
        keyed_report, ["source_file", "year", "month"], where=condition
    )
    if months.row_count:
        records = months.match(staged.records.withColumns(year_month_from_time()))
        records = records.withColumns(
            {"member_casual": rider_type(), "source_file": F.col("object_key")}
        )
        table.append(records, write_id, clustered=months.is_broadcast)
    return months.stored.select(report.columns)


def retry_unloaded_downloads(
    store: DataFrame, downloads: DownloadFolder, table: TripTable
) -> DataFrame:
    """Re-download and load the downloaded archives whose month is missing from the table, and report on each.

    Only records that start in the month given by the file name are appended. ``size_differs`` flags an earlier download
    of a different size, such as a truncated one. An archive that fails again remains eligible for the next retry.
    """
    downloaded = (
        downloads.create()
        .held()
        .withColumns(parse_feed_month("file_name"))
        .filter(F.isnotnull("year"))
    )
    unloaded = downloaded.join(
        table.feed_months(collect_month_indexes(downloaded)),
        FEED_MONTH_KEY,
        "left_anti",
    )
    to_retry = LookupTable(
        unloaded.withColumn("object_key", F.col("file_name")), ["object_key"]
    )
    fetched, file_stats = downloads.fetch(to_retry, store)

    with stage_files(
        fetched, loose_headers, zipped=True, synthetic_ids=False, volume=file_stats
    ) as staged:
        name_parts = parse_feed_month("source_file")
        matches_file_month = (F.col("year") == name_parts["year"]) & (
            F.col("month") == name_parts["month"]
        )
        totals, _ = staged.month_totals()
        usable_counts = totals.groupBy(
            F.col("source_file").alias("object_key"), "fault"
        ).agg(
            F.sum(F.when(matches_file_month, F.col("row_count")).otherwise(0)).alias(
                "usable_rows"
            )
        )
        preceding_files = (
            Window.partitionBy(FEED_MONTH_KEY)
            .orderBy("file_name")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        status = F.coalesce(
            F.when(F.isnull("size"), NOT_FOUND),
            "fault",
            F.when(F.sum("usable_rows").over(preceding_files) > 0, ALREADY_LOADED),
            F.lit(LOADED),
        )
        load_plan = (
            to_retry.table.join(
                fetched.select("object_key", "size"), "object_key", "left"
            )
            .join(usable_counts, "object_key", "left")
            .withColumn("status", status)
            .select(
                "object_key",
                *FEED_MONTH_KEY,
                (F.col("size") != F.col("size_bytes")).alias("size_differs"),
                "status",
                F.when(F.col("status") == LOADED, F.col("usable_rows"))
                .otherwise(0)
                .alias("rows_added"),
            )
        )
        report = append_months(staged, load_plan, F.col("rows_added") > 0, table)
    downloads.record(fetched, file_stats)
    log_outcomes("retry", report)
    return report.withColumnRenamed("object_key", "file_name")
