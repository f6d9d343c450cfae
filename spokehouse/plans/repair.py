"""Repair jobs for cases that loading each month once misses: incomplete or reissued months, revised or duplicate rides."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import parse_feed_month
from spokehouse.functions.times import epoch_us, has_both_times
from spokehouse.operators.harmonise import (
    SYNTHETIC_ID_PREFIX,
    parse_records,
    with_parsed_times,
)
from spokehouse.operators.joins import LookupTable
from spokehouse.operators.merge import get_latest_per_key, replace_feed_months, upsert
from spokehouse.plans.bulk import load_in_batches, list_archives_with_feed_month
from spokehouse.plans.deliveries import parse_valid_records
from spokehouse.reports.audits import find_incomplete_months
from spokehouse.schema import (
    FEED_MONTH_KEY,
    LONG,
    RECORD_COLUMNS,
    TRIP_COLUMNS,
    TRIPS_SCHEMA,
    struct,
)
from spokehouse.sources.scratch import materialise
from spokehouse.sources.table import collect_month_indexes
from spokehouse.sources.trip_table import TripTable

# The key of a ride with a natural ID, and the columns that order its versions from oldest to latest.
RIDE_KEY = ["feed", "ride_id"]
RIDE_VERSION = ["received_at", "source_file", "line_no"]

DEDUPLICATED_TRIPS_SCHEMA = struct(TRIPS_SCHEMA, copies=LONG)


def _has_natural_id() -> Column:
    return F.isnotnull("ride_id") & ~F.col("ride_id").startswith(SYNTHETIC_ID_PREFIX)


def backfill_incomplete_months(archive_dir: str, table: TripTable) -> DataFrame:
    """Backfill from ``archive_dir`` the feed-months that are missing or only appear loaded due to a few out-of-month rows.

    No other months are loaded and existing rows are not modified. Rides already in their month with the same ID,
    timestamps and stations are skipped. Returns one row per incomplete feed-month with its ``problem``, the
    ``source_file`` that contains rows for it (if any), ``rows_before`` and ``rows_after``.
    """
    incomplete_months = materialise(
        find_incomplete_months(table.trips()).withColumnRenamed(
            "total_trips", "rows_before"
        )
    )
    month_indexes = collect_month_indexes(incomplete_months)
    natural_id = F.when(_has_natural_id(), F.col("ride_id")).alias("ride_id")
    dedup_key = F.struct(
        *FEED_MONTH_KEY,
        natural_id,
        "started_at",
        "ended_at",
        "start_station_id",
        "end_station_id",
    ).alias("ride")
    existing_rides = LookupTable(
        LookupTable(incomplete_months, FEED_MONTH_KEY)
        .keep(table.read(month_indexes))
        .select(dedup_key)
        .distinct(),
        ["ride"],
    )

    def append_new_rides(rows: DataFrame, clustered: bool) -> None:
        table.append(
            existing_rides.exclude(rows.select("*", dedup_key)),
            clustered=clustered and existing_rides.is_broadcast,
        )

    archives = materialise(
        list_archives_with_feed_month(table.spark, archive_dir).join(
            incomplete_months, FEED_MONTH_KEY, "left_semi"
        )
    )
    reports = load_in_batches(archives, append_new_rides)
    loaded_per_batch = (
        report.filter(F.col("rows_added") > 0).select(*FEED_MONTH_KEY, "object_key")
        for report in reports
    )
    loaded_files = reduce(
        DataFrame.union,
        loaded_per_batch,
        archives.select(*FEED_MONTH_KEY, "object_key").limit(0),
    )
    counts_after = (
        table.read(month_indexes)
        .groupBy(FEED_MONTH_KEY)
        .agg(F.count("*").alias("rows_after"))
    )
    return (
        incomplete_months.join(loaded_files, FEED_MONTH_KEY, "left")
        .join(counts_after, FEED_MONTH_KEY, "left")
        .select(
            *FEED_MONTH_KEY,
            "problem",
            F.col("object_key").alias("source_file"),
            "rows_before",
            "rows_after",
        )
        .fillna({"rows_after": 0})
    )


def _get_latest_files(modern_rows: DataFrame) -> DataFrame:
    """Return the ``source_file`` with the most recently received valid row per feed-month, as parsed from file names."""
    files = (
        with_parsed_times(modern_rows)
        .filter(has_both_times())
        .groupBy("source_file")
        .agg(F.max("received_at").alias("received_at"))
        .withColumns(parse_feed_month("source_file"))
        .filter(F.isnotnull("year"))
    )
    return get_latest_per_key(
        files, FEED_MONTH_KEY, ["received_at", "source_file"]
    ).drop("received_at")


def build_reissue_change_log(modern_rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Diff each loaded feed-month against its latest delivered file by ride, without modifying the table.

    Returns each ``ride_id`` with its ``stored_rows`` and ``file_rows`` counts, the ``changed_columns`` whose sets of
    values differ between the two sides, and an ``outcome``: added, withdrawn, corrected or unchanged. Rows with a null
    ID are grouped as no_id. Only rides with a row that appears on just one side are compared column by column.
    """
    key = [*FEED_MONTH_KEY, "ride_id"]
    compare_columns = RECORD_COLUMNS[1:]
    loaded = trips.select(FEED_MONTH_KEY).distinct()
    latest_files = LookupTable(
        _get_latest_files(modern_rows).join(loaded, FEED_MONTH_KEY, "left_semi"),
        ["source_file"],
    )
    reissued = parse_records(latest_files.match(modern_rows)).filter(has_both_times())
    existing = LookupTable(latest_files.table, FEED_MONTH_KEY).keep(trips)
    row_versions = materialise(
        existing.select(*key, *compare_columns, F.lit(True).alias("is_stored"))
        .union(reissued.select(*key, *compare_columns, F.lit(False)))
        .groupBy(
            *key,
            *(
                F.when(F.isnotnull("ride_id"), F.col(name)).alias(name)
                for name in compare_columns
            ),
        )
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("file_rows"),
        )
    )

    count_aggs = [F.sum(name).alias(name) for name in ("stored_rows", "file_rows")]
    is_unmatched = F.least("stored_rows", "file_rows") == 0
    rides = materialise(
        row_versions.groupBy(key).agg(
            *count_aggs, F.bool_or(is_unmatched).alias("varies")
        )
    )
    exploded_values = F.posexplode(
        F.array(*(F.col(name).cast("string") for name in compare_columns))
    ).alias("place", "value")
    changes = (
        row_versions.join(
            rides.filter(F.col("varies") & ~is_unmatched), key, "left_semi"
        )
        .select(*key, "stored_rows", "file_rows", exploded_values)
        .groupBy(*key, "place", "value")
        .agg(*count_aggs)
        .filter(is_unmatched)
        .groupBy(key)
        .agg(F.collect_set("place").alias("places"))
    )
    changed_columns = F.filter(
        F.lit(list(compare_columns)), lambda _, index: F.array_contains("places", index)
    )
    outcome = (
        F.when(F.isnull("ride_id"), "no_id")
        .when(F.col("stored_rows") == 0, "added")
        .when(F.col("file_rows") == 0, "withdrawn")
        .when(F.isnotnull("places"), "corrected")
        .otherwise("unchanged")
    )
    return rides.join(changes, key, "left").select(
        *key,
        "stored_rows",
        "file_rows",
        changed_columns.alias("changed_columns"),
        outcome.alias("outcome"),
    )


def replace_reissued_months(modern_rows: DataFrame, table: TripTable) -> DataFrame:
    """Atomically overwrite each feed-month that has a delivered file with the valid rows of its latest file.

    Returns every feed-month in the table with its ``outcome`` (replaced, added or kept), the ``source_file`` used,
    ``rows_before`` and ``rows_after``.
    """
    latest_files = LookupTable(_get_latest_files(modern_rows), ["source_file"])
    existing = table.read(collect_month_indexes(latest_files.table))
    reissued = (
        parse_records(latest_files.match(modern_rows))
        .filter(has_both_times())
        .select(*TRIP_COLUMNS, "source_file")
    )
    replace_feed_months(table, latest_files.table, reissued)

    counts_before = existing.groupBy(FEED_MONTH_KEY).agg(
        F.count("*").alias("replaced_rows")
    )
    changed_months = latest_files.table.join(counts_before, FEED_MONTH_KEY, "left")
    counts_after = (
        table.read().groupBy(FEED_MONTH_KEY).agg(F.count("*").alias("rows_after"))
    )
    is_unchanged = F.isnull("source_file")
    return counts_after.join(changed_months, FEED_MONTH_KEY, "left").select(
        *FEED_MONTH_KEY,
        F.when(is_unchanged, "kept")
        .when(F.isnull("replaced_rows"), "added")
        .otherwise("replaced")
        .alias("outcome"),
        "source_file",
        F.when(is_unchanged, F.col("rows_after"))
        .otherwise(F.zeroifnull("replaced_rows"))
        .alias("rows_before"),
        "rows_after",
    )


def newest_versions(rides: DataFrame) -> DataFrame:
    """Return the latest version of each ride with a non-null ID."""
    return get_latest_per_key(
        rides.filter(F.isnotnull("ride_id")), RIDE_KEY, RIDE_VERSION
    )


def upsert_revised_rides(modern_rows: DataFrame, table: TripTable) -> DataFrame:
    """Atomically upsert late-arriving and corrected rides into the table, keyed on feed and ride ID.

    The latest version of a ride replaces all its existing rows, including those in other month partitions. Returns the
    ``feed``, ``ride_id`` and ``outcome`` (updated or inserted) of each upserted ride.
    """
    changes = materialise(
        newest_versions(parse_valid_records(modern_rows)).select(
            *TRIP_COLUMNS, "source_file"
        )
    )
    updated = upsert(table, changes, RIDE_KEY).withColumn("outcome", F.lit("updated"))
    return (
        changes.select(RIDE_KEY)
        .join(updated, RIDE_KEY, "left")
        .fillna({"outcome": "inserted"})
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips to one row per ride, with the original row count in ``copies``.

    A natural ID identifies a ride within its feed. The row with the earliest partition month, then the latest end time,
    is kept; remaining ties are broken by ascending column values, nulls last. Synthetic IDs restart in each file, so
    rows with a synthetic or null ID are duplicates only if all columns match.
    """
    has_natural_id = _has_natural_id()
    copy_count = F.count("*").alias("copies")

    sort_keys = ["year", "month", F.isnull("ended_at"), -epoch_us("ended_at")]
    for name in TRIP_COLUMNS:
        if name not in (*RIDE_KEY, "year", "month"):
            sort_keys += [F.isnull(name), name]
    deduped_by_id = (
        trips.filter(has_natural_id)
        .groupBy(RIDE_KEY)
        .agg(F.min(F.struct(*sort_keys)).alias("kept"), copy_count)
    )
    deduped_by_id = deduped_by_id.select(
        *(name if name in RIDE_KEY else f"kept.{name}" for name in TRIP_COLUMNS),
        "copies",
    )
    return deduped_by_id.unionByName(
        trips.filter(~has_natural_id).groupBy(*TRIP_COLUMNS).agg(copy_count)
    )
