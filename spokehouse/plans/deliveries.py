"""Jobs that process delivered rows: CSV records already split into fields, in the legacy or modern schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from spokehouse.functions.cells import present
from spokehouse.functions.names import feed_of, parse_feed_month
from spokehouse.functions.periods import month_index, year_month_from_time
from spokehouse.functions.times import duration_us, has_both_times, micros_to_seconds
from spokehouse.operators.harmonise import (
    synthetic_ride_id,
    parse_records,
    normalise_legacy_schema,
    with_parsed_times,
    with_start_feed_month,
    with_typed_cells,
)
from spokehouse.operators.joins import LookupTable
from spokehouse.operators.ranking import with_dense_position
from spokehouse.outcomes import ADDED
from spokehouse.plans.staging import assign_load_status
from spokehouse.schema import (
    DELIVERY_METADATA_SCHEMA,
    FEED_MONTH_KEY,
    STRING,
    TRIP_COLUMNS,
    struct,
)
from spokehouse.sources.scratch import materialise, materialise_with_metrics
from spokehouse.sources.table import Table, WriteId
from spokehouse.sources.trip_table import TripTable

# Schema for rejected rows. ``cells`` holds every raw value, keyed by its original column name.
QUARANTINE_SCHEMA = struct(
    DELIVERY_METADATA_SCHEMA,
    origin=STRING,
    raw_start=STRING,
    raw_end=STRING,
    reason=STRING,
    cells=MapType(STRING, STRING),
)


def parse_valid_records(df: DataFrame) -> DataFrame:
    """Parse modern-schema rows, keep those with valid start and end times, and add the feed-month of the start."""
    return with_start_feed_month(parse_records(df).filter(has_both_times()))


def harmonise_schemas(legacy_rows: DataFrame, modern_rows: DataFrame) -> DataFrame:
    """Convert legacy and modern rows to the typed target schema, taking the feed-month from the file name.

    Legacy rides get a synthetic id from their position in the file. Ids are assigned before rows with invalid
    timestamps are dropped, so fixing a row later doesn't renumber the others.
    """
    legacy_df = with_dense_position(
        normalise_legacy_schema(legacy_rows), "source_file", "line_no", "position"
    )
    legacy_df = legacy_df.withColumn("ride_id", synthetic_ride_id("position")).drop(
        "position"
    )
    combined_df = (
        legacy_df.unionByName(modern_rows)
        .withColumns(parse_feed_month("source_file"))
        .filter(F.isnotnull("year"))
    )
    return (
        parse_records(combined_df)
        .filter(has_both_times())
        .select(*TRIP_COLUMNS, "source_file", "line_no")
    )


def _parse_raw_timestamps(legacy_rows: DataFrame, modern_rows: DataFrame) -> DataFrame:
    """Union legacy and modern rows, with their ``origin``, raw ``cells``, and both raw and parsed timestamps."""

    def to_common_schema(
        df: DataFrame, origin: str, start_col: str, end_col: str
    ) -> DataFrame:
        map_entries = ", ".join(
            f"'{name}', {name}"
            for name in df.columns
            if name not in DELIVERY_METADATA_SCHEMA.names
        )
        time_exprs = f"{start_col} AS started_at", f"{end_col} AS ended_at"
        return df.selectExpr(
            f"'{origin}' AS origin",
            *DELIVERY_METADATA_SCHEMA.names,
            *time_exprs,
            f"map({map_entries}) AS cells",
        )

    legacy_df = to_common_schema(legacy_rows, "legacy", "start_date", "end_date")
    return with_parsed_times(
        legacy_df.unionByName(
            to_common_schema(modern_rows, "modern", "started_at", "ended_at")
        )
    )


def clean_timestamps(legacy_rows: DataFrame, modern_rows: DataFrame) -> DataFrame:
    """Return the parsed timestamps, start month and duration of each row with valid start and end times."""
    valid_df = _parse_raw_timestamps(legacy_rows, modern_rows).filter(has_both_times())
    return valid_df.select(
        "origin", "source_file", "line_no", "started_at", "ended_at"
    ).withColumns(
        {**year_month_from_time(), "duration_sec": micros_to_seconds(duration_us())}
    )


def audit_reported_durations(
    legacy_rows: DataFrame, tolerance_sec: float = 1
) -> DataFrame:
    """Reconcile the reported ``duration``, which is dropped on load, against the timestamps in each legacy file.

    Each row with valid start and end times counts as ``unstated`` (missing or not an integer), ``agreeing``,
    ``clock_changed`` (off by an hour, as when a ride spans a daylight-saving change) or ``contradicting``.
    """
    parsed_df = with_parsed_times(
        legacy_rows.withColumnsRenamed(
            {"start_date": "started_at", "end_date": "ended_at"}
        )
    )
    reported_sec = F.when(
        F.col("duration").rlike(r"^-?\d+\z"), F.col("duration")
    ).try_cast("double")
    gap = F.col("gap")
    within_tolerance = gap <= tolerance_sec
    off_by_hour = F.abs(gap - 3600) <= tolerance_sec
    return (
        parsed_df.filter(has_both_times())
        .withColumn("gap", F.abs(reported_sec - micros_to_seconds(duration_us())))
        .groupBy("source_file")
        .agg(
            F.count_if(gap.isNull()).alias("unstated"),
            F.count_if(within_tolerance).alias("agreeing"),
            F.count_if(~within_tolerance & off_by_hour).alias("clock_changed"),
            F.count_if(~within_tolerance & ~off_by_hour).alias("contradicting"),
            F.max(gap).alias("largest_gap_sec"),
        )
    )


def rejection_reason() -> Column:
    """Return a row's rejection reason based on its raw and parsed timestamps, or null if it is valid."""

    def reason_for(endpoint: str) -> Column:
        return F.when(
            present(f"raw_{endpoint}").isNull(), f"missing_{endpoint}"
        ).otherwise(f"invalid_{endpoint}")

    return F.when(F.isnull("started_at"), reason_for("start")).when(
        F.isnull("ended_at"), reason_for("end")
    )


def quarantine_invalid_rows(
    legacy_rows: DataFrame, modern_rows: DataFrame, accepted: Table, quarantine: Table
) -> None:
    """Append each row to either ``accepted`` or ``quarantine``.

    Rows with valid start and end times go to ``accepted``, typed. The rest go to ``quarantine`` (see
    :data:`QUARANTINE_SCHEMA`) with their raw values and rejection reason, so they can be fixed. Both writes are
    idempotent per delivery, so the job is safe to rerun. A delivery is identified by a checksum of all its values, so
    the same lines count as a new delivery once corrected.
    """
    checksum = F.sum(
        F.xxhash64(*DELIVERY_METADATA_SCHEMA.names, F.to_json("cells")).cast(
            "decimal(38, 0)"
        )
    ).cast("string")
    observation = Observation()
    parsed_df = _parse_raw_timestamps(legacy_rows, modern_rows).observe(
        observation, checksum.alias("checksum")
    )
    rejected_df = materialise(parsed_df.filter(~has_both_times()))
    write_id = WriteId(f"delivery {observation.get['checksum']}", 0)
    quarantine.append(rejected_df.withColumn("reason", rejection_reason()), write_id)
    accepted.append(
        parse_valid_records(
            normalise_legacy_schema(legacy_rows).unionByName(modern_rows)
        ),
        write_id,
    )


def append_new_months(modern_rows: DataFrame, table: TripTable) -> DataFrame:
    """Append each feed-month missing from the table, using the rows of the file that delivered it first.

    Returns one row per file and month with ``incoming_rows``, ``status`` and ``rows_after``, the feed-month's row count
    after the load.
    """
    valid_df = (
        with_parsed_times(modern_rows)
        .filter(has_both_times())
        .withColumns(year_month_from_time())
    )
    group_cols = ["source_file", "year", "month"]
    candidates = valid_df.groupBy(group_cols).agg(
        F.count("*").alias("incoming_rows"),
        F.min("received_at").alias("first_received"),
    )
    candidates, metrics = materialise_with_metrics(
        candidates.withColumn("feed", feed_of("source_file")),
        months=F.collect_set(month_index()),
    )
    statuses = materialise(
        assign_load_status(
            candidates,
            table.feed_months(metrics["months"]),
            ["first_received", "source_file"],
        )
    )
    months_to_load = LookupTable(
        statuses.filter(F.col("status") == ADDED).select(*group_cols, "feed"),
        group_cols,
    )
    table.append(with_typed_cells(months_to_load.match(valid_df)))

    row_counts = (
        table.read(metrics["months"])
        .groupBy(FEED_MONTH_KEY)
        .agg(F.count("*").alias("rows_after"))
    )
    return statuses.join(row_counts, FEED_MONTH_KEY).select(
        "source_file", *FEED_MONTH_KEY, "incoming_rows", "status", "rows_after"
    )
