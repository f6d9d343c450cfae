"""Streaming jobs for delivered rows in the modern schema, which may be late, duplicated or revised."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.cells import present
from spokehouse.functions.labels import rider_type
from spokehouse.functions.periods import year_month_from_time
from spokehouse.functions.times import has_both_times
from spokehouse.operators.harmonise import (
    with_parsed_times,
    with_start_feed_month,
    with_typed_cells,
)
from spokehouse.operators.joins import LookupTable
from spokehouse.operators.merge import increment_counts, upsert
from spokehouse.plans.deliveries import rejection_reason, parse_valid_records
from spokehouse.plans.repair import RIDE_KEY, RIDE_VERSION, newest_versions
from spokehouse.schema import (
    DATE,
    DELIVERED_TRIPS_SCHEMA,
    FEED_MONTH_KEY,
    INT,
    LONG,
    MODERN_ROWS_SCHEMA,
    STRING,
    struct,
)
from spokehouse.sources.table import Table, WriteId
from spokehouse.streaming.landing import Landing

RIDER_TYPE_COUNTS_SCHEMA = struct(
    trip_date=DATE, rider_type=STRING, total_trips=LONG, year=INT, month=INT
)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def start_rider_type_counts(landing: Landing, counts: Table) -> StreamingQuery:
    """Maintain deduplicated daily trip counts per rider type in a monthly :data:`RIDER_TYPE_COUNTS_SCHEMA` table.

    A record can be redelivered at any time, so the state store retains every file and line number indefinitely.
    Streaming deduplication has no map-side step, so rows are first deduplicated within each Arrow batch. This
    prevents a heavily duplicated record from skewing the shuffle.
    """
    records_df = (
        with_parsed_times(
            landing.rows(MODERN_ROWS_SCHEMA).filter(
                present("member_casual").isNotNull()
            )
        )
        .filter(has_both_times())
        .select(
            "source_file",
            "line_no",
            F.col("started_at").cast("date").alias("trip_date"),
            rider_type().alias("rider_type"),
        )
    )
    deduplicated_df = records_df.mapInArrow(
        _deduplicate_within_batches, records_df.schema
    ).dropDuplicates(["source_file", "line_no"])

    def aggregate_daily(batch_df: DataFrame) -> DataFrame:
        daily_df = batch_df.groupBy("trip_date", "rider_type").agg(
            F.count("*").alias("total_trips")
        )
        return daily_df.withColumns(year_month_from_time("trip_date"))

    return landing.start(
        deduplicated_df,
        lambda batch_df, write_id: increment_counts(
            counts, batch_df, ["total_trips"], write_id
        ),
        prepare=aggregate_daily,
    )


@dataclass(frozen=True)
class RoutingSinks:
    """The three sinks of the routing job. Accepted rows are typed; late and invalid rows keep their raw values."""

    accepted: Table
    late: Table
    invalid: Table

    @classmethod
    def below(cls, spark: SparkSession, folder: str) -> Self:
        """Create the sinks in three subfolders of ``folder``."""
        return cls(
            Table(spark, f"{folder}/accepted", DELIVERED_TRIPS_SCHEMA, monthly=True),
            Table(
                spark,
                f"{folder}/late",
                struct(MODERN_ROWS_SCHEMA, year=INT, month=INT, feed=STRING),
            ),
            Table(
                spark, f"{folder}/invalid", struct(MODERN_ROWS_SCHEMA, reason=STRING)
            ),
        )

    def tally(self) -> DataFrame:
        """Count the rows in each sink per ``source_file``."""
        sinks = vars(self)
        routed_dfs = (
            table.read().select("source_file", F.lit(name).alias("route"))
            for name, table in sinks.items()
        )
        count_exprs = (
            F.count_if(F.col("route") == name).alias(f"{name}_rows") for name in sinks
        )
        return (
            reduce(DataFrame.union, routed_dfs).groupBy("source_file").agg(*count_exprs)
        )


def start_late_row_routing(
    landing: Landing, loaded: DataFrame, routes: RoutingSinks
) -> StreamingQuery:
    """Route each row to exactly one sink, preserving rows that a loader would skip or drop.

    A row is invalid unless both timestamps are valid, late if its feed-month is in ``loaded`` when the job starts,
    and accepted otherwise.
    """
    loaded_months_lookup = LookupTable(
        loaded.select(FEED_MONTH_KEY).distinct().withColumn("is_late", F.lit(True)),
        FEED_MONTH_KEY,
    )

    def classify_rows(batch_df: DataFrame) -> DataFrame:
        return loaded_months_lookup.attach(
            with_start_feed_month(with_parsed_times(batch_df)).withColumn(
                "reason", rejection_reason()
            )
        )

    def route_rows(classified_df: DataFrame, write_id: WriteId) -> None:
        is_valid = F.isnull("reason")
        is_late = F.isnotnull("is_late")
        raw_df = classified_df.withColumns(
            {"started_at": F.col("raw_start"), "ended_at": F.col("raw_end")}
        )
        routes.accepted.append(
            with_typed_cells(classified_df.filter(is_valid & ~is_late)), write_id
        )
        routes.late.append(raw_df.filter(is_valid & is_late), write_id)
        routes.invalid.append(raw_df.filter(~is_valid), write_id)

    return landing.start(
        landing.rows(MODERN_ROWS_SCHEMA), route_rows, prepare=classify_rows
    )


def start_ride_upsert(landing: Landing, rides: Table) -> StreamingQuery:
    """Upsert the latest version of each ride into a monthly ``DELIVERED_TRIPS_SCHEMA`` table.

    Incoming versions are compared with the stored one, so a late-arriving older version is ignored.
    """

    def upsert_batch(latest_df: DataFrame, write_id: WriteId) -> None:
        upsert(rides, latest_df, RIDE_KEY, RIDE_VERSION, write_id)

    return landing.start(
        parse_valid_records(landing.rows(MODERN_ROWS_SCHEMA)),
        upsert_batch,
        prepare=newest_versions,
    )
