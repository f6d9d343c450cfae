"""The stored trips table and its four access paths: by period, start time, end time and rider label.

The table is partitioned by month, and ``arrange`` sorts each partition by label and start time. Three helper columns,
hidden from readers, enable partition pruning and data skipping:

* ``start_day`` and ``end_day`` hold the two timestamps as dates, because Spark uses Parquet statistics for dates but
  not for timestamps without a time zone.
* ``displaced`` partitions off the rare rows whose timestamps are far from their partition month. A time-range lookup
  scans those rows as well as the months near its range, so pruning never drops a match.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions import reused
from spokehouse.functions.periods import month_index
from spokehouse.functions.times import timestamp_ntz_literal
from spokehouse.operators.partitioning import ROWS_PER_TASK
from spokehouse.outcomes import log
from spokehouse.schema import (
    BOOLEAN,
    DATE,
    FEED_MONTH_KEY,
    LONG,
    STRING,
    TRIP_COLUMNS,
    TRIPS_SCHEMA,
    struct,
)
from spokehouse.sources.table import Table

# Trips plus lineage columns: the source file and zero-based record index, where known.
TRIPS_WITH_LINEAGE_SCHEMA = struct(TRIPS_SCHEMA, source_file=STRING, row_index=LONG)

# Late rides usually arrive within a quarter. Rows more months than this from their partition month are displaced.
MAX_MONTH_OFFSET = 3


@reused
def _exceeds_month_offset() -> Column:
    start_offset, end_offset = (
        F.abs(month_index(F.year(column), F.month(column)) - month_index())
        for column in ("started_at", "ended_at")
    )
    return F.greatest(start_offset, end_offset, F.lit(0)) > MAX_MONTH_OFFSET


class TripTable(Table):
    """The trips fact table, with no key or constraints. ``read`` includes the lineage columns; ``trips`` omits them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, TRIPS_WITH_LINEAGE_SCHEMA, monthly=True)
        self._partition_columns = ["displaced", "year", "month"]
        self._stored_schema = struct(
            TRIPS_WITH_LINEAGE_SCHEMA, start_day=DATE, end_day=DATE, displaced=BOOLEAN
        )

    def trips(self) -> DataFrame:
        """Return all rows with the sixteen columns of the trips schema."""
        return self._scan().selectExpr(*TRIP_COLUMNS)

    def feed_months(self, months: list[int] | None = None) -> DataFrame:
        """Return the distinct feed-months in the table, optionally filtered by month index."""
        return self.read(months).select(FEED_MONTH_KEY).distinct()

    def holds(self, feed: str, year: int, month: int) -> bool:
        """Return whether the table has any rows for the feed-month."""
        return not self.in_month(year, month).filter(F.col("feed") == feed).isEmpty()

    def in_month(self, year: int, month: int) -> DataFrame:
        """Return the trips in the given month partition."""
        return self._matching((F.col("year") == year) & (F.col("month") == month))

    def started_between(self, since: datetime, until: datetime) -> DataFrame:
        """Return the trips that start in ``[since, until)``, regardless of their partition."""
        return self._between("started_at", "start_day", since, until)

    def ended_between(self, since: datetime, until: datetime) -> DataFrame:
        """Return the trips that end in ``[since, until)``, regardless of their partition."""
        return self._between("ended_at", "end_day", since, until)

    def with_label(self, label: str) -> DataFrame:
        """Return the trips whose rider label exactly matches ``label``."""
        return self._matching(F.col("member_casual") == label)

    def arrange(
        self, rows_per_task: int = ROWS_PER_TASK, *, with_base: bool = True
    ) -> DataFrame:
        """Rewrite the rows added since the last call, range-partitioned and sorted by month, label and start time.

        Returns the rewritten rows. Values are unchanged, and nothing is written if no rows are pending. The base
        dataset is included only if ``with_base`` is set. The input partition id is the last range key, so even heavily
        duplicated rows spread over many tasks instead of causing skew.
        """
        snapshot = self._latest()
        if pending_sources := [
            name
            for name in (snapshot.sources() if with_base else snapshot.batches)
            if name not in snapshot.arranged
        ]:
            df = self._scan(pending_sources)
            sort_columns = ["member_casual", "started_at"]
            num_partitions = max(
                self.spark.sparkContext.defaultParallelism,
                math.ceil(df.count() / rows_per_task),
            )
            df = df.withColumn("split", F.spark_partition_id())
            partitioned_df = df.repartitionByRange(
                num_partitions, *self._partition_columns, *sort_columns, "split"
            ).drop("split")
            self._change(partitioned_df, sources=pending_sources, order=sort_columns)
        return self._scan(
            set(self._latest().arranged).difference(snapshot.arranged)
        ).selectExpr(*TRIP_COLUMNS)

    def maintain(self) -> DataFrame:
        """:meth:`arrange` and return the appended rows, run :meth:`free_replaced`, and warn of orphaned directories."""
        rewritten_df = self.arrange(with_base=False)
        self.free_replaced()
        if orphaned_paths := self.unused_folders():
            log.warning(
                "%d folders of earlier runs are unused and may be cleared, such as %s",
                len(orphaned_paths),
                orphaned_paths[0],
            )
        return rewritten_df

    def _as_stored(self, df: DataFrame) -> DataFrame:
        helper_columns = {
            "start_day": F.to_date("started_at"),
            "end_day": F.to_date("ended_at"),
            "displaced": _exceeds_month_offset(),
        }
        return super()._as_stored(df).withColumns(helper_columns)

    def _matching(self, condition: Column) -> DataFrame:
        return self._scan().filter(condition).selectExpr(*TRIP_COLUMNS)

    def _between(
        self, time_column: str, date_column: str, since: datetime, until: datetime
    ) -> DataFrame:
        first_month, last_month = (
            bound.year * 12 + bound.month - 1 for bound in (since, until)
        )
        partition_filter = F.col("displaced") | month_index().between(
            first_month - MAX_MONTH_OFFSET, last_month + MAX_MONTH_OFFSET
        )
        row_group_filter = F.col(date_column).between(
            timestamp_ntz_literal(since).cast("date"),
            timestamp_ntz_literal(until).cast("date"),
        )
        row_filter = (F.col(time_column) >= timestamp_ntz_literal(since)) & (
            F.col(time_column) < timestamp_ntz_literal(until)
        )
        return self._matching(partition_filter & row_group_filter & row_filter)
