"""A materialised summary of the trips table, refreshed incrementally from new rows.

It has one row per feed-month and stores sums rather than averages, so it needs no separate state to track processed
feed-months and can be rolled up exactly to any coarser grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.times import (
    DEFAULT_DURATION_RANGE,
    DurationRange,
    micros_to_seconds,
)
from spokehouse.schema import DOUBLE, FEED_MONTH_KEY, INT, LONG, STRING, struct
from spokehouse.sources.table import Table

_SUMMARY_SCHEMA = struct(
    feed=STRING,
    year=INT,
    month=INT,
    total_trips=LONG,
    new_trips=LONG,
    band_trips=LONG,
    band_us=DOUBLE,
)


class MonthlySummary:
    """Trip count and average duration per month. Use the same ``duration_range`` for the lifetime of a summary."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        duration_range: DurationRange = DEFAULT_DURATION_RANGE,
    ) -> None:
        self._table = Table(spark, path, _SUMMARY_SCHEMA)
        self._band = duration_range

    def rebuild(self, trips: DataFrame) -> None:
        """Recompute the summary from the full trip history."""
        self._table.replace(self._summarise(trips).withColumn("new_trips", F.lit(0)))

    def refresh(self, incoming_trips: DataFrame) -> None:
        """Append aggregates for the incoming feed-months not yet in the summary. This operation is idempotent."""
        new_months = self._summarise(incoming_trips).join(
            self._table.read(), FEED_MONTH_KEY, "left_anti"
        )
        self._table.append(new_months.withColumn("new_trips", F.col("total_trips")))

    def read(self) -> DataFrame:
        """Return one row per month across all feeds; ``new_trips`` counts the trips added since the last rebuild."""
        return (
            self._table.read()
            .groupBy("year", "month")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("total_trips", "new_trips", "band_trips")
                ),
                micros_to_seconds(
                    F.try_divide(F.sum("band_us"), F.sum("band_trips"))
                ).alias("avg_duration_sec"),
            )
        )

    def _summarise(self, trips: DataFrame) -> DataFrame:
        return (
            trips.withColumn("band_us", self._band.duration_us())
            .groupBy(FEED_MONTH_KEY)
            .agg(
                F.count("*").alias("total_trips"),
                F.count("band_us").alias("band_trips"),
                F.sum("band_us").alias("band_us"),
            )
        )
