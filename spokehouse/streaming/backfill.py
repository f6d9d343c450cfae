"""Backfill a streaming job from stored historical data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.session import tune_for_many_files
from spokehouse.streaming.landing import Landing


def land_rows(rows: DataFrame, folder: str) -> None:
    """Append rows to a landing folder as Parquet files."""
    rows.write.mode("append").parquet(folder)


def backfill(
    history_df: DataFrame,
    arrival_order: Column,
    landing: Landing,
    start_query: Callable[[Landing], StreamingQuery],
    *,
    num_chunks: int = 3,
    land: Callable[[DataFrame, str], None] = land_rows,
) -> None:
    """Replay ``history_df`` through a streaming job in roughly equal chunks, ordered by the integer ``arrival_order``.

    The job is started after each chunk has landed and resumes from its checkpoint, as a scheduled run would.
    """
    if landing.interval:
        raise ValueError(
            "a backfill waits for each run to end, so its landing must have no interval"
        )
    arrival_order = F.coalesce(arrival_order, F.lit(0))
    quantiles = [(i + 1) / num_chunks for i in range(num_chunks)]
    boundaries = (
        history_df.agg(F.percentile_approx(arrival_order, quantiles, 100)).first()[0]
        or []
    )[:-1]
    for upper_bound in [*sorted(set(boundaries)), None]:
        land(
            (
                history_df
                if upper_bound is None
                else history_df.filter(arrival_order <= upper_bound)
            ),
            landing.folder,
        )
        with tune_for_many_files(landing.spark):
            start_query(landing).awaitTermination()
        if upper_bound is not None:
            history_df = history_df.filter(arrival_order > upper_bound)
