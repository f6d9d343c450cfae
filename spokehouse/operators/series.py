"""Per-key time series operators. Each key has one row per day or month, so the date range bounds every window."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Split scores within this fraction of the total sum of squares count as ties, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12


def fill_gaps(
    counts: DataFrame, key_col: str, step_col: str, value_col: str
) -> DataFrame:
    """Add a row with ``value_col`` 0 for every integer ``step_col`` missing between a key's first and last step."""
    next_step = F.lead(step_col).over(Window.partitionBy(key_col).orderBy(step_col))
    spans = counts.withColumn(
        "span", F.sequence(step_col, F.coalesce(next_step - 1, step_col))
    )
    steps = spans.select(
        key_col, value_col, F.posexplode("span").alias("offset", step_col)
    )
    return steps.select(
        key_col,
        step_col,
        F.when(F.col("offset") == 0, F.col(value_col)).otherwise(0).alias(value_col),
    )


def _find_change_points(values: np.ndarray, min_length: int) -> list[int]:
    """Return the start indexes of the second and third segments.

    Maximises the between-segment sum of squares, which is equivalent to minimising the within-segment squared error.
    """
    count = len(values)
    centred = values - values.mean()
    prefix_sums = np.concatenate([[0.0], np.cumsum(centred)])

    def score_splits(first: int) -> np.ndarray:
        second = np.arange(first + min_length, count - min_length + 1)
        middle_sum = prefix_sums[second] - prefix_sums[first]
        tail_sum = prefix_sums[count] - prefix_sums[second]
        return (
            prefix_sums[first] ** 2 / first
            + middle_sum**2 / (second - first)
            + tail_sum**2 / (count - second)
        )

    best_scores = np.array(
        [
            score_splits(first).max()
            for first in range(min_length, count - 2 * min_length + 1)
        ]
    )
    threshold = best_scores.max() - _TIE_TOLERANCE * (centred @ centred)
    first = min_length + int(np.argmax(best_scores >= threshold))
    return [
        first,
        first + min_length + int(np.argmax(score_splits(first) >= threshold)),
    ]


def split_into_three_segments(
    series: DataFrame, key_col: str, step_col: str, value_col: str, min_length: int
) -> DataFrame:
    """Split each key's series into three consecutive segments, minimising squared error around the segment means.

    Returns ``key_col``, ``step_col``, ``value_col`` and the segment number ``run`` (1 to 3). Ties go to the earliest
    change points. Keys with too few points for three segments of ``min_length`` are excluded.
    """

    @F.pandas_udf("array<int>")
    def change_points_udf(batch: pd.Series) -> pd.Series:
        return batch.map(lambda values: _find_change_points(values, min_length))

    points = (
        series.groupBy(key_col)
        .agg(
            F.sort_array(F.collect_list(F.struct(step_col, value_col))).alias("points")
        )
        .where(F.size("points") >= 3 * min_length)
        .withColumn("cuts", change_points_udf(F.col("points")[value_col]))
        .select(key_col, "cuts", F.posexplode("points").alias("position", "point"))
    )
    segment_index = F.size(
        F.filter("cuts", lambda change_point: change_point <= F.col("position"))
    )
    return points.select(key_col, "point.*", (segment_index + 1).alias("run"))
