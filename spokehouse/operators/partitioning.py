"""Repartitioning for writes, so that each task writes few months and skewed months are spread across tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.periods import month_index

# About 100 MB of trips in Parquet.
ROWS_PER_TASK = 2_000_000

# The fractional parts of its multiples form a low-discrepancy sequence: any prefix is spread evenly between 0 and 1.
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


def partition_by_month(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Assign each month a range of partitions proportional to its row count. Small adjacent months share a partition.

    Rows are counted per month first, which reads only two columns. Sizing by shuffle bytes would underestimate heavily
    duplicated rows, which compress to almost nothing. Large months are distributed by input split.
    """
    month_counts = dict(df.groupBy(F.zeroifnull(month_index())).count().collect())
    total = sum(month_counts.values())
    if not total:
        return df.limit(0)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total / rows_per_task),
    )
    range_entries, offset = [], 0
    for month, count in sorted(month_counts.items()):
        range_entries.append(
            f"{month}, array({offset * num_partitions / total}D, {count * num_partitions / total}D)"
        )
        offset += count
    partition_range = F.expr(f"map({', '.join(range_entries)})")[month_index()]
    range_fraction = (F.spark_partition_id() + 1) * _GOLDEN_RATIO % 1
    return df.repartitionById(
        num_partitions,
        (partition_range[0] + range_fraction * partition_range[1]).cast("int"),
    )
