"""Running sums, minima and maxima over groups too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINERS = {
    F.sum: lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    F.min: F.least,
    F.max: F.greatest,
}


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    bucket_bits: int,
) -> DataFrame:
    """Add ``output_col``: the running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` per group, current row included.

    The first ``order_by`` column must be an integer. Rows that differ only in its lowest ``bucket_bits`` bits share a
    bucket. Buckets are sorted independently, and only their aggregates propagate across a group. ``df`` is read twice.
    """
    bucket_keys = [*group_by, "_section"]
    df = df.withColumns(
        {"_section": F.shiftright(order_by[0], bucket_bits), output_col: value}
    )
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_aggregates = (
        df.groupBy(*bucket_keys)
        .agg(agg_func(output_col).alias(output_col))
        .select(
            *bucket_keys, agg_func(output_col).over(preceding_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        df.withColumn(output_col, agg_func(output_col).over(running_window))
        .join(prefix_aggregates, bucket_keys, "left")
        .withColumn(
            output_col, _COMBINERS[agg_func](F.col(output_col), F.col("_carried"))
        )
        .drop("_section", "_carried")
    )
