"""Exact ranks and quantiles without sorting a whole group in one task."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spokehouse.operators.joins import LookupTable
from spokehouse.sources.scratch import materialise


def _sum_preceding_counts(
    count_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(count_col).over(window) - F.col(count_col)


def with_dense_position(
    df: DataFrame, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the zero-based dense rank of the integer column ``order_col`` within each group.

    A ``dense_rank`` window would shuffle a whole group to one task. Instead, distinct values are packed into 64-bit
    masks, a two-level prefix sum of the bit counts gives each mask's offset, and each row is ranked from its own mask.
    """
    word_index = F.shiftright(order_col, 6)
    bit = F.expr(f"shiftleft(1L, int({order_col} & 63))")
    bitmasks = (
        df.groupBy(group_col, word_index.alias("_word"))
        .agg(F.bit_or(bit).alias("_mask"))
        .withColumns(
            {"present": F.bit_count("_mask"), "section": F.shiftright("_word", 14)}
        )
    )
    section_offsets = (
        bitmasks.groupBy(group_col, "section")
        .agg(F.sum("present").alias("present"))
        .select(
            group_col,
            "section",
            _sum_preceding_counts("present", [group_col], "section").alias(
                "before_section"
            ),
        )
    )
    word_offsets = (
        bitmasks.withColumn(
            "in_section",
            _sum_preceding_counts("present", [group_col, "section"], "_word"),
        )
        .join(section_offsets, [group_col, "section"])
        .select(
            group_col,
            "_word",
            "_mask",
            (F.col("before_section") + F.col("in_section")).alias("_before"),
        )
    )
    lower_bits = F.expr(f"_mask & ~shiftleft(-1L, int({order_col} & 63))")
    joined_df = LookupTable(word_offsets, [group_col, "_word"]).attach(
        df.withColumn("_word", word_index)
    )
    return joined_df.withColumn(
        output_col, F.col("_before") + F.bit_count(lower_bits)
    ).drop("_word", "_mask", "_before")


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    percentiles: dict[str, int],
    bucket_width: float,
) -> DataFrame:
    """Return each group's ``row_count`` n and, for each p in ``percentiles``, the value at rank ceil(n * p / 100).

    The first pass builds a histogram to find the bucket containing each rank. The second shuffles and sorts only the
    values in those buckets. Rows with a null value or group key are excluded.
    """
    values = (
        df.select(*group_cols, value_col)
        .dropna()
        .withColumn("bucket", F.floor(F.col(value_col) / bucket_width))
    )
    buckets = values.groupBy(*group_cols, "bucket").agg(F.count("*").alias("rows"))
    buckets = buckets.withColumns(
        {
            "before": _sum_preceding_counts("rows", group_cols, "bucket"),
            "row_count": F.sum("rows").over(Window.partitionBy(group_cols)),
        }
    )

    def contains_percentile(percentile: int) -> Column:
        rank = F.expr(f"(row_count * {int(percentile)} + 99) div 100")
        return (F.col("before") < rank) & (rank <= F.col("before") + F.col("rows"))

    target_buckets = buckets.filter(
        F.array_contains(F.array(*map(contains_percentile, percentiles.values())), True)
    ).drop("rows")
    candidates = LookupTable(target_buckets, [*group_cols, "bucket"]).match(values)
    candidates = candidates.groupBy(*target_buckets.columns, value_col).agg(
        F.count("*").alias("rows")
    )
    candidates = candidates.withColumn(
        "before",
        F.col("before")
        + _sum_preceding_counts("rows", [*group_cols, "bucket"], value_col),
    )
    aggs = [
        F.max(F.when(contains_percentile(p), F.col(value_col))).alias(name)
        for name, p in percentiles.items()
    ]
    return candidates.groupBy(*group_cols, "row_count").agg(*aggs)


def collect_rows_at_positions(
    df: DataFrame, order_col: str, positions: Sequence[int]
) -> list[Row]:
    """Collect the rows at a few zero-based ``positions`` when ordered by the unique column ``order_col``.

    The data is range-partitioned, and only partitions containing a requested position are sorted.
    """
    partitioned_df = materialise(
        df.repartitionByRange(order_col).withColumn("_range", F.spark_partition_id())
    )
    partition_counts = sorted(partitioned_df.groupBy("_range").count().collect())
    offsets = [0, *accumulate(size for _, size in partition_counts)]
    locations = []
    for position in positions:
        index = bisect_right(offsets, position) - 1
        locations.append(
            (partition_counts[index]["_range"], position - offsets[index] + 1)
        )
    candidates = (
        partitioned_df.filter(
            F.col("_range").isin([partition_id for partition_id, _ in locations])
        )
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy("_range").orderBy(order_col)),
        )
        .filter(F.col("_place").isin([row_number for _, row_number in locations]))
        .select("_range", "_place", F.struct(*df.columns))
    )
    rows_by_location = {
        (partition_id, row_number): row
        for partition_id, row_number, row in candidates.collect()
    }
    return [rows_by_location[location] for location in locations]
