"""Generalised suffix array and longest common prefixes (LCP) of integer sequences, using only DataFrame operations.

Suffixes are ranked by prefix doubling: the ranks of two adjacent substrings order a substring of twice the length
(Manber and Myers, "Suffix arrays: a new method for on-line string searches", 1993). Only distinct rank tuples are
sorted, so frequent tuples don't skew the sort. The tuple-to-rank tables are retained and traversed in reverse to find
the first mismatch between two suffixes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.sources.scratch import materialise_with_metrics

# End-of-sequence padding. It sorts before every symbol and rank.
_END_SENTINEL = -1

# monotonically_increasing_id() stores the row number within a partition in the lowest 33 bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class SuffixArray:
    """``suffixes`` holds the ``sequence``, ``offset``, ``length``, first ``symbol`` and ``rank`` of every suffix.

    Ranks increase in lexicographic order, with gaps, and equal suffixes share a rank. ``neighbours`` pairs each
    ``rank`` except the first with the ``previous`` rank and the length ``lcp`` of their longest common prefix.
    """

    suffixes: DataFrame
    neighbours: DataFrame


def assign_ordered_ids(
    df: DataFrame, order_by: list[str], id_col: str
) -> tuple[DataFrame, int]:
    """Materialise ``df`` with ids increasing by ``order_by``, which must have no ties. Also return the row count."""
    df = df.orderBy(*order_by).withColumn(id_col, F.monotonically_increasing_id())
    materialised, metrics = materialise_with_metrics(df, count=F.count("*"))
    return materialised, metrics["count"]


def _pair_adjacent_ranks(ranks: DataFrame) -> DataFrame:
    """Pair each rank with its predecessor. Ranks are consecutive except at the sort's partition boundaries."""
    rank = F.col("rank")
    local_pairs = ranks.filter(rank % (1 << _ROW_BITS) > 0).select(
        (rank - 1).alias("previous"), rank
    )
    partition_bounds = ranks.groupBy(F.shiftright(rank, _ROW_BITS)).agg(
        F.min(rank).alias("rank"), F.max(rank).alias("last")
    )
    return local_pairs.union(
        partition_bounds.select(
            F.lag("last").over(Window.orderBy("rank")).alias("previous"), rank
        ).dropna()
    )


def _compute_lcp(
    levels: list[tuple[int, DataFrame]], part_cols: list[str]
) -> DataFrame:
    """Compute LCPs by expanding adjacent ranks, counting equal leading parts and descending into the first mismatch."""
    pairs = _pair_adjacent_ranks(levels[-1][1]).selectExpr(
        "previous", "rank", "previous AS one", "rank AS other", "0L AS lcp"
    )
    mismatch_indices = [
        F.when(F.col("one_parts")[i] != F.col("other_parts")[i], i)
        for i in range(len(part_cols))
    ]
    first_mismatch = F.coalesce(*mismatch_indices, F.lit(0))

    def get_next_join_key(side: str) -> Column:
        # A pair that has reached the end of a suffix gets a unique join key that matches nothing.
        part = F.col(f"{side}_parts")[first_mismatch]
        return (
            F.when(part != _END_SENTINEL, part)
            .otherwise(_END_SENTINEL - F.col("rank"))
            .alias(side)
        )

    for span, ranks in reversed(levels):
        rank_parts = ranks.select("rank", F.array(*part_cols))
        for side in ("one", "other"):
            pairs = pairs.join(rank_parts.toDF(side, f"{side}_parts"), side, "left")
        lcp = F.col("lcp") + first_mismatch.cast("long") * span
        pairs = pairs.select(
            "previous",
            "rank",
            get_next_join_key("one"),
            get_next_join_key("other"),
            lcp.alias("lcp"),
        )
    return pairs.select("previous", "rank", "lcp")


def build_suffix_array(sequences: DataFrame, doublings: int = 2) -> SuffixArray:
    """Build the suffix array from rows with a unique ``sequence`` and a ``symbols`` array of non-negative longs.

    An extra sort costs far more than a wider sort key, so the prefix length is doubled ``doublings`` times per sort.
    Iteration stops when the prefixes cover the longest sequence or the number of distinct ranks stops growing.
    """
    part_cols = [f"part_{i}" for i in range(1 << doublings)]
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    suffixes = sequences.selectExpr(
        "sequence", "size(symbols) AS size", "posexplode(symbols) AS (offset, symbol)"
    )
    suffixes = suffixes.selectExpr(
        "sequence", "offset", "size - offset AS length", "symbol", "symbol AS rank"
    )
    span, levels, previous_rank_count = 1, [], 0
    while True:
        lead_ranks = {
            part: F.lead("rank", i * span, _END_SENTINEL).over(sequence_window)
            for i, part in enumerate(part_cols)
        }
        keyed_suffixes, metrics = materialise_with_metrics(
            suffixes.withColumns(lead_ranks).drop("rank"), longest=F.max("length")
        )
        ranks, rank_count = assign_ordered_ids(
            keyed_suffixes.select(*part_cols).distinct(), part_cols, "rank"
        )
        suffixes = keyed_suffixes.join(ranks, part_cols).drop(*part_cols)
        levels.append((span, ranks))
        span *= len(part_cols)
        if rank_count == previous_rank_count or span >= metrics["longest"]:
            return SuffixArray(suffixes, _compute_lcp(levels, part_cols))
        previous_rank_count = rank_count
