"""Weighted mixing of data sources in fixed-size blocks of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output shard samples its slot
count per source from a multinomial distribution. A keyed permutation, different for every epoch, maps a source's n-th
slot to a block index, which is then used to join slots to blocks.

Planning uses only document sizes, and text is moved once, when the output is built. The result depends on the input
rows and the seed, never on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bind_once,
    document_key,
    pack_rows_by_key,
)
from spokehouse.llm.hashing import mix64
from spokehouse.llm.running import with_running_aggregate
from spokehouse.operators.joins import LookupTable
from spokehouse.sources.scratch import materialise_with_metrics

_SHARDS_PER_BATCH = 16
_BATCHES_PER_TASK = 128
_DOCUMENTS_PER_SECTION = 100_000
_MIN_SECTION_BITS = 8
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a mix.

    The mix targets ``total_share`` times the corpus word count, with each source capped at ``max_epochs`` times its own
    word count. A block holds ``block_words`` words, and a shard holds about ``shard_blocks`` blocks.
    """

    total_share: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 512
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``doc`` is the document key, with the id in its ``doc_id`` field.

    ``documents`` lists each ``doc`` with its ``source`` and the word counts ``size``, ``source_size`` and ``target``
    (per source). Each row of ``spans`` maps ``words`` words of a ``doc``, starting at ``first_word``, to word
    ``offset`` of the block at ``shard`` and ``slot``, in a given ``epoch`` of the source. All indexes are zero-based.
    """

    documents: DataFrame
    spans: DataFrame


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin, ordered by source name with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(weights))[source_index % len(weights)])
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count by water-filling: its weight times a common level, up to its cap.

    Sources are ordered by when they reach their caps. Each yields a candidate level at which it and all later sources
    would use up the word budget left by the earlier ones. The common level is the highest candidate.
    """
    weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
        .withColumn("cap", F.sign("weight") * F.col("source_size") * config.max_epochs)
    )
    cap_window = Window.orderBy(F.try_divide("cap", "weight"), "origin")
    preceding_rows = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = config.total_share * F.sum("source_size").over(
        all_rows
    ) - F.zeroifnull(F.sum("cap").over(preceding_rows))
    remaining_weight = F.sum("weight").over(all_rows) - F.zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    level = F.try_divide(remaining_words, remaining_weight)
    sources = sources.withColumns(
        {"level": level, "stream": F.row_number().over(cap_window)}
    )
    target = F.least("cap", F.col("weight") * F.max("level").over(all_rows))
    return sources.select("origin", "stream", "source_size", target.alias("target"))


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materialising the permutation.

    A Feistel network permutes the range up to the next power of four, with cycle walking for out-of-range values.
    """
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes.astype(np.float64))[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - 1
        left = values[pending] >> shift
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(right ^ mix64(keys[pending] + round_index)) & mask
            )
        values[pending] = left << shift | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_source_counts(
    rng: np.random.Generator, quotas: np.ndarray, num_slots: int
) -> np.ndarray:
    """Sample slot counts from a multinomial weighted by remaining block quota, resampling any slots over quota."""
    counts = np.zeros_like(quotas)
    while unassigned := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(unassigned, remaining / remaining.sum()), remaining
        )
    return counts


def _fill_shards(quotas: pa.Table, num_shards: int, config: MixConfig) -> pa.Table:
    """Assign each source's draws ``first`` through ``last`` to the slots of one batch of shards."""
    sources = {
        name: column.to_numpy()
        for name, column in zip(quotas.column_names, quotas.sort_by("stream").columns)
    }
    batch = int(sources["batch"][0])
    rng = np.random.default_rng([config.seed, batch])
    next_draw = sources["first"].copy()
    assignments = []
    for shard in range(num_shards):
        remaining = sources["last"] + 1 - next_draw
        counts = _sample_source_counts(
            rng, remaining, math.ceil(remaining.sum() / (num_shards - shard))
        )
        source_idx = np.repeat(np.arange(len(counts)), counts)
        draws = (
            np.arange(len(source_idx))
            + (next_draw - (np.cumsum(counts) - counts))[source_idx]
        )
        assignments.append(
            (
                np.full(len(source_idx), batch * num_shards + shard),
                rng.permutation(len(source_idx)),
                source_idx,
                draws,
            )
        )
        next_draw += counts
    shard, slot, source_idx, draws = map(np.concatenate, zip(*assignments))

    # A source's partial block comes last in each epoch, and its final draw is truncated to meet the target.
    size = sources["source_size"][source_idx]
    epoch, position = np.divmod(draws, sources["blocks"][source_idx])
    words = np.minimum(
        config.block_words,
        sources["wanted"][source_idx] - epoch * size - position * config.block_words,
    )
    full_blocks = size // config.block_words
    block = position.copy()
    is_full = position < full_blocks
    keys = mix64(sources["key"][source_idx].view(np.uint64) + epoch.astype(np.uint64))
    block[is_full] = permute(position[is_full], full_blocks[is_full], keys[is_full])
    stream = sources["stream"][source_idx]
    return pa.table(
        {
            "shard": shard,
            "slot": slot,
            "stream": stream,
            "epoch": epoch,
            "block": block,
            "room": words,
        }
    )


def _assign_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a block index to every slot, spreading each source's draws evenly across batches of shards."""
    block_words = config.block_words
    sources = (
        sources.withColumn("wanted", F.round("target").cast("long"))
        .filter("wanted > 0")
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn(
            "last_pass",
            F.expr(f"(wanted % source_size + {block_words - 1}) div {block_words}"),
        )
        .withColumn("draws", F.expr("wanted div source_size * blocks + last_pass"))
        .withColumn("key", F.xxhash64("origin", F.lit(config.seed)))
    )
    total_shards = math.ceil(
        (sources.agg(F.sum("draws")).first()[0] or 1) / config.shard_blocks
    )
    num_batches = math.ceil(total_shards / _SHARDS_PER_BATCH)
    shards_per_batch = math.ceil(total_shards / num_batches)
    quotas = (
        sources.repartition("stream")
        .withColumn("parts", F.least("draws", F.lit(num_batches)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "batch",
            F.expr(
                f"(part * {num_batches} div parts + pmod(key, {num_batches})) % {num_batches}"
            ),
        )
        .withColumns(
            {
                "first": F.expr("part * draws div parts"),
                "last": F.expr("(part + 1) * draws div parts - 1"),
            }
        )
        .select(
            "batch", "stream", "key", "source_size", "wanted", "blocks", "first", "last"
        )
    )
    # A few quota rows expand into many slots, so AQE must not coalesce them into one partition.
    num_partitions = max(
        sources.sparkSession.sparkContext.defaultParallelism,
        num_batches // _BATCHES_PER_TASK,
    )
    slots = (
        quotas.repartition(num_partitions, "batch")
        .groupBy("batch")
        .applyInArrow(
            lambda batch: _fill_shards(batch, shards_per_batch, config),
            "shard long, slot long, stream int, epoch long, block long, room long",
        )
    )
    # Force a sort-merge join: Spark estimates the slots' size from the much smaller quotas and would broadcast them.
    return slots.hint("merge")


def _pack_blocks(
    documents: DataFrame, num_documents: int, config: MixConfig
) -> DataFrame:
    """Pack documents into blocks, returning the document spans for each ``stream`` and ``block``."""
    block_words = config.block_words
    section_bits = 64 - max(
        _MIN_SECTION_BITS, (num_documents // _DOCUMENTS_PER_SECTION).bit_length()
    )
    sort_key = F.xxhash64("doc", F.lit(config.seed)).alias("lot")
    shuffled = documents.filter("size > 0").select("stream", "doc", "size", sort_key)
    return (
        with_running_aggregate(
            shuffled,
            "end",
            F.sum,
            F.col("size"),
            ["stream"],
            ["lot", "doc"],
            section_bits,
        )
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start div {block_words}, (end - 1) div {block_words}))"
            ),
        )
        .selectExpr(
            "stream",
            "block",
            "doc",
            f"greatest(start - block * {block_words}, 0) AS offset",
            f"greatest(block * {block_words} - start, 0) AS first_word",
            f"end - block * {block_words} AS stop",
        )
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of documents (``doc_id``, ``text``, ``source``) by the ``weight`` of each ``source``.

    The word budget is allocated by weight. Any share that a source cannot supply within ``max_epochs`` is redistributed
    to the others, also by weight, and each source meets its target to the nearest word. Sampling is without replacement
    within each epoch of a source.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null and empty texts
    have size 0 and appear in no block; long texts span multiple blocks. Rows are deduplicated on all three columns,
    including rows with null ids. Other columns are ignored, and empty input produces an empty mix.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    sizes = docs.select(
        document_key("source"), F.struct("source").alias("origin"), size.alias("size")
    ).distinct()
    sizes, metrics = materialise_with_metrics(sizes, count=F.count("*"))
    sources = LookupTable(_compute_source_targets(sizes, weights, config), ["origin"])
    documents = sources.match(sizes)
    spans = (
        _assign_slots(sources.table, config)
        .join(_pack_blocks(documents, metrics["count"], config), ["stream", "block"])
        .withColumn("words", F.least("stop", "room") - F.col("offset"))
        .filter("words > 0")
        .select("shard", "slot", "offset", "doc", "first_word", "words", "epoch")
    )
    return MixPlan(
        documents.select("doc", "origin.source", "size", "source_size", "target"), spans
    )


def _extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the text of each span, preserving the whitespace after each word."""
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )

    def slice_spans(words: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.array_join(
                F.slice(words, span["first_word"] + 1, span["words"]), ""
            ),
        )

    return bind_once(words_with_whitespace, slice_spans)


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build one row per training block, with ``shard``, ``slot``, ``source``, ``words``, ``doc_ids`` and ``texts``.

    Only a source's last block in each epoch and its final draw can be partial.
    """
    span = F.struct("shard", "slot", "offset", "first_word", "words")
    spans = plan.spans.groupBy("doc").agg(F.collect_list(span).alias("span"))
    parts = F.sort_array(F.collect_list(F.struct("span.offset", "doc_id", "text")))
    return (
        pack_rows_by_key(
            docs.select("doc_id", "text", "source"), document_key("source")
        )
        .join(spans, "doc")
        .select(
            "row.doc_id",
            "row.source",
            "span",
            _extract_span_texts(F.col("row.text"), F.col("span")).alias("text"),
        )
        .select("doc_id", "source", F.inline(F.arrays_zip("span", "text")))
        .groupBy("span.shard", "span.slot", "source")
        .agg(
            F.sum("span.words").alias("words"),
            parts["doc_id"].alias("doc_ids"),
            parts["text"].alias("texts"),
        )
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build one row per document for each epoch that samples it, preserving all input columns.

    If an epoch samples only some of a document's blocks, ``text`` holds just those words, in document order.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("first_word", "words")))
    doc_epochs = (
        plan.spans.repartition("doc")
        .groupBy("doc", "epoch")
        .agg(sorted_spans.alias("spans"), F.sum("words").alias("taken"))
        .join(plan.documents.select("doc", "size"), "doc")
    )
    full_text = F.col("row.text")
    text = F.when(F.col("taken") == F.col("size"), full_text).otherwise(
        F.array_join(_extract_span_texts(full_text, F.col("spans")), "")
    )
    rows = pack_rows_by_key(docs, document_key("source")).join(doc_epochs, "doc")
    return rows.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
