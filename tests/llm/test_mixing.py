from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from spokehouse.llm import queries
from spokehouse.llm.mixing import (
    MixPlan,
    MixConfig,
    build_mixed_blocks,
    build_mixed_documents,
    permute,
    plan_mix,
)
from spokehouse.sources.scratch import materialise
from tests.llm.corpora import table
from tests.support import assert_same_rows, collect_rows


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in weights
            if scale * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_a_permutation(size):
    orders = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 99)
    ]
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert size < 16 or orders[0] != orders[1] != sorted(orders[1])


def test_query_meets_per_source_targets(spark, corpus_dir, documents):
    distinct = {(doc_id, text, source) for doc_id, text, _, source, *_ in documents}
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in distinct:
        sizes[source] += count_words(text)
    targets = reference_targets(sizes)

    rows = collect_rows(queries.source_mix(spark, corpus_dir))
    expected_sizes = Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in distinct
    )
    assert Counter((row["doc_id"], row["size"]) for row in rows) == expected_sizes
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        epochs = row["target"] / row["source_size"]
        assert (
            np.floor(epochs) * row["size"]
            <= row["taken"]
            <= np.ceil(epochs) * row["size"]
            <= 2 * row["size"]
        )
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_blocks_are_full_interleaved_and_independent_of_partitioning(spark):
    rows = [
        (n, " ".join(f"{n}.{word}" for word in range(n % 23)), None, "aaabbc"[n % 6])
        for n in range(600)
    ]
    docs = spark.createDataFrame(table("documents", rows, clashing=True))
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 3.0), ("unused", 1.0)], "source string, weight double"
    )
    config = MixConfig(total_share=0.8, max_epochs=3, block_words=8, shard_blocks=20)
    mix = plan_mix(docs, weights, config)
    mix = MixPlan(mix.documents, materialise(mix.spans))
    assert_same_rows(mix.spans, plan_mix(docs.repartition(5), weights, config).spans)

    blocks = collect_rows(build_mixed_blocks(docs, mix))
    shard_sizes = Counter(block["shard"] for block in blocks)
    assert (
        len(shard_sizes) > 16
        and max(shard_sizes.values()) <= 21
        and sorted(shard_sizes) == list(range(len(shard_sizes)))
    )
    expected_slots = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((block["shard"], block["slot"]) for block in blocks) == expected_slots
    assert sum(block["words"] != 8 for block in blocks) <= 3
    assert all(
        block["words"] == count_words(" ".join(block["texts"])) for block in blocks
    )
    source_a_counts = Counter(
        block["shard"] for block in blocks if block["source"] == "a"
    )
    assert len(
        set(source_a_counts.values())
    ) > 2 and source_a_counts.total() == pytest.approx(len(blocks) / 4, abs=2)

    word_counts = Counter(
        word for block in blocks for text in block["texts"] for word in text.split()
    )
    assert word_counts == Counter(
        word
        for row in collect_rows(build_mixed_documents(docs, mix))
        for word in row["text"].split()
    )
    occurrences_by_source = {
        (rows[int(word.split(".")[0])][3], count) for word, count in word_counts.items()
    }
    assert occurrences_by_source == {("a", 1), ("b", 1), ("b", 2)}
