import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from spokehouse.llm import queries
from spokehouse.llm.gray_index import GrayIndex, gray_rank
from spokehouse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    with_representatives,
)
from spokehouse.session import session_settings
from tests.llm.corpora import DIRTY_DOCUMENTS, table
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def make_clustered_fingerprints(count, centres, max_bit_flips, seed=0):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(centres)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(count)
    )
    return [rng.choice(centres) ^ mask for mask in noise_masks]


def test_gray_rank_inverts_the_gray_code():
    ranks = np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> 1), ranks)


@pytest.mark.parametrize(
    "count, max_distance", [(1, 3), (4, 3), (17, 0), (1500, 3), (1500, 7)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(count, max_distance):
    index = GrayIndex(np.array(make_clustered_fingerprints(count, 3, 5), np.uint64))
    actual_pairs = sorted(
        pair
        for batch in index.links(max_distance)
        for pair in np.transpose(batch).tolist()
    )
    adjacency = (
        np.bitwise_count(index.fingerprints[:, None] ^ index.fingerprints)
        <= max_distance
    )
    assert actual_pairs == np.argwhere(np.tril(adjacency, -1)).tolist()


def test_query_matches_brute_force(spark, corpus_dir, documents):
    sorted_docs = sorted(documents, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_fingerprint(text) for _, text, *_ in sorted_docs]
    expected = [
        dict(
            doc_id=row[0],
            fingerprint=f"{fingerprint:016x}",
            component_id=sorted_docs[root_index][0],
        )
        for row, fingerprint, root_index in zip(
            sorted_docs, fingerprints, reference_components(fingerprints)
        )
    ]
    assert_same_rows(queries.near_copy_groups(spark, corpus_dir), expected)


def test_splitting_oversized_shards_preserves_components(spark):
    chain = [(1 << bits) - 1 for bits in range(0, 64, 3)]
    fingerprints = (
        make_clustered_fingerprints(1200, 1, 6)
        + make_clustered_fingerprints(600, 150, 4, seed=1)
        + chain
        + chain[-1:] * 900
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    members = pa.table({"doc": range(len(signed)), "fingerprint": signed})
    rows = collect_rows(
        with_representatives(
            spark.createDataFrame(members),
            SimHashConfig(shard_size=64, shard_limit=256),
        )
    )
    assert [
        row["leader"] for row in sorted(rows, key=lambda row: row["doc"])
    ] == reference_components(fingerprints)


def test_drop_near_duplicates_shuffles_rows_once_and_preserves_columns(spark):
    docs = spark.createDataFrame(table("documents", DIRTY_DOCUMENTS, clashing=True))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_near_duplicates(docs)
        assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(deduped_df))) == 2
        assert deduped_df.columns == docs.columns and len(collect_rows(deduped_df)) == 5


def test_config_rejects_too_small_shard_limit():
    with pytest.raises(ValueError):
        SimHashConfig(shard_limit=8)
