"""Near-duplicate detection using SimHash fingerprints of word shingles.

Fingerprints are deduplicated first, so exact duplicates add no further cost. They are then assigned to shards of
bounded size such that any two within the maximum Hamming distance share a shard. Each task searches its shard with a
Gray-order index and emits only a spanning forest of the matches rather than every pair.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import map_text_batches, iter_text_chunks
from spokehouse.llm.corpus import document_key, pack_rows_by_key
from spokehouse.llm.gray_index import GrayIndex
from spokehouse.operators.components import (
    connected_components,
    find_min_reachable_nodes,
)
from spokehouse.operators.joins import LookupTable
from spokehouse.sources.scratch import materialise, materialise_with_metrics

_HASH_SEED = 42
_MIN_SHARDS = 8


@dataclass(frozen=True)
class SimHashConfig:
    """Shingles have ``shingle_words`` words, and fingerprints match if they differ in at most ``max_distance`` bits.

    Shards target ``shard_size`` fingerprints and are split again above ``shard_limit``. Neither affects results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = 4096
    shard_limit: int = 65536

    def __post_init__(self) -> None:
        # Without these bounds, a dense cluster could be replicated into new shards faster than it is split.
        if not 0 <= self.max_distance <= 7 or self.shard_limit < 4 ** (
            self.max_distance + 1
        ):
            raise ValueError(
                "max_distance must be from 0 to 7, and shard_limit at least 4 ** (max_distance + 1)"
            )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in iter_text_chunks(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(digests) // 8
    if words and not n_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), _HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in more than half of the XXH64 shingle hashes.

    ASCII letters are lowercased first. A text with too few words is one shingle, and null or blank text gives zero.
    """

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.array(
                [_compute_fingerprint(text, shingle_words) for text in texts], np.uint64
            ).view(np.int64)
        )

    return map_text_batches(text, fingerprint_batch, "long")


def _split_shards(
    fingerprints: DataFrame, level: int, config: SimHashConfig
) -> DataFrame:
    """Split each ``shard`` of ``size`` fingerprints into smaller shards without losing any matching pair.

    The bits are split into ``max_distance + 1`` bands, so matching fingerprints agree on at least one band. Each is
    assigned to one new shard per band, by hashing that band's bits. Each level uses a different bit permutation.
    """
    bits = random.Random(level).sample(range(64), 64)
    n_bands = config.max_distance + 1
    band_masks = np.array(
        [sum(1 << bit for bit in bits[band::n_bands]) for band in range(n_bands)],
        np.uint64,
    ).view(np.int64)
    fanout = F.greatest(F.lit(_MIN_SHARDS), F.ceil(F.col("size") / config.shard_size))
    shard_ids = [
        F.xxhash64(
            "shard",
            F.lit(mask),
            F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), fanout),
        )
        for mask in band_masks.tolist()
    ]
    return fingerprints.select(
        F.explode(F.array(*shard_ids)).alias("shard"), "fingerprint"
    )


def _assign_shards(
    fingerprints: DataFrame, n_fingerprints: int, config: SimHashConfig
) -> DataFrame:
    pending = fingerprints.select(
        "fingerprint", F.lit(0).alias("shard"), F.lit(n_fingerprints).alias("size")
    )
    completed = []
    for level in count():
        assignments = _split_shards(pending, level, config)
        shard_sizes = assignments.groupBy("shard").agg(F.count("*").alias("size"))
        oversized_shards = LookupTable(
            shard_sizes.filter(F.col("size") > config.shard_limit), ["shard"]
        )
        completed.append(oversized_shards.exclude(assignments))
        if not oversized_shards.row_count:
            return reduce(DataFrame.unionByName, completed)
        pending = materialise(oversized_shards.match(assignments))


def with_representatives(
    doc_fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``leader``, the smallest doc in each connected component, to materialised ``doc``, ``fingerprint`` rows."""

    def find_spanning_edges(shard: pa.Table) -> pa.Table:
        index = GrayIndex(shard["fingerprint"].to_numpy().view(np.uint64))
        signed_fingerprints = index.fingerprints.view(np.int64)
        roots = np.arange(len(signed_fingerprints))
        for src, dst in index.links(config.max_distance):
            roots = find_min_reachable_nodes(roots[src], roots[dst], len(roots))[roots]
        is_non_root = signed_fingerprints[roots] != signed_fingerprints
        return pa.table(
            {
                "a": signed_fingerprints[roots[is_non_root]],
                "b": signed_fingerprints[is_non_root],
            }
        )

    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc").alias("first"), F.count("*").alias("copies")
    )
    distinct_fingerprints, metrics = materialise_with_metrics(
        distinct_fingerprints, size=F.count("*")
    )
    shards = _assign_shards(distinct_fingerprints, metrics["size"], config)
    edges = materialise(
        shards.groupBy("shard").applyInArrow(find_spanning_edges, "a long, b long")
    )

    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicate_groups = materialise(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = LookupTable(
        duplicate_groups.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    fingerprint_lookup = LookupTable(
        representatives.match(duplicate_groups).select("fingerprint", "leader"),
        ["fingerprint"],
    )
    return fingerprint_lookup.attach(doc_fingerprints).withColumn(
        "leader", F.coalesce("leader", "doc")
    )


def _cluster_documents(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    doc_fingerprints = docs.select(
        document_key(),
        simhash_fingerprint("text", config.shingle_words).alias("fingerprint"),
    )
    return with_representatives(materialise(doc_fingerprints), config)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, :func:`simhash_fingerprint` and ``component_id`` for each row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the connected component, and is null only if none of its documents has an
    id. Texts are not truncated; null and empty ones have fingerprint zero and match like any other. Duplicate rows
    each get the same result, other columns are ignored, and empty input returns no rows.
    """
    clustered = _cluster_documents(docs, config)
    return clustered.select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, from each group in :func:`find_near_duplicate_groups`."""
    duplicates = (
        _cluster_documents(docs, config)
        .filter(F.col("doc") != F.col("leader"))
        .select("doc")
        .distinct()
    )
    return (
        pack_rows_by_key(docs, document_key())
        .join(duplicates, "doc", "left_anti")
        .select("row.*")
    )
