"""Approximate nearest neighbour search by cosine similarity, using LSH collision counting.

Each hash function is a random projection, and its table holds the vectors sorted by projected value. A query's bucket
is a window centred on its own projection, so increasing the radius widens the windows without rehashing. Vectors that
fall in enough windows become candidates and are scored exactly (Huang et al., "Query-aware locality-sensitive hashing
for approximate nearest neighbor search", 2015).

Vectors are hash-partitioned into shards and queries into blocks by id, so identical vectors do not cause skew. Each
task indexes one shard and searches it for one block of queries, and the results are merged across shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The maximum distance between two unit vectors.
_UNIT_SPHERE_DIAMETER = 2.0
# Each sorted array is split into at most this many equal-sized pages, so that a page index fits in a byte.
_PAGES_PER_PROJECTION = 255
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class LshConfig:
    """Settings for LSH collision counting. Radii are Euclidean distances between L2-normalised vectors.

    A window extends ``window`` times the radius to either side of the query. The radius starts at ``first_radius`` and
    grows by a factor of ``growth``. ``miss_rate`` is the false negative probability for a vector exactly at the radius.
    """

    projections: int = 128
    window: float = 1.15
    first_radius: float = 0.25
    growth: float = 1.4
    miss_rate: float = 0.05
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The collision count at which a vector becomes a candidate for exact scoring."""
        probability = 2 * NormalDist().cdf(self.window) - 1
        distribution = NormalDist(
            self.projections * probability,
            math.sqrt(self.projections * probability * (1 - probability)),
        )
        return max(1, math.floor(distribution.inv_cdf(self.miss_rate)))

    def directions(self, dimension: int) -> np.ndarray:
        """Generate standard normal projection vectors, orthogonalised in groups to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        width = min(dimension, self.projections)
        bases = [
            np.linalg.qr(rng.normal(size=(dimension, width)))[0].T
            for _ in range(0, self.projections, width)
        ]
        return np.concatenate(bases)[: self.projections] * np.sqrt(
            rng.chisquare(dimension, (self.projections, 1))
        )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


class BruteForceIndex:
    """An exhaustive search index over vectors of the same dimension and their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.lengths = _l2_norms(vectors)
        self._units = (vectors / self.lengths[:, None]).astype(np.float32)
        self._rounding = 2 * (vectors.shape[1] + 2) * np.finfo(np.float32).eps
        self._repeated_ids = len(ids) - len(np.unique(ids))

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k row indexes and cosine similarities, nearest first, excluding ``query_id``."""
        return self.verify(np.flatnonzero(self.ids != query_id), query, k)

    def verify(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k candidate rows, deduplicated by id, and their exact cosine similarities."""
        query_norm = _l2_norms(query)
        shortlist_size = k + self._repeated_ids
        if len(rows) > shortlist_size:
            # Prefilter in float32, dropping rows that fall below the cutoff by more than the rounding error bound.
            approx_scores = self._units.take(rows, axis=0) @ (
                query / query_norm
            ).astype(np.float32)
            rows = rows[
                approx_scores
                >= np.partition(approx_scores, -shortlist_size)[-shortlist_size]
                - self._rounding
            ]
        # Unlike a matrix product, this rounds every row the same way, so identical vectors tie exactly.
        scores = (self.vectors[rows] * query).sum(axis=1) / (
            self.lengths[rows] * query_norm
        )
        order = np.lexsort((self.ids[rows], -scores))
        top_k = order[
            np.sort(np.unique(self.ids[rows[order]], return_index=True)[1])[:k]
        ]
        return rows[top_k], scores[top_k]


class LshIndex(BruteForceIndex):
    """An LSH index over a shard, with one sorted array per projection. A window includes every page it overlaps."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, hashing: LshConfig
    ) -> None:
        super().__init__(ids, vectors)
        self.hashing = hashing
        self.threshold = hashing.threshold
        self.directions = hashing.directions(vectors.shape[1])
        projected = self.directions @ (vectors / self.lengths[:, None]).T
        order = np.argsort(projected, axis=1)

        page_rows = math.ceil(len(ids) / _PAGES_PER_PROJECTION)
        starts = np.arange(0, len(ids), page_rows)
        self._page_of = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self._page_of, order, np.arange(len(ids)) // page_rows, axis=1
        )
        self._inside = np.empty_like(self._page_of)

        # Concatenate the arrays with key offsets that no window can span, so one binary search covers them all.
        spacing = 2 * (
            _l2_norms(self.directions).max() + hashing.window * _UNIT_SPHERE_DIAMETER
        )
        self._offsets = spacing * np.arange(hashing.projections)
        self._pages_before = len(starts) * np.arange(hashing.projections)
        keys = np.take_along_axis(projected, order, axis=1) + self._offsets[:, None]
        self._first_keys = keys[:, starts].ravel()
        self._last_keys = np.maximum.reduceat(keys, starts, axis=1).ravel()

    def collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Count how many of the windows around a query's projections contain each vector."""
        first_page = self._last_keys.searchsorted(centres + self._offsets - half_width)
        num_pages = (
            self._first_keys.searchsorted(centres + self._offsets + half_width, "right")
            - first_page
        )
        # Page indexes before the window wrap around in uint8, so one comparison checks both bounds.
        np.subtract(
            self._page_of,
            (first_page - self._pages_before).astype(np.uint8)[:, None],
            out=self._inside,
        )
        np.less(
            self._inside,
            num_pages.astype(np.uint8)[:, None],
            out=self._inside.view(bool),
        )
        return self._inside.sum(axis=0, dtype=np.min_scalar_type(len(centres)))

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the search radius until it contains k verified neighbours."""
        centres = self.directions @ (query / _l2_norms(query))
        unverified = self.ids != query_id
        top_k = np.empty(0, np.int64)
        radius = min(self.hashing.first_radius, _UNIT_SPHERE_DIAMETER)
        while True:
            collisions = self.collisions(centres, self.hashing.window * radius)

            # Verify the top k by collision count early, since their distances keep the next radius from overshooting.
            top_k_cutoff = int(np.sort(collisions, kind="stable")[-k - 1 :][0])
            is_candidate = collisions >= min(
                top_k_cutoff, self.threshold if radius < _UNIT_SPHERE_DIAMETER else 0
            )
            top_k, scores = self.verify(
                np.concatenate([top_k, np.flatnonzero(is_candidate & unverified)]),
                query,
                k,
            )
            unverified &= ~is_candidate
            kth_distance = (
                math.sqrt(2 - 2 * min(1, max(-1, scores[-1])))
                if len(top_k) == k
                else _UNIT_SPHERE_DIAMETER
            )
            if kth_distance <= radius:
                return top_k, scores
            radius = min(radius * self.hashing.growth, kth_distance)


def _group_by_dimension(
    table: pa.Table,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Yield the ids and vectors for each dimension.

    Vectors are scaled by powers of two, which prevents overflow without changing cosine similarities.
    """
    dimensions = pc.list_value_length(table["embedding"])
    for dimension in pc.unique(dimensions).to_pylist():
        group = table.filter(pc.equal(dimensions, dimension))
        vectors = (
            pc.list_flatten(group["embedding"])
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        yield dimension, (group["vec_id"].to_numpy(), np.ldexp(vectors, -exponents))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    build_index: Callable[[np.ndarray, np.ndarray], BruteForceIndex],
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        vectors_by_dimension = dict(_group_by_dimension(shard))
        batches = []
        for dimension, query_group in _group_by_dimension(block):
            if dimension in vectors_by_dimension:
                index = build_index(*vectors_by_dimension[dimension])
                for query_id, query in zip(*query_group):
                    rows, scores = index.search(query_id, query, k)
                    batches.append(
                        pa.record_batch(
                            [np.full(len(rows), query_id), index.ids[rows], scores],
                            _RESULT_SCHEMA,
                        )
                    )
        return pa.Table.from_batches(batches, _RESULT_SCHEMA).combine_chunks()

    def hash_partition_id(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")

    def explode_partition_ids(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    num_shards = vectors.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1
    vector_shards = _filter_valid_vectors(vectors).select(
        "*",
        hash_partition_id(num_shards).alias("shard"),
        explode_partition_ids(num_blocks).alias("block"),
    )
    query_blocks = _filter_valid_vectors(queries).select(
        "*",
        explode_partition_ids(num_shards).alias("shard"),
        hash_partition_id(num_blocks).alias("block"),
    )
    cogrouped = vector_shards.groupBy("shard", "block").cogroup(
        query_blocks.toDF(*query_blocks.columns).groupBy("shard", "block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.dense_rank().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
        .distinct()
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    hashing: LshConfig = LshConfig(),
    shard_rows: int = 8192,
    block_rows: int = 16384,
) -> DataFrame:
    """Return each query's approximate k nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The score is the exact
    cosine similarity in double precision, with ties broken by the smaller id. Each query is compared with vectors that
    have the same dimension and a different id, and all of them are returned if there are fewer than k. Rows with a null
    id are skipped, as are vectors that are null, empty, all zero or contain a null or non-finite value. Duplicate rows
    count once, and different queries with the same id share one result list. If either input is empty, so is the result.
    """
    return _search_shards(
        vectors,
        queries,
        k,
        lambda *shard: LshIndex(*shard, hashing),
        shard_rows,
        block_rows,
    )


def compute_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_rows: int = 8192,
) -> float:
    """Compute recall@k of search results against brute-force ground truth. Return 1 if there are no true neighbours."""
    ground_truth = _search_shards(
        vectors, queries, k, BruteForceIndex, shard_rows, shard_rows
    )
    hits = results.select("query_id", "vec_id", F.lit(1).alias("hit"))
    num_expected, num_hits = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.count("*"), F.count("hit"))
        .first()
    )
    return num_hits / num_expected if num_expected else 1.0
