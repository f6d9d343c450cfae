import math

import numpy as np
import pytest

from spokehouse.llm import queries
from spokehouse.llm.neighbours import (
    LshIndex,
    BruteForceIndex,
    LshConfig,
    find_nearest_neighbours,
    compute_recall,
)
from tests.llm.corpora import read_input_rows, table, write_corpus
from tests.support import collect_rows


def collect_neighbour_lists(result):
    neighbours = {}
    for row in sorted(collect_rows(result), key=lambda row: row["rank"]):
        neighbours.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(neighbours[row["query_id"]])
    return neighbours


def brute_force_recall(neighbours, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, top_k in neighbours.items():
        cosines = unit_vectors @ unit_vectors[query]
        ids, scores = zip(*top_k)
        assert scores == pytest.approx(cosines[list(ids)], abs=1e-12) and list(
            scores
        ) == sorted(scores, reverse=True)
        assert query not in ids and len(ids) == 5
        hits += len(set(ids) & set(np.argsort(-cosines)[1:6]))
    return hits / (5 * len(neighbours))


def test_query_meets_recall_target(spark, data_root):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(read_input_rows(data_root, "embeddings", "sf0.1"))
        ]
    )
    neighbours = collect_neighbour_lists(
        queries.nearest_embeddings(spark, f"{data_root}/sf0.1")
    )
    assert sorted(neighbours) == list(range(0, len(vectors), 50))
    assert brute_force_recall(neighbours, vectors) >= 0.9


def test_reported_recall_matches_brute_force_across_shards_and_blocks(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(900, 24)).astype(np.float32).astype(float)
    )
    embeddings_df = spark.createDataFrame(
        table("embeddings", enumerate(vectors.tolist()))
    )
    queries_df = embeddings_df.filter("vec_id < 60")
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        queries_df,
        hashing=LshConfig(miss_rate=0.3),
        shard_rows=400,
        block_rows=25,
    )
    assert (
        compute_recall(neighbours_df, embeddings_df, queries_df)
        == brute_force_recall(collect_neighbour_lists(neighbours_df), vectors)
        >= 0.9
    )


@pytest.mark.parametrize("dimension", [3, 64, 300])
def test_lsh_prunes_most_comparisons(dimension, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, dimension)).repeat(50, axis=0) + rng.normal(
        0, 0.3, (2000, dimension)
    )
    index = LshIndex(np.arange(2000), vectors, LshConfig())
    candidate_counts = []
    verify = index.verify
    monkeypatch.setattr(
        index,
        "verify",
        lambda rows, *args: candidate_counts.append(len(rows)) or verify(rows, *args),
    )
    neighbours = {
        query: list(zip(*index.search(query, vectors[query], 5)))
        for query in range(0, 2000, 50)
    }
    assert brute_force_recall(neighbours, vectors) >= 0.9
    assert sum(candidate_counts) < 0.1 * len(neighbours) * len(vectors)


@pytest.mark.parametrize(
    ("size", "projections"), [(1, 128), (255, 128), (256, 300), (3000, 128)]
)
def test_paged_collisions_have_no_false_negatives_and_few_false_positives(
    size, projections
):
    vectors = np.random.default_rng(3).normal(size=(size + 1, 16))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index = LshIndex(np.arange(size), vectors[1:], LshConfig(projections=projections))
    projected_distances = np.abs(
        (unit_vectors[1:] - unit_vectors[0]) @ index.directions.T
    )
    for radius in (0.001, 0.3, 2.3):
        extra_collisions = index.collisions(
            index.directions @ unit_vectors[0], radius
        ) - (projected_distances <= radius).sum(axis=1)
        assert extra_collisions.min() >= 0 and extra_collisions.mean() <= (
            0.01 * projections if size > 255 else 0
        )


def test_verification_resolves_differences_below_float32_precision():
    rng = np.random.default_rng(4)
    query, centre = rng.normal(size=(2, 64))
    vectors = (centre + rng.normal(0, 1e-7, (300, 64))).repeat(2, axis=0)
    cosines = vectors[::2] @ query / np.linalg.norm(vectors[::2], axis=1)
    for index in BruteForceIndex(np.arange(300), vectors[::2]), BruteForceIndex(
        np.arange(300).repeat(2), vectors
    ):
        assert (
            index.ids[index.search(-1, query, 5)[0]].tolist()
            == np.argsort(-cosines)[:5].tolist()
        )


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark, tmp_path):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    rows = [(50 * (n + 4), vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1, 0])
    ]
    rows += [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [3e38, 0]),
        (3, [3e38, 0]),
        *((n, [1, 1]) for n in range(30, 10, -1)),
    ]
    rows += [(50, [1, 0, 0]), (51, [-1e-40, 0, 0]), (100, [1, 2, 3, 4])]
    assert collect_neighbour_lists(
        queries.nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows))
    ) == {
        0: [(3, 1.0), *((n, pytest.approx(math.sqrt(0.5))) for n in range(11, 15))],
        50: [(51, -1.0)],
    }
