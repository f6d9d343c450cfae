import numpy as np
import pytest

from spokehouse.llm import queries
from spokehouse.llm.boosting import fit_boosted_trees
from spokehouse.llm.definitions import WORD_STATISTICS_SQL
from spokehouse.llm.quality import fit_quality_model, with_quality
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    DIRTY_DOCUMENTS,
    read_input_rows,
    run_sql,
    table,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows


def test_query_matches_reference_sql_and_held_out_labels(spark, data_root, tmp_path):
    labels = read_input_rows(data_root, "labels", "sf0.01")
    train_labels = [label for label in labels if label[0] % 3] + [
        (None, 1),
        (10_000, 0),
        (10_001, None),
        (-5, 1),
    ]
    documents = read_input_rows(data_root, "documents", "sf0.01") + EDGE_CASE_DOCUMENTS
    data_dir = write_corpus(tmp_path, documents=documents, labels=train_labels)
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_verdicts(spark, data_dir))
    }
    expected = run_sql(data_dir, WORD_STATISTICS_SQL)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows_by_id.values()],
        expected,
    )
    assert all(
        row["kept"] == (not row["base_failed"] and row["score"] >= 0.5)
        for row in rows_by_id.values()
    )
    for quality in (0, 1):
        correct = [
            rows_by_id[n]["kept"] == quality
            for n, label, _ in labels
            if n % 3 == 0 and label == quality
        ]
        assert sum(correct) / len(correct) >= 0.9


@pytest.mark.parametrize(
    "labels", [[], [(20_000, 1), (20_000, 1), (20_001, 1)]], ids=["none", "all good"]
)
def test_only_base_rules_reject_without_negative_examples(spark, labels):
    docs = spark.createDataFrame(table("documents", DIRTY_DOCUMENTS, clashing=True))
    rows = collect_rows(
        with_quality(
            docs,
            fit_quality_model(docs, spark.createDataFrame(table("labels", labels))),
        )
    )
    assert len(rows) == len(DIRTY_DOCUMENTS) and all(
        row["kept"] == (row["text"] is not None) for row in rows
    )


@pytest.fixture(scope="module")
def wavy():
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(3000, 3))
    signal = (
        features[:, 0]
        + 0.3 * np.sin(15 * features[:, 0])
        - features[:, 1]
        + (abs(features[:, 2] - 0.5) - 0.25)
    )
    return features, (signal + rng.normal(0, 0.05, len(signal)) > 0).astype(int)


def test_vectorized_scoring_matches_recursive_tree_traversal(wavy):
    features, labels = wavy
    model = fit_boosted_trees(features[:2000], labels[:2000], [0, 0, 0])
    probabilities = model.probabilities(features[2000:])
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.92

    def score_tree(node, row):
        if model.left[node] == node:
            return model.value[node]
        return score_tree(
            model.left[node] + (row[model.feature[node]] > model.threshold[node]), row
        )

    margins = np.array(
        [
            model.bias + sum(score_tree(root, row) for root in model.roots)
            for row in features[2000:2050]
        ]
    )
    assert probabilities[:50] == pytest.approx(1 / (1 + np.exp(-margins)))


def test_monotonic_constraints_hold_on_non_monotonic_labels(wavy):
    def compute_deltas(model, feature_index):
        grid = np.repeat(wavy[0][:40, None], 100, axis=1)
        grid[:, :, feature_index] = np.linspace(-0.1, 1.1, 100)
        return np.diff(model.probabilities(grid.reshape(-1, 3)).reshape(40, 100))

    constrained = fit_boosted_trees(*wavy, [1, -1, 0])
    assert compute_deltas(fit_boosted_trees(*wavy, [0, 0, 0]), 0).min() < -0.01
    assert (
        compute_deltas(constrained, 0).min() > -1e-12
        and compute_deltas(constrained, 1).max() < 1e-12
    )
    assert (
        compute_deltas(constrained, 2).min()
        < -0.01
        < 0.01
        < compute_deltas(constrained, 2).max()
    )
