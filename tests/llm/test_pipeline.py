import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spokehouse.llm import queries
from spokehouse.llm.bpe import Codec
from spokehouse.llm.corpus import DOCUMENT_COLUMNS
from spokehouse.sources import paths
from tests.llm.corpora import CONFLICTING_COLUMNS, write_corpus
from tests.llm.test_bpe import build_tiktoken_encoding
from tests.llm.test_line_dedup import reference_dedup
from tests.llm.test_mixing import reference_targets, count_words
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.support import collect_rows


@pytest.fixture(scope="module")
def flow(spark, corpus_dir):
    """Capture each stage's input and output rows in one run, adding conflicting column names to every stage's input."""
    snapshots = []

    def capture_input(stage):
        def run(spark, docs, data_dir):
            snapshots.append(collect_rows(docs))
            return stage(
                spark,
                docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, docs["lang"])),
                data_dir,
            )

        return run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        snapshots.append(collect_rows(corpus_pipeline.run(spark, corpus_dir)))
    assert all(tuple(rows[0]) == DOCUMENT_COLUMNS for rows in snapshots[1:-1])
    return {
        name: snapshots[n : n + 2] for n, (name, _) in enumerate(corpus_pipeline.STAGES)
    }


def texts_of(rows):
    return [(row["doc_id"], row["text"]) for row in rows]


def test_language_id_stage_drops_only_unidentified_documents(flow):
    inputs, outputs = (Counter(texts_of(rows)) for rows in flow["language_id"])
    assert outputs < inputs and all(row["lang"] for row in flow["language_id"][1])
    assert all(any(map(str.isalpha, text)) for _, text in outputs)
    assert all(count_words(text) < 20 for _, text in inputs - outputs)


def test_line_dedup_stage_removes_duplicate_lines_and_empty_documents(flow):
    inputs, outputs = map(texts_of, flow["line_dedup"])
    deduped = reference_dedup(inputs)
    assert Counter(outputs) == Counter(
        (row[0], deduped[row][0]) for row in inputs if count_words(deduped[row][0])
    )
    assert len(outputs) < len(inputs) and all(
        row["n_chars"] == len(row["text"]) for row in flow["line_dedup"][1]
    )


def test_near_dedup_stage_keeps_one_row_per_group(flow):
    inputs, outputs = map(texts_of, flow["simhash_near_dedup"])
    inputs.sort(key=lambda row: (row[0] is None, row[0]))
    representatives = set(
        reference_components([reference_fingerprint(text) for _, text in inputs])
    )
    assert Counter(outputs) == Counter(inputs[n] for n in representatives) and len(
        outputs
    ) < len(inputs)


def test_mixing_stage_resamples_each_source_to_target_size(flow):
    word_counts = Counter(), Counter()
    for rows, counter in zip(flow["source_mixing"], word_counts):
        for row in rows:
            counter[row["source"]] += count_words(row["text"])
    assert word_counts[1] == pytest.approx(reference_targets(word_counts[0]), abs=0.5)
    assert max(Counter(texts_of(flow["source_mixing"][1])).values()) == 2


def test_bpe_stage_encodes_every_mixed_row(flow):
    mixed, encoded = flow["bpe_encoding"]
    tokenizer = build_tiktoken_encoding(Codec.from_file(queries.VOCABULARY_FILE))
    expected = Counter(
        (doc_id, *tokenizer.encode_ordinary(text)) for doc_id, text in texts_of(mixed)
    )
    assert Counter((row["doc_id"], *row["ids"]) for row in encoded) == expected


@pytest.fixture
def stage_inputs(monkeypatch):
    """Record each executed stage's name and input file, using three stub stages that append their name to the text."""
    inputs = []

    def make_stub_stage(name):
        def stage(spark, docs, data_dir):
            inputs.append((name, docs.inputFiles()[0]))
            return docs.select("doc_id", F.concat("text", F.lit(name)).alias("text"))

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(name) for name in "abc"]
    )
    return inputs


def test_run_deletes_only_intermediate_outputs(spark, tmp_path, stage_inputs):
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[(1, "text ")])
    )
    assert texts_of(collect_rows(result)) == [(1, "text abc")]
    assert [paths.exists(spark, file) for _, file in stage_inputs] == [
        True,
        False,
        False,
    ]


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, stage_inputs):
    data_dir = write_corpus(tmp_path, documents=[(1, "text ")])
    output_dir = str(tmp_path / "built")
    first_stage, _, last_stage = corpus_pipeline.STAGES
    failing_stage = "b", lambda spark, docs, data_dir: docs.withColumn(
        "text", F.raise_error("stopped").cast("string")
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(
            corpus_pipeline, "STAGES", [first_stage, failing_stage, last_stage]
        )
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)

    result_dir = corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir)
    assert (
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output_dir) == result_dir
    )
    assert texts_of(collect_rows(spark.read.parquet(result_dir))) == [(1, "text abc")]
    assert [name for name, _ in stage_inputs] == ["a", "b", "c"]


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    functions = [
        func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if name[0] != "_"
    ]
    functions = [
        corpus_pipeline.run,
        *(func for func in functions if func.__module__ == queries.__name__),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(
                pool.map(lambda query: collect_rows(query(spark, data_dir)), functions)
            )
            == [[]] * 11
        )
