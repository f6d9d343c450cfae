import zlib

import pytest

from spokehouse.llm import queries
from spokehouse.llm.language import (
    fit_language_filters,
    filter_by_language_score,
    with_language,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    read_input_rows,
    random_text,
    table,
    write_corpus,
)
from tests.support import collect_rows

ALPHABETS = "abcde fghij klmno pqrst uvwxy αβγδε абвгд אבגדה कखगघि 日本語中文".split()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    input_rows = read_input_rows(data_root, "documents", "sf0.01")
    masked_rows = [
        (n, text, "leak" if is_held_out(n) else lang)
        for n, text, lang, *_ in input_rows + EDGE_CASE_DOCUMENTS
    ]
    rows = collect_rows(
        queries.document_languages(
            spark, write_corpus(tmp_path, documents=masked_rows + [(None, None)] * 2)
        )
    )
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows) == len(masked_rows) + 2 and rows_by_id[None] == dict(
        doc_id=None, held_out=False, lang_pred="und", score=0
    )
    for doc_id, text, _ in masked_rows:
        assert (
            rows_by_id[doc_id]["held_out"] == is_held_out(doc_id)
            and 0 <= rows_by_id[doc_id]["score"] <= 1
        )
        allowed = (
            ["en", "de", "fr", "es"] if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert rows_by_id[doc_id]["lang_pred"] in allowed
    predictions = [
        (rows_by_id[n]["lang_pred"], lang)
        for n, _, lang, *_ in input_rows
        if is_held_out(n)
    ]
    correct = [
        predicted == lang for predicted, lang in predictions if predicted != "und"
    ]
    assert sum(correct) / len(correct) >= 0.97


def test_saturated_filters_are_corrected_for_false_positives(spark):
    # The last language has enough n-grams to saturate its small filter, causing a high false positive rate.
    labelled = [
        (n, random_text(n, 400, alphabet), alphabet)
        for n, alphabet in enumerate([*ALPHABETS, "àáâãäåæçèéêëìí"])
    ]
    labelled[-1] = (0, random_text(0, 2500, labelled[-1][2]), "crowded")
    filters = fit_language_filters(
        spark.createDataFrame(table("documents", labelled)), slot_bits=14
    )
    unknown_language_text = random_text(1, 3000, "ԱԲԳԴԵԶԷԸԹԺ")
    assert filters.false_positive_rates().max() > 0.4
    assert filters.hit_rates([unknown_language_text.encode()])[0] == pytest.approx(
        filters.false_positive_rates(), abs=0.05
    )

    eval_rows = [
        (n, random_text(100 + n, 30, alphabet).upper(), alphabet)
        for n, alphabet in enumerate(ALPHABETS)
    ] + [(99, unknown_language_text)]
    filtered_rows = collect_rows(
        filter_by_language_score(
            spark.createDataFrame(table("documents", eval_rows, clashing=True)), filters
        )
    )
    assert sorted((row["lang"], row["lang_pred"]) for row in filtered_rows) == sorted(
        zip(ALPHABETS, ALPHABETS)
    )


def test_ties_prefer_more_frequent_language_and_rows_are_scored_independently(spark):
    rows = [(1, "same", "aa"), (2, "same", "zz"), (2, "same", "zz"), (3, "ж")]
    docs = spark.createDataFrame(table("documents", rows))
    filters = fit_language_filters(docs)
    assert [row["lang_pred"] for row in collect_rows(with_language(docs, filters))] == [
        "zz"
    ] * 4
    texts = [b"sa", b"", b"?", b"me same", b"s"]
    assert filters.hit_rates(texts).tolist() == [
        filters.hit_rates([text])[0].tolist() for text in texts
    ]


@pytest.mark.parametrize("texts", [15, 100], ids=["all texts", "a sample"])
def test_duplicate_texts_do_not_shrink_training_sample(spark, texts):
    # Synthetic test documents.
    distinct = [(n, random_text(n, 10), "aa") for n in range(texts)]
    duplicates = [(texts + n, *distinct[0][1:]) for n in range(5000)]
    baseline, with_duplicates = (
        fit_language_filters(
            spark.createDataFrame(table("documents", rows)), texts_per_language=20
        ).table
        for rows in (distinct, distinct + duplicates)
    )
    assert baseline.any() and (with_duplicates == baseline).all()


def test_unlabelled_corpus_rejects_only_texts_without_letters(spark):
    docs = spark.createDataFrame(
        table("documents", [(1, "words"), (2, "42"), (3, None)])
    )
    filtered_rows = collect_rows(
        filter_by_language_score(docs, fit_language_filters(docs))
    )
    assert [(row["doc_id"], row["lang_pred"]) for row in filtered_rows] == [(1, "und")]
