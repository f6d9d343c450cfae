import os
import random
from collections import Counter
from itertools import pairwise

from spokehouse.llm import line_dedup, queries
from spokehouse.llm.suffix_array import build_suffix_array
from spokehouse.session import session_settings
from tests.llm.corpora import table
from tests.support import assert_same_rows, collect_rows

WHITESPACE = " \t\n\v\f\r"


def split_lines(text):
    lines = []
    for line in text.split("\n"):
        if lines and not line.strip(WHITESPACE):
            lines[-1] += "\n" + line
        else:
            lines.append(line)
    return lines


def reference_dedup(documents, min_lines=2, long_line_chars=50):
    """Map each (doc_id, text) to its deduplicated text and deleted line count."""
    seen, cleaned = set(), {}
    distinct = sorted(
        {row[:2] for row in documents}, key=lambda row: (row[0] is None, row[0])
    )
    counts = Counter(
        line.strip(WHITESPACE)
        for _, text in distinct
        for line in split_lines(text or "")
    )
    for doc_id, text in distinct:
        lines = split_lines(text or "")
        stripped_lines, deleted = [line.strip(WHITESPACE) for line in lines], set()
        for index, line in enumerate(stripped_lines):
            copies = counts[line] - 1 if len(line.encode().split()) > 1 else 1
            for length in {
                min_lines,
                1 if copies * len(line) >= long_line_chars else min_lines,
            }:
                if (
                    line
                    and len(run := tuple(stripped_lines[index : index + length]))
                    == length
                ):
                    deleted.update(range(index, index + length) if run in seen else ())
                    seen.add(run)
        cleaned[doc_id, text] = text and "\n".join(
            line for n, line in enumerate(lines) if n not in deleted
        ), len(deleted)
    return cleaned


def expected_rows(documents, **settings):
    cleaned = reference_dedup(documents, **settings)
    return [
        dict(zip(["doc_id", "text", "deleted_lines"], [row[0], *cleaned[row[:2]]]))
        for row in documents
    ]


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    sequences = [rng.choices(range(3), k=rng.randint(1, 7)) for _ in range(60)] + [
        [0] * 7 + [1],
        [0] * 6,
    ]
    sequences_df = spark.createDataFrame(
        list(enumerate(sequences)), "sequence long, symbols array<long>"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        suffix_array = build_suffix_array(sequences_df, doublings=1)
    ranked = {
        (row["rank"], tuple(sequences[row["sequence"]][row["offset"] :]))
        for row in collect_rows(suffix_array.suffixes)
    }
    suffixes = {
        tuple(sequence[n:]) for sequence in sequences for n in range(len(sequence))
    }
    assert [suffix for _, suffix in sorted(ranked)] == sorted(suffixes)
    expected = [
        dict(
            previous=previous,
            rank=rank,
            lcp=len(os.path.commonprefix([previous_suffix, current_suffix])),
        )
        for (previous, previous_suffix), (rank, current_suffix) in pairwise(
            sorted(ranked)
        )
    ]
    assert_same_rows(suffix_array.neighbours, expected)


def test_query_matches_brute_force(spark, corpus_dir, documents):
    expected = expected_rows(documents)
    assert sum(row["deleted_lines"] for row in expected) > 100
    assert_same_rows(
        queries.deduplicated_lines(spark, corpus_dir).drop("deleted_runs"), expected
    )


def test_removes_frequent_short_lines_and_keeps_incidental_duplicates(spark):
    # Synthetic test documents.
    boilerplate = "Sign up for our weekly letter."
    rare_line = "This one stands in two places."
    assert len(boilerplate) == len(rare_line) == 30
    middle_lines = (
        [boilerplate] * 20
        + ["Read more"] * 7
        + ["Thank you"] * 6
        + ["Of."] * 40
        + [rare_line] * 2
    )
    documents = [
        (n, f"top {n}\n{line}\nend {n}") for n, line in enumerate(middle_lines)
    ]
    documents += documents[-1:] * 5
    deduplicated = {n: f"top {n}\nend {n}" for n in [*range(1, 20), *range(21, 27)]}
    expected = [
        dict(
            doc_id=n,
            text=deduplicated.get(n, text),
            deleted_lines=int(n in deduplicated),
        )
        for n, text in documents
    ]
    cleaned = line_dedup.drop_repeated_lines(
        spark.createDataFrame(table("documents", documents))
    )
    assert_same_rows(cleaned.select("doc_id", "text", "deleted_lines"), expected)


def test_deduplicates_overlapping_periodic_and_skewed_runs_across_sections(
    spark, monkeypatch
):
    rng = random.Random(1)
    choices = ["a", "b", " a\r", "c", "d", "", "long one", "long two"]
    texts = [
        "\n".join(rng.choices([*choices, f"{n}"], k=rng.randint(1, 14)))
        for n in range(60)
    ]
    texts += ["same\n" * 200, "x\ny\nz"] + ["x\ny\nz\nw"] * 30
    documents = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    docs = spark.createDataFrame(table("documents", documents, clashing=True))

    monkeypatch.setattr(line_dedup, "_SECTION_BITS", 2)
    runs = line_dedup.repeated_runs(docs, min_lines=3, long_line_chars=8)
    stripped_lines = {
        doc_id: [line.strip() for line in split_lines(text)]
        for doc_id, text in documents
    }
    run_rows = collect_rows(runs)
    assert max(run["lines"] for run in run_rows) == 199
    for run in run_rows:
        assert (run["original_id"], run["original_start"]) < (
            run["doc"]["doc_id"],
            run["start"],
        )
        duplicate = stripped_lines[run["doc"]["doc_id"]][run["start"] :]
        original = stripped_lines[run["original_id"]][run["original_start"] :]
        prefix_length = len(os.path.commonprefix([duplicate, original]))
        assert (
            run["lines"]
            == (prefix_length if prefix_length >= 3 else 1)
            <= prefix_length
        )

    monkeypatch.setattr(line_dedup, "repeated_runs", lambda *_: runs)
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert set(cleaned.columns) == {*docs.columns, "deleted_runs"}
    expected = expected_rows(documents, min_lines=3, long_line_chars=8)
    assert_same_rows(cleaned.select("doc_id", "text", "deleted_lines"), expected)
