import random
import re

from spokehouse.llm import queries
from spokehouse.llm.definitions import LICENCE_MENTIONS_SQL
from spokehouse.llm.licences import Signature, read_signatures, with_licences
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    read_input_rows,
    run_sql,
    table,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

# Licence statement -> (signature labels, combined signature and fixed-phrase labels).
STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": (
        "apache-2.0",
        "apache,apache-2.0",
    ),
    "GNU Lesser General Public License v2.1 or later": (
        "lgpl-2.1-or-later",
        "lgpl-2.1-or-later",
    ),
    "GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or"
    " (at your option) any later version.": (
        "gpl-2.0-or-later",
        "gpl,gpl-2.0-or-later",
    ),
    "Licensed under CC BY-NC 4.0. Code: MIT\nLicense, MIT-license": (
        "cc-by-nc-4.0,mit",
        "cc-by,cc-by-nc-4.0,mit",
    ),
    "// SPDX-License-Identifier: BSD-3-Clause": ("bsd-3-clause", "bsd-3-clause"),
    "https://creativecommons.org/licenses/by-sa/4.0/": ("cc-by-sa", "cc-by-sa"),
    "Not released under the MIT License. All rights reserved.": (
        "all-rights-reserved",
        "all-rights-reserved,mit",
    ),
    "Tous droits réservés.": ("all-rights-reserved", "all-rights-reserved"),
    "Submit licenses mit Apache helicopters; mit licenseé, acc by": ("", ""),
    "cc by " * 20_000: ("cc-by", "cc-by"),
}


def test_query_matches_reference_sql_and_labels_licence_statements(
    spark, data_root, tmp_path
):
    statement_rows = [(-1 - n, text) for n, text in enumerate(STATEMENTS)]
    data_dir = write_corpus(
        tmp_path,
        documents=read_input_rows(data_root, "documents", "sf0.01")
        + EDGE_CASE_DOCUMENTS
        + statement_rows,
    )
    result = queries.licence_findings(spark, data_dir)
    expected = run_sql(data_dir, LICENCE_MENTIONS_SQL)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    rows_by_id = {row["doc_id"]: row for row in collect_rows(result)}
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows_by_id.values()],
        expected,
    )
    assert [
        (rows_by_id[n]["signature_labels"], rows_by_id[n]["labels"])
        for n, _ in statement_rows
    ] == list(STATEMENTS.values())
    assert all(
        0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["signature_labels"])
        for row in rows_by_id.values()
    )


def reference_detections(text, signatures):
    padded = f" {text} "
    matches = [
        (padded.count(" ", 0, match.start()), padded.count(" ", 0, match.end()), rule)
        for rule, signature in enumerate(signatures)
        for match in re.finditer(f" (?:{signature.pattern})(?= )", padded)
    ]
    outermost = [
        span
        for span in matches
        if not any(
            a <= span[0] and span[1] <= b and ((a, b) != span[:2] or rule < span[2])
            for a, b, rule in matches
        )
    ]
    selected = [
        span
        for span in outermost
        if not any(
            rule < span[2] and a < span[1] and span[0] < b for a, b, rule in outermost
        )
    ]
    return [
        (signatures[rule].label, start, stop)
        for start, stop, rule in sorted(selected)
        if signatures[rule].label
    ]


def assert_detections_match_reference(spark, texts, signatures):
    docs = spark.createDataFrame(
        table("documents", [(None, text) for text in texts + texts[:1]], clashing=True)
    )
    rows = collect_rows(with_licences(docs, signatures))
    assert len(rows) == len(texts) + 1
    for row in rows:
        actual = [
            (detection["label"], detection["start"], detection["stop"])
            for detection in row["detections"]
        ]
        assert actual == reference_detections(row["text"], signatures), row["text"]


def test_containment_and_priority_match_brute_force(spark):
    patterns = ["a b", "b c a", "b", "c (?:a )*b", "a b", "(?:c )+c", "a a", "b a c"]
    signatures = [
        Signature(f"rule {n}" if n != 6 else None, (pattern[-1],), pattern)
        for n, pattern in enumerate(patterns)
    ]
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aabbccé", k=n)) for n in range(120)]
    assert_detections_match_reference(spark, texts, signatures)


def generate_matching_text(pattern, rng):
    """Generate text that matches a signature pattern by picking a random branch of each alternation."""
    pattern = re.sub(
        r"\(\?!.*?\)", "", f"(?:{pattern})".replace("(?:[^ ]+ ){0,16}?", "some words ")
    )
    pattern = re.sub(
        r"\[(.*?)\]", lambda match: rng.choice(match[1].replace("-", "")), pattern
    )
    pattern = re.sub(r"([\w ])\?", lambda match: rng.choice([match[1], ""]), pattern)
    while "(" in pattern:
        group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
        pattern = pattern.replace(
            group[0], rng.choice(group[1].split("|") + [""] * len(group[2])), 1
        )
    return pattern


def test_every_signature_match_contains_a_keyword(spark):
    signatures = read_signatures()
    rng = random.Random(0)
    assert len(signatures) > 250
    for signature in signatures:
        for text in {generate_matching_text(signature.pattern, rng) for _ in range(60)}:
            assert re.fullmatch(signature.pattern, text) and set(
                signature.keywords
            ) & set(text.split()), text
    assert_detections_match_reference(
        spark,
        [generate_matching_text(sig.pattern, rng) for sig in signatures],
        signatures,
    )
