import math
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from spokehouse.llm import queries
from spokehouse.llm.definitions import URL_RULES_SQL
from spokehouse.llm.urls import UrlRule, fit_url_model, classify_urls
from tests.llm.corpora import read_input_rows, random_text, run_sql, table, write_corpus
from tests.support import assert_same_rows, get_physical_plan, collect_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "HTTP://WWW.Example.NET/en/x",
    "http://example.net/EN/",
    "http://example.net",
    "http://net/",
    "http://badexample.net/en/",
    "http://internet/",
    "http://example.com:80/de/",
    "http://a.org?next=http://b.org/fr/",
    "http://É.org/fr/😀\n#/top",
    "http://a.com/" + "long/" * 20_000,
]


def test_query_matches_reference_sql(spark, data_root, tmp_path):
    pages = read_input_rows(data_root, "pages", "sf0.01") + [
        (-1 - n, url) for n, url in enumerate(EDGE_CASE_URLS)
    ]
    data_dir = write_corpus(tmp_path, pages=pages)
    result = queries.url_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow", get_physical_plan(result))
    rows = collect_rows(result)
    expected = run_sql(data_dir, URL_RULES_SQL)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    verdict_by_rule = {
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
    }
    for row in rows:
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], "block" if row["risk"] > 0.9 else "allow"
        )


def reference_log_likelihood(url, examples, order=4):
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [
            ([padded[n - k : n] for k in range(order + 1)], padded[n])
            for n in range(order, len(padded))
        ]

    next_char_counts = defaultdict(Counter)
    for example in examples:
        for contexts, character in extract_ngrams(example):
            for context in contexts:
                next_char_counts[context][character] += 1
    log_likelihood = 0
    for contexts, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in (
            next_char_counts[context]
            for context in contexts
            if next_char_counts[context].total() >= 2
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_model_matches_reference_and_classifies_unseen_urls(spark):
    def make_url(n):
        return "https://{}.example/{}/{}".format(
            *random_text(n, 3, ["aeinorst", "aeixz019"][n % 2]).split()
        )

    labelled = [(make_url(n), ["allow", "block"][n % 2]) for n in range(400)]
    examples = labelled * 2 + [(None, "block"), ("x", None)]
    model = fit_url_model(spark.createDataFrame(examples, "url string, verdict string"))
    pages = [(n, make_url(n)) for n in range(400, 600)] + [
        (401, make_url(401)),
        (600, "https://xz09.example/zz9/x0"),
    ]
    pages = spark.createDataFrame(table("pages", pages, clashing=True))
    rows = collect_rows(
        classify_urls(pages, [UrlRule("allow", "xz09.example")], model, max_risk=0.5)
    )
    assert len(rows) == 202 and all(row["odd.name"] == "extra" for row in rows)
    assert sum(
        row["verdict"] == ["allow", "block"][row["page_id"] % 2] for row in rows
    ) >= 0.95 * len(rows)
    assert sum((row["risk"] - row["page_id"] % 2) ** 2 for row in rows) < 0.05 * len(
        rows
    )
    assert [(row["verdict"], row["risk"] > 0.5) for row in rows if row["rule"]] == [
        ("allow", True)
    ]

    train_set = [
        pair
        for pair in labelled
        if int.from_bytes(xxhash.xxh64_digest(pair[0], 42), signed=True) % 5
    ]
    allowed, blocked = (
        {url for url, verdict in train_set if verdict == label}
        for label in ("allow", "block")
    )
    for row in rows[:5]:
        expected = reference_log_likelihood(
            row["url"], blocked
        ) - reference_log_likelihood(row["url"], allowed)
        assert row["ratio"] == pytest.approx(expected)


def test_only_rules_block_without_examples_of_both_classes(spark):
    pages = [(n, f"http://a.net/{n}") for n in range(9)] + [(None, "http://a.ne/1")]
    pages = spark.createDataFrame(table("pages", pages))
    rows = collect_rows(classify_urls(pages, [UrlRule("block", "net")]))
    assert Counter((row["verdict"], row["risk"]) for row in rows) == {
        ("block", 0.5): 9,
        ("allow", 0.5): 1,
    }
