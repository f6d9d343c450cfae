"""Check that salted joins, the fallback when lookup tables are too large to broadcast, return the same rows."""

import pytest

from spokehouse.llm import queries
from tests.llm.corpora import read_input_rows, write_corpus
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory, data_root, documents):
    other_tables = {
        name: read_input_rows(data_root, name) for name in ("labels", "pages")
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, **other_tables
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_copy_groups,
        queries.source_mix,
        queries.url_verdicts,
        queries.quality_verdicts,
    ],
)
def test_salted_joins_match_broadcast_joins(spark, folder, request, query):
    expected = collect_rows(query(spark, folder))
    request.getfixturevalue("without_broadcast")
    assert expected
    assert_same_rows(query(spark, folder), expected)
