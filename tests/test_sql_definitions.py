"""Check that every query expressible in SQL returns the same rows as its SQL definition."""

import pytest

from spokehouse.definitions import load_sql_definitions
from tests.support import assert_same_rows, run_sql

SQL_DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(result, data_dir, name):
    expected = run_sql(data_dir, SQL_DEFINITIONS[name])
    assert expected
    assert_same_rows(result, expected)
