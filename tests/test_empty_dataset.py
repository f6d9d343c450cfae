"""Check that every query succeeds when all tables are empty."""

import pytest

from spokehouse.catalogue import discover_queries

# These queries generate rows from a fixed list of columns, seasons or days, even for empty input.
FIXED_ROW_COUNTS = {
    "create_trips_table": 16,
    "duration_by_season": 4,
    "analysis_report_suite": 4,
    "daily_demand_forecast": 365,
}


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("name", discover_queries())
def test_query_on_empty_tables(result, name):
    assert len(result) == FIXED_ROW_COUNTS.get(name, 0)
