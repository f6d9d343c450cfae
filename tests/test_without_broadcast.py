"""Check that queries with lookup joins return the same rows when the lookup table is too large to broadcast."""

import pytest

from spokehouse.catalogue import discover_queries
from tests.support import assert_same_rows, collect_rows

JOBS_WITH_LOOKUPS = [
    "archive_record_scan",
    "backfill_coordinates",
    "bulk_load_archives",
    "destination_hotspots",
    "incremental_ingest",
    "nearest_station_for_dockless",
    "station_flow_communities",
    "stream_late_row_routing",
    "zone_destinations",
]


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_query_returns_same_rows_with_salted_joins(spark, awkward_dir, request, name):
    expected = collect_rows(discover_queries()[name](spark, awkward_dir))
    request.getfixturevalue("without_broadcast")
    assert_same_rows(discover_queries()[name](spark, awkward_dir), expected)
