"""Test reports against hand-computed results and check their physical plans."""

from datetime import date

import pytest

from spokehouse.catalogue import discover_queries
from spokehouse.functions.times import DurationRange
from spokehouse.reports import durations, riders, ridership
from tests.support import make_df, get_physical_plan, make_trip


@pytest.fixture
def edge_trips(spark):
    return make_df(
        spark,
        [
            make_trip("2020-01-10 08:00", 59),
            make_trip("2020-01-10 09:00", 60),
            make_trip("2020-01-11 10:00", 3600, member_casual="Member"),
            make_trip("2020-01-12 10:00", 3601, member_casual=" casual "),
            make_trip("2020-02-29 23:50", 1200, member_casual="casual", month=3),
            make_trip("2020-03-08 01:50", 4800),
            make_trip("2020-03-15 12:00", -30, member_casual=None),
            make_trip("2020-07-04 12:00", 600.5, member_casual="casual"),
            make_trip("2020-12-31 23:55", 900),
        ],
    )


def test_monthly_series_are_sorted_chronologically(edge_trips):
    assert ridership.monthly_ridership(edge_trips).select(
        "year_month", "total_trips", "season"
    ).collect() == [
        ("2020-01", 4, "Winter"),
        ("2020-03", 3, "Spring"),
        ("2020-07", 1, "Summer"),
        ("2020-12", 1, "Winter"),
    ]
    assert [
        row["avg_duration_sec"]
        for row in durations.duration_by_month(edge_trips).collect()
    ] == [1830, 1200, 600.5, 900]


def test_duration_by_season_uses_start_time_and_returns_null_for_empty_seasons(
    edge_trips,
):
    assert durations.duration_by_season(edge_trips).collect() == [
        ("Spring", 1, None, None, None, 24.0),
        ("Summer", 2, 600.5, 600.5 / 60, "10.0", 24.0),
        ("Autumn", 3, None, None, None, 24.0),
        ("Winter", 4, 1440.0, 24.0, "24.0", 24.0),
    ]


def test_bar_labels_round_half_to_even(spark):
    report_df = durations.duration_by_season(
        make_df(spark, [make_trip("2020-04-01", 855), make_trip("2020-07-01", 885)])
    )
    assert [row["bar_label"] for row in report_df.collect()] == [
        "14.2",
        "14.8",
        None,
        None,
    ]


def test_duration_range_and_seasons_are_configurable(edge_trips):
    report_df = durations.duration_by_season(
        edge_trips, DurationRange(0, 60), {"early": (1, 2), "late": (12,)}
    )
    assert report_df.select("season", "avg_duration_sec").collect() == [
        ("early", 59.5),
        ("late", None),
    ]


def test_pivot_cells_without_trips_are_null(edge_trips):
    assert riders.rider_type_pivot(edge_trips).collect() == [
        (date(2020, 1, 1), 1, 3, None),
        (date(2020, 3, 1), 1, 1, None),
        (date(2020, 7, 1), 1, None, None),
        (date(2020, 12, 1), None, 1, None),
    ]


def test_duration_trend_requires_two_distinct_start_times(spark):
    rows = [make_trip("2023-01-01", 100), make_trip("2023-01-01", 200)]
    rows += [
        make_trip("2022-01-01", 600, member_casual="casual"),
        make_trip("2023-01-01 06:00", 540, member_casual="casual"),
    ]
    casual, member = sorted(durations.duration_trend(make_df(spark, rows)).collect())
    assert tuple(casual) == ("casual", 2, pytest.approx(-1), pytest.approx(10))
    assert member == ("member", 2, None, None)


@pytest.mark.parametrize(
    "name, columns",
    {
        "monthly_ridership": "year:int,month:int",
        "duration_by_season": "started_at:timestamp_ntz,ended_at:timestamp_ntz",
        "duration_by_month": "started_at:timestamp_ntz,ended_at:timestamp_ntz,year:int,month:int",
        "rider_type_by_month": "member_casual:string,year:int,month:int",
        "station_net_flow": "start_station_id:string,end_station_id:string,year:int,month:int",
    }.items(),
)
def test_report_uses_single_scan_with_column_pruning_and_partial_aggregation(
    spark, awkward_dir, name, columns
):
    plan = get_physical_plan(discover_queries()[name](spark, awkward_dir))
    assert plan.count("ReadSchema") == 1 and f"ReadSchema: struct<{columns}>" in plan
    assert "partial_" in plan and "Python" not in plan and "Join" not in plan


def test_top_routes_applies_partial_limit_before_window_shuffle(spark, awkward_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        discover_queries()["top_routes"](spark, awkward_dir)
    )
