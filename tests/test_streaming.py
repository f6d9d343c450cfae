"""Test streaming jobs with restarts, batch replays and out-of-order data.

All files and listing pages, including the corrupt ones, are synthetic test data.
"""

import os
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pytest

from spokehouse.functions.times import epoch_us
from spokehouse.schema import (
    BUCKET_LISTINGS_SCHEMA,
    DELIVERED_TRIPS_SCHEMA,
    HELD_FILES_SCHEMA,
    MODERN_ROWS_SCHEMA,
    TRIP_ARCHIVES_SCHEMA,
    TRIPS_SCHEMA,
)
from spokehouse.session import session_settings
from spokehouse.sources.table import Table
from spokehouse.sources.trip_table import TripTable
from spokehouse.streaming import archives, records, trips
from spokehouse.streaming.backfill import backfill, land_rows
from spokehouse.streaming.landing import Landing
from tests.support import (
    make_modern_row,
    make_export_csv,
    write_files,
    make_df,
    stop_at_publish,
    make_trip,
    make_zip,
)

CSV_FILENAME = "202101-demo-tripdata.csv"


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing zone"), str(tmp_path / "progress"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def ingest_with_replay(landing, start_query, schema, *batches, stop_in):
    """Write each batch to the landing zone, stop the job right after it commits, then restart it to force a replay."""
    for rows in batches:
        land_rows(make_df(landing.spark, rows, schema), landing.folder)
        with stop_at_publish(stop_in, published=True):
            start_query(landing).awaitTermination()
        start_query(landing).awaitTermination()


def test_archive_ingest_loads_exactly_once_in_arrival_order_and_reports_errors(
    spark, tmp_path, landing, out
):
    table = TripTable(spark, f"{out}/trips")
    report = Table(spark, f"{out}/report", archives.STREAM_REPORT_SCHEMA)

    def land_files(files):
        write_files(tmp_path / "landing zone", files)
        now = datetime.now().timestamp()
        for offset, name in enumerate(files):
            os.utime(f"{landing.folder}/{name}", (now + offset, now + offset))

    def run_ingest():
        archives.start_archive_ingest(landing, table, report).awaitTermination()

    land_files(
        {
            "z/202101-demo-x y%20.zip": make_zip(
                make_export_csv("2021-01-01", "2021-02-01")
            ),
            "202101-demo-b.zip": make_zip(make_export_csv("2021-01-02")),
        }
    )
    for stop_in in (report.path, table.path):
        with stop_at_publish(stop_in, published=True):
            run_ingest()
    run_ingest()
    land_files(
        {
            "202102-demo-c.zip": make_zip(make_export_csv("2021-02-02", "2021-03-01")),
            "broken.zip": b"PK",
            "empty.zip": b"",
            "x.txt": b"x",
        }
    )
    run_ingest()
    files_before_rerun = sorted((tmp_path / "out").rglob("*"))
    run_ingest()

    assert sorted((tmp_path / "out").rglob("*")) == files_before_rerun
    assert sorted(table.read().select("month", "source_file").collect()) == [
        (1, "z/202101-demo-x y%20.zip"),
        (2, "z/202101-demo-x y%20.zip"),
        (3, "202102-demo-c.zip"),
    ]
    status_counts_df = (
        archives.archive_ingest_report(landing, report).groupBy("status").count()
    )
    assert dict(status_counts_df.collect()) == {
        "added": 3,
        "superseded": 1,
        "already_loaded": 1,
        "bad_archive": 2,
    }


@pytest.mark.parametrize("resumed_step", [2, 1])
def test_interrupted_backlog_ingest_preserves_committed_steps(
    spark, landing, out, resumed_step
):
    table = TripTable(spark, f"{out}/trips")
    report = Table(spark, f"{out}/report", archives.STREAM_REPORT_SCHEMA)
    backlog = [
        {
            "object_key": f"{name}-demo-tripdata.zip",
            "published_at": datetime(2021, 6, day),
            "content": make_zip(
                make_export_csv(f"2021-0{month}-01", f"2021-0{month + 1}-01")
            ),
        }
        for month, (name, day) in enumerate([("z", 1), ("a", 2), ("b", 2)], start=1)
    ]
    archives.land_archives(
        make_df(spark, backlog, TRIP_ARCHIVES_SCHEMA), landing.folder
    )

    def collect_loaded_months():
        return sorted(
            table.read().selectExpr("month", "left(source_file, 1)").collect()
        )

    with stop_at_publish(table.path, after=1):
        archives.start_archive_ingest(
            landing, table, report, step_archives=2
        ).awaitTermination()
    assert collect_loaded_months() == [(1, "z"), (2, "z"), (3, "a")]
    archives.start_archive_ingest(
        landing, table, report, resumed_step
    ).awaitTermination()
    assert collect_loaded_months() == [(1, "z"), (2, "z"), (3, "a"), (4, "b")]
    assert report.read().count() == 6


def test_backlog_ingest_scans_trips_once_and_tracks_loaded_months_across_steps(
    spark, landing, out, monkeypatch
):
    table = TripTable(spark, f"{out}/trips")
    report = Table(spark, f"{out}/report", archives.STREAM_REPORT_SCHEMA)
    table.append(
        make_df(spark, [{"feed": "demo", "year": 2021, "month": 4}], TRIPS_SCHEMA)
    )
    months_by_name = {
        "d-demo": [1],
        "c-Demo": [1, 2],
        "b-other": [2, 4],
        "a-demo": [2, 3, 4],
    }
    backlog = [
        {
            "object_key": f"{name}-tripdata.zip",
            "published_at": datetime(2021, 6, day),
            "content": make_zip(
                make_export_csv(*(f"2021-0{month}-01" for month in months))
            ),
        }
        for day, (name, months) in enumerate(months_by_name.items(), start=1)
    ]
    archives.land_archives(
        make_df(spark, backlog, TRIP_ARCHIVES_SCHEMA), landing.folder
    )
    with stop_at_publish(report.path, published=True):
        archives.start_archive_ingest(
            landing, table, report, step_archives=1
        ).awaitTermination()

    scans = []
    original_feed_months = table.feed_months
    monkeypatch.setattr(
        table,
        "feed_months",
        lambda *months: scans.append(months) or original_feed_months(*months),
    )
    archives.start_archive_ingest(
        landing, table, report, step_archives=1
    ).awaitTermination()

    assert sorted(
        report.read().selectExpr("left(object_key, 1)", "month", "status").collect()
    ) == [
        ("a", 2, "already_loaded"),
        ("a", 3, "added"),
        ("a", 4, "already_loaded"),
        ("b", 2, "added"),
        ("b", 4, "added"),
        ("c", 1, "already_loaded"),
        ("c", 2, "added"),
        ("d", 1, "added"),
    ]
    added_df = (
        table.read()
        .filter("source_file IS NOT NULL")
        .selectExpr("left(source_file, 1)", "month")
    )
    assert sorted(added_df.collect()) == [
        ("a", 3),
        ("b", 2),
        ("b", 4),
        ("c", 2),
        ("d", 1),
    ]
    assert len(scans) == 1


def test_backfill_avoids_one_task_per_file_with_default_session_config(spark, landing):
    files = [
        {
            "object_key": f"{n}.zip",
            "published_at": datetime(2021, 1, 1),
            "content": b"PK",
        }
        for n in range(300)
    ]
    queries = []
    batch_sizes = []
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

    def start_query(landing):
        queries.append(
            landing.start(
                landing.files("*.zip"),
                lambda batch_df, _: batch_sizes.append(batch_df.count()),
            )
        )
        return queries[-1]

    with session_settings(spark, {conf_key: spark.conf.get(conf_key)}):
        spark.conf.unset(conf_key)
        history_df = make_df(spark, files, TRIP_ARCHIVES_SCHEMA)
        backfill(
            history_df,
            epoch_us("published_at"),
            landing,
            start_query,
            land=archives.land_archives,
        )
        assert spark.conf.get(conf_key, None) is None

    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for query in queries
        for job_id in tracker.getJobIdsForGroup(query.runId)
    ]
    assert batch_sizes == [len(files)]
    assert max(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ) < len(files)


@pytest.mark.parametrize(
    "folder", ["", "_архив поездок/" * 12], ids=["short key", "long key"]
)
def test_two_versions_of_same_key_in_one_batch_match_sequential_ingest(
    spark, landing, out, folder
):
    key = f"{folder}202101-demo-tripdata.zip"
    table = TripTable(spark, f"{out}/trips")
    versions = [
        {
            "object_key": key,
            "published_at": datetime(2021, 3, 1),
            "content": make_zip(make_export_csv("2021-01-01")),
        },
        {
            "object_key": key,
            "published_at": datetime(2021, 3, 2),
            "content": make_zip(make_export_csv("2021-01-02", "2021-02-02")),
        },
    ]
    archives.land_archives(
        make_df(spark, versions, TRIP_ARCHIVES_SCHEMA), landing.folder
    )
    report = Table(spark, f"{out}/report", archives.STREAM_REPORT_SCHEMA)
    archives.start_archive_ingest(landing, table, report).awaitTermination()
    loaded_df = table.read().select("source_file", "started_at")
    assert sorted(loaded_df.collect()) == [
        (key, datetime(2021, 1, 1)),
        (key, datetime(2021, 2, 2)),
    ]
    assert sorted(report.read().select("object_key", "status").collect()) == [
        (key, "added")
    ] * 2 + [(key, "superseded")]


def test_late_listing_with_earlier_fetch_time_replaces_queue_entry(spark, landing, out):
    def make_listing(day, *keys):
        return {
            "listing_id": day,
            "fetched_at": datetime(2024, 1, day),
            "body": f"<a><Key>{'</Key><Key>'.join(keys)}</Key></a>",
        }

    queue = Table(spark, out, archives.DOWNLOAD_QUEUE_SCHEMA)
    held_files_df = make_df(spark, [{"file_name": "held.zip"}], HELD_FILES_SCHEMA)
    start_query = partial(
        archives.start_listing_discovery, held=held_files_df, queue=queue
    )
    ingest_with_replay(
        landing,
        start_query,
        BUCKET_LISTINGS_SCHEMA,
        [make_listing(5, "a.zip", "x/held.zip")],
        [make_listing(2, "z/a.zip", "y/a.zip"), make_listing(3, "<")],
        stop_in=out,
    )
    assert queue.read().collect() == [("a.zip", "y/a.zip", datetime(2024, 1, 2))]


def test_monthly_report_includes_late_rows_without_double_counting(spark, landing, out):
    report = Table(spark, out, trips.MONTHLY_REPORT_SCHEMA)
    batches = [make_trip("2018-01-01", 60), make_trip("2025-07-01", 5)], [
        make_trip("2018-01-02", 180)
    ]
    ingest_with_replay(
        landing,
        partial(trips.start_monthly_report, report=report),
        TRIPS_SCHEMA,
        *batches,
        stop_in=out,
    )
    assert sorted(report.read().collect()) == [
        (2018, 1, "Winter", 2, 2, 2.0),
        (2025, 7, "Summer", 1, 0, None),
    ]


def test_hourly_flow_includes_late_rows_without_double_counting(spark, landing, out):
    flow = Table(spark, out, trips.HOURLY_FLOW_SCHEMA, monthly=True)
    trip = make_trip("2020-03-08 02:30", 1800, start_station_id="a", end_station_id="b")
    batches = [trip, make_trip("2024-01-01", start_station_id="a")], [trip]
    ingest_with_replay(
        landing,
        partial(trips.start_station_hourly_flow, flow=flow),
        TRIPS_SCHEMA,
        *batches,
        stop_in=out,
    )
    assert sorted(trips.station_hourly_flow(flow).collect()) == [
        ("a", datetime(2020, 3, 8, 2), 2, 0, -2),
        ("a", datetime(2024, 1, 1), 1, 0, -1),
        ("b", datetime(2020, 3, 8, 3), 0, 2, 2),
    ]


def test_rider_type_counts_deduplicate_records_across_restarts(spark, landing, out):
    counts = Table(spark, out, records.RIDER_TYPE_COUNTS_SCHEMA, monthly=True)
    first_row = make_modern_row(CSV_FILENAME, 2, "2021-01-01")
    second_row = make_modern_row(CSV_FILENAME, 3, "2021-01-01")
    ingest_with_replay(
        landing,
        partial(records.start_rider_type_counts, counts=counts),
        MODERN_ROWS_SCHEMA,
        [first_row] * 3,
        [first_row, second_row],
        stop_in=out,
    )
    assert counts.read().select("trip_date", "rider_type", "total_trips").collect() == [
        (date(2021, 1, 1), "member", 2)
    ]


def test_each_row_is_routed_to_one_sink_when_interrupted_between_sink_writes(
    spark, landing, out
):
    sinks = records.RoutingSinks.below(spark, out)
    start_query = partial(
        records.start_late_row_routing,
        loaded=make_df(spark, [make_trip("2021-01-01")]),
        routes=sinks,
    )
    rows = [
        make_modern_row(CSV_FILENAME, 2, "1/5/2021"),
        make_modern_row(CSV_FILENAME, 3, "2021-02-05"),
        make_modern_row(CSV_FILENAME, 4, "2021-01-05", ended_at="NA"),
    ]
    ingest_with_replay(
        landing, start_query, MODERN_ROWS_SCHEMA, rows, rows, stop_in=sinks.late.path
    )
    assert sinks.tally().collect() == [(CSV_FILENAME, 2, 2, 2)]
    assert sinks.late.read().first()["started_at"] == "1/5/2021"
    assert sinks.invalid.read().first()["reason"] == "missing_end"


def test_upsert_does_not_overwrite_newer_version_with_older(spark, landing, out):
    rides = Table(spark, out, DELIVERED_TRIPS_SCHEMA, monthly=True)
    first_batch = [
        make_modern_row(CSV_FILENAME, 2, "2021-01-01", "2024-02-01", ride_id="A"),
        make_modern_row(CSV_FILENAME, 3, "2021-01-01", ride_id="B"),
    ]
    second_batch = [
        make_modern_row(CSV_FILENAME, 4, "2021-05-01", ride_id="A"),
        make_modern_row(CSV_FILENAME, 5, "2021-06-01", ride_id="B", member_casual=None),
    ]
    ingest_with_replay(
        landing,
        partial(records.start_ride_upsert, rides=rides),
        MODERN_ROWS_SCHEMA,
        first_batch,
        second_batch,
        stop_in=out,
    )
    assert sorted(
        rides.read().select("ride_id", "month", "member_casual").collect()
    ) == [("A", 1, "member"), ("B", 6, None)]


def test_query_with_trigger_interval_keeps_running(spark, landing, out):
    report = Table(spark, out, trips.MONTHLY_REPORT_SCHEMA)
    query = trips.start_monthly_report(
        replace(landing, interval="100 milliseconds"), report
    )
    try:
        for expected_total in (1, 2):
            land_rows(make_df(spark, [make_trip()]), landing.folder)
            query.processAllAvailable()
            assert report.read().first()["total_trips"] == expected_total
    finally:
        query.stop()
