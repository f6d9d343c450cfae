"""Test how batch jobs update stored state: idempotency, crash recovery and large archives.

All test files, including the corrupt ones, are synthetic.
"""

import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spokehouse.plans import deliveries, repair
from spokehouse.plans.bulk import bulk_load
from spokehouse.plans.csv_folder import load_csv_folder
from spokehouse.plans.full_run import run_bulk_pipeline
from spokehouse.plans.incremental import incremental_ingest, retry_unloaded_downloads
from spokehouse.plans.summary import MonthlySummary
from spokehouse.reports.charts import chart_points, write_chart_tables
from spokehouse.schema import (
    DELIVERED_TRIPS_SCHEMA,
    LEGACY_ROWS_SCHEMA,
    MODERN_ROWS_SCHEMA,
    TRIP_ARCHIVES_SCHEMA,
)
from spokehouse.sources.dataset import read_table
from spokehouse.sources.downloads import DownloadFolder
from spokehouse.sources.exports import block_records, read_blocks
from spokehouse.sources.files import list_files
from spokehouse.sources.table import Table
from spokehouse.sources.trip_table import TripTable
from tests.support import (
    assert_same_rows,
    make_modern_row,
    make_export_csv,
    write_files,
    make_df,
    get_physical_plan,
    collect_rows,
    stop_at_publish,
    make_trip,
    make_zip,
)


@pytest.fixture
def table(spark, tmp_path):
    return TripTable(spark, str(tmp_path / "trips"))


def count_rows_by_month(table):
    return dict(
        table.read()
        .groupBy(F.format_string("%s %d-%02d", "feed", "year", "month"))
        .count()
        .collect()
    )


def collect_statuses(report):
    return dict(report.select(report.columns[0], "status").collect())


def make_three_monthly_archives():
    return {
        f"20210{month}-demo-tripdata.zip": make_zip(
            make_export_csv(*[f"2021-0{month}-01"] * month)
        )
        for month in (1, 2, 3)
    }


def test_bulk_load_resumes_after_crash_and_ignores_uncommitted_month(tmp_path, table):
    input_dir = write_files(tmp_path / "in", make_three_monthly_archives())
    table.create()
    with stop_at_publish(table.path, after=1):
        bulk_load(input_dir, table, step_bytes=1)
    assert list((tmp_path / "trips").rglob("month=2/*.parquet"))
    assert count_rows_by_month(table) == {"demo 2021-01": 1}

    committed_files = set(table.read().inputFiles())
    assert sorted(collect_statuses(bulk_load(input_dir, table)).values()) == [
        "already_loaded",
        "loaded",
        "loaded",
    ]
    assert set(collect_statuses(bulk_load(input_dir, table)).values()) == {
        "already_loaded"
    }
    assert count_rows_by_month(table) == {
        "demo 2021-01": 1,
        "demo 2021-02": 2,
        "demo 2021-03": 3,
    }
    assert committed_files < set(table.read().inputFiles())


def test_bulk_load_does_not_open_archives_for_loaded_months(
    spark, tmp_path, table, monkeypatch
):
    table.append(make_df(spark, [make_trip("2021-01-05")]))
    monkeypatch.setattr(
        "spokehouse.plans.bulk.stage_files",
        lambda *_, **__: pytest.fail("an archive was opened"),
    )
    input_dir = write_files(
        tmp_path / "in",
        {
            "202101-demo-tripdata.zip": b"",
            "notes.zip": b"",
            "sub/202102-demo-tripdata.zip": b"",
        },
    )
    assert collect_statuses(bulk_load(input_dir, table)) == {
        "202101-demo-tripdata.zip": "already_loaded",
        "notes.zip": "bad_name",
    }


def test_backfill_preserves_existing_trips_and_reports_all_added_rows(
    spark, tmp_path, table
):
    matched_trip = make_trip(
        "2021-02-01", 0, ride_id="R0", start_station_id="1", end_station_id="2"
    )
    sparse_month_trips = [
        matched_trip,
        make_trip("2021-02-01"),
        make_trip("2021-04-01"),
        make_trip("2021-02-01", feed="other"),
    ]
    table.append(make_df(spark, [make_trip("2021-01-01")] * 100 + sparse_month_trips))
    existing_files = set(table.read().inputFiles())
    extra_archives = {
        "202104-demo-tripdata.zip": b"",
        "202109-demo-tripdata.zip": make_zip(make_export_csv("2021-09-01")),
    }
    input_dir = write_files(
        tmp_path / "in", make_three_monthly_archives() | extra_archives
    )
    expected = {
        "demo 2021-01": 100,
        "demo 2021-02": 3,
        "demo 2021-03": 3,
        "demo 2021-04": 1,
        "other 2021-02": 1,
    }
    for expected_added in (4, 0):
        report = repair.backfill_incomplete_months(input_dir, table)
        assert (
            sum(row["rows_after"] - row["rows_before"] for row in report.collect())
            == expected_added
        )
        assert count_rows_by_month(table) == expected
    assert existing_files < set(table.read().inputFiles())


@pytest.mark.parametrize("loader", ["bulk", "incremental"])
def test_new_export_format_requires_only_configuration(spark, tmp_path, table, loader):
    content = make_zip("l'heure [a]\\,Fin.*,Fine\n2021-03-01,2021-03-02,x")
    input_dir = write_files(tmp_path / "in", {"Lyon_3.2021.zip": content})
    settings = {
        "aliases": {"started_at": ["l'heure [a]\\"], "ended_at": ["Fin.*"]},
        "name_pattern": r"(?P<feed>[A-Za-z]+)_(?P<month>\d+)\.(?P<year>\d{4})\.zip",
    }
    if loader == "bulk":
        bulk_load(input_dir, table, **settings)
    else:
        store_df = list_files(spark, input_dir)
        incremental_ingest(
            store_df,
            store_df,
            DownloadFolder(spark, str(tmp_path / "downloads")),
            table,
            **settings,
        )
    loaded_df = table.trips().select("feed", "year", "month", "ended_at")
    assert loaded_df.collect() == [("lyon", 2021, 3, datetime(2021, 3, 2))]


def test_interrupted_incremental_ingest_preserves_committed_batches(
    spark, tmp_path, table
):
    archives = {
        f"202101-feed{i}-tripdata.zip": make_zip(make_export_csv("2021-01-01"))
        for i in range(8)
    }
    store_df = list_files(spark, write_files(tmp_path / "store", archives))
    downloads = DownloadFolder(spark, str(tmp_path / "downloads"))
    with stop_at_publish(table.path, after=1):
        incremental_ingest(store_df, store_df, downloads, table, step_archives=4)
    committed_count = downloads.held().count()
    assert 0 < committed_count == table.read().count() < 8
    assert (
        incremental_ingest(store_df, store_df, downloads, table).count()
        == 8 - committed_count
        and table.read().count() == 8
    )


def test_quarantine_rerun_after_crash_writes_each_row_once(spark, tmp_path):
    raw_df = make_df(
        spark,
        [make_modern_row("a.csv", 2, "2021-01-01"), make_modern_row("a.csv", 3, "junk")]
        * 2,
        MODERN_ROWS_SCHEMA,
    )
    accepted = Table(
        spark, str(tmp_path / "accepted"), DELIVERED_TRIPS_SCHEMA, monthly=True
    )
    quarantine = Table(spark, str(tmp_path / "rejected"), deliveries.QUARANTINE_SCHEMA)
    with stop_at_publish(accepted.path):
        deliveries.quarantine_invalid_rows(
            make_df(spark, [], LEGACY_ROWS_SCHEMA), raw_df, accepted, quarantine
        )
    deliveries.quarantine_invalid_rows(
        make_df(spark, [], LEGACY_ROWS_SCHEMA), raw_df, accepted, quarantine
    )
    assert accepted.read().count() == quarantine.read().count() == 2


def test_quarantined_row_is_accepted_after_correction(spark, tmp_path):
    accepted = Table(
        spark, str(tmp_path / "accepted"), DELIVERED_TRIPS_SCHEMA, monthly=True
    )
    quarantine = Table(spark, str(tmp_path / "rejected"), deliveries.QUARANTINE_SCHEMA)
    for start in ("01.01.2021", "2021-01-01"):
        raw_df = make_df(
            spark, [make_modern_row("a.csv", 2, start)], MODERN_ROWS_SCHEMA
        )
        deliveries.quarantine_invalid_rows(
            make_df(spark, [], LEGACY_ROWS_SCHEMA), raw_df, accepted, quarantine
        )
    assert accepted.read().count() == quarantine.read().count() == 1


def test_csv_folder_load_appends_only_new_files(tmp_path, table):
    for name in ("1-demo-a.csv", "2-demo-b.csv"):
        report = load_csv_folder(
            write_files(tmp_path / "in", {name: make_export_csv("2021-01-01")}), table
        )
    assert collect_statuses(report) == {
        "1-demo-a.csv": "already_loaded",
        "2-demo-b.csv": "loaded",
    }
    assert count_rows_by_month(table) == {"demo 2021-01": 2}


def test_inline_archive_content_can_be_read_in_one_scan(spark, awkward_dir):
    blocks_df = read_blocks(
        read_table(spark, awkward_dir, "trip_archives"), zipped=True, one_pass=True
    )
    assert get_physical_plan(blocks_df).count("ReadSchema") == 1


@pytest.mark.parametrize("given_by", ["path", "content"])
def test_large_archive_is_split_across_partitions_and_preserves_row_indices(
    spark, tmp_path, given_by
):
    lines = [f'{i},"line\n{hash((i, 1)):x}"' for i in range(200_000)]
    content = make_zip(
        "\n".join(["number,text", *lines]), compression=zipfile.ZIP_STORED
    )
    if given_by == "path":
        files_df = list_files(spark, write_files(tmp_path, {"large.zip": content}))
    else:
        files_df = make_df(
            spark,
            [{"object_key": "large.zip", "content": content}],
            TRIP_ARCHIVES_SCHEMA,
        )
    records_df = block_records(read_blocks(files_df, zipped=True)).withColumn(
        "task", F.spark_partition_id()
    )
    match_count_expr = F.count_if(
        F.col("cells")[0] == F.col("row_index").cast("string")
    )
    row_count, match_count, partition_count = records_df.agg(
        F.count("*"), match_count_expr, F.count_distinct("task")
    ).first()
    assert row_count == match_count == len(lines) and partition_count > 1


def test_skewed_files_are_partitioned_by_size_not_count(spark, tmp_path):
    files = {
        f"2021{1 + i // 20:02d}-feed{i}.csv": "n\n" + "1\n" * (2000 if i < 20 else 50)
        for i in range(240)
    }
    records_df = block_records(
        read_blocks(list_files(spark, write_files(tmp_path, files)), zipped=False)
    )
    partition_sizes = [
        count
        for _, count in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20 * 2000 + 220 * 50
    assert (
        max(partition_sizes)
        <= 2.5 * sum(partition_sizes) / spark.sparkContext.defaultParallelism + 2000
    )


@pytest.mark.parametrize("ending", ['"left open', "," * 20])
def test_parse_error_in_last_block_rejects_entire_file(tmp_path, table, ending):
    files = {
        "long.csv": make_export_csv(*["2021-01-01"] * 30_000) + "\n" + ending,
        "x-demo-y.csv": make_export_csv("2021-02-01", "junk"),
    }
    report = load_csv_folder(
        write_files(tmp_path / "in", files | {"ids.csv": "ride_id\nR1"}), table
    )
    assert sorted(report.collect()) == [
        ("ids.csv", "missing_columns", 0, 0),
        ("long.csv", "bad_csv", 0, 0),
        ("x-demo-y.csv", "loaded", 1, 1),
    ]
    assert count_rows_by_month(table) == {"demo 2021-02": 1}


def test_incremental_ingest_recovers_from_crash_and_is_idempotent(
    spark, tmp_path, table
):
    store_df = list_files(
        spark,
        write_files(
            tmp_path / "store",
            {
                f"old/{key}": value
                for key, value in make_three_monthly_archives().items()
            },
        ),
        recursive=True,
    )
    downloads = DownloadFolder(
        spark,
        write_files(
            tmp_path / "downloads", {"202101-demo-tripdata.zip": b"held before"}
        ),
    )
    with stop_at_publish(table.path):
        incremental_ingest(store_df, store_df, downloads, table)
    assert downloads.held().count() == 1

    assert set(
        collect_statuses(
            incremental_ingest(store_df, store_df, downloads, table)
        ).values()
    ) == {"added"}
    assert (tmp_path / "downloads/202103-demo-tripdata.zip").read_bytes() == (
        tmp_path / "store/old/202103-demo-tripdata.zip"
    ).read_bytes()
    assert downloads.held().count() == 3

    files_before = sorted(tmp_path.rglob("*"))
    assert incremental_ingest(store_df, store_df, downloads, table).isEmpty()
    assert sorted(tmp_path.rglob("*")) == files_before
    assert count_rows_by_month(table) == {"demo 2021-02": 2, "demo 2021-03": 3}


def test_retry_loads_file_name_month_once_and_leaves_failures_pending(
    spark, tmp_path, table, without_broadcast
):
    archives = {
        "202101-demo-tripdata.zip": make_zip(
            make_export_csv("2021-01-01", "2021-02-01")
        ),
        "202103-demo-tripdata.zip": b"cut",
    }
    store_df = list_files(spark, write_files(tmp_path / "store", archives))
    downloads = DownloadFolder(
        spark, write_files(tmp_path / "downloads", dict.fromkeys(archives, b"cut"))
    )
    first_report = retry_unloaded_downloads(store_df, downloads, table)
    assert sorted(
        first_report.select("status", "size_differs", "rows_added").collect()
    ) == [("bad_archive", False, 0), ("loaded", True, 1)]
    assert collect_statuses(retry_unloaded_downloads(store_df, downloads, table)) == {
        "202103-demo-tripdata.zip": "bad_archive"
    }
    assert table.trips().select("month", "member_casual").collect() == [(1, "member")]


def test_bulk_pipeline_is_idempotent_and_reports_are_overwritten(
    spark, tmp_path, table
):
    input_dir = write_files(tmp_path / "in", make_three_monthly_archives())
    reports_dir = str(tmp_path / "reports")
    run_bulk_pipeline(input_dir, table, reports_dir)
    trips = collect_rows(table.read())
    points = collect_rows(chart_points(spark, reports_dir))
    files_before = sorted((tmp_path / "trips").rglob("*.parquet"))
    run_bulk_pipeline(input_dir, table, reports_dir)
    assert sorted((tmp_path / "trips").rglob("*.parquet")) == files_before and len(
        files_before
    ) == len(table.read().inputFiles())
    assert_same_rows(table.read(), trips)
    assert_same_rows(chart_points(spark, reports_dir), points)
    write_chart_tables(make_df(spark, []), reports_dir)
    assert (
        chart_points(spark, reports_dir).select("report", "y_value").collect()
        == [("season_duration", None)] * 4
    )


@pytest.fixture
def revision(spark, table):
    """Seed the table and return a revision that moves ride R1 to another month and adds a new ride."""
    existing_trips = [make_trip("2021-01-31", ride_id="R1")] * 2 + [
        make_trip("2021-01-09", ride_id="R2"),
        make_trip("2021-01-05", ride_id="R1", feed="other"),
    ]
    table.append(make_df(spark, existing_trips))
    name = "202101-demo-tripdata-rev1.csv"
    return make_df(
        spark,
        [
            make_modern_row(name, 2, "2021-02-01", ride_id="R1"),
            make_modern_row(name, 3, "2021-01-20", ride_id="R3"),
        ],
        MODERN_ROWS_SCHEMA,
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            deliveries.append_new_months,
            {"demo 2021-01": 3, "demo 2021-02": 1, "other 2021-01": 1},
        ),
        (repair.replace_reissued_months, {"demo 2021-01": 2, "other 2021-01": 1}),
        (
            repair.upsert_revised_rides,
            {"demo 2021-01": 2, "demo 2021-02": 1, "other 2021-01": 1},
        ),
    ],
)
def test_table_update_is_atomic_and_idempotent(
    table, revision, without_broadcast, job, expected
):
    before = collect_rows(table.trips())
    with stop_at_publish(table.path):
        job(revision, table)
    assert_same_rows(table.trips(), before)
    job(revision, table)
    after = collect_rows(table.trips())
    assert count_rows_by_month(table) == expected
    job(revision, table)
    assert_same_rows(table.trips(), after)


def test_summary_refresh_is_idempotent(spark, tmp_path):
    summary = MonthlySummary(spark, str(tmp_path))
    summary.rebuild(make_df(spark, [make_trip("2021-01-01", 100)]))
    for _ in range(2):
        summary.refresh(
            make_df(
                spark,
                [
                    make_trip("2021-01-02", 999),
                    make_trip("2021-01-03", 300, feed="new"),
                    make_trip("2021-01-04", 5, feed="new"),
                ],
            )
        )
        assert summary.read().collect() == [(2021, 1, 3, 2, 2, 200.0)]


def test_deduplication_keeps_preferred_record_and_is_idempotent(spark):
    rows = [
        make_trip(ride_id="R1", seconds=60),
        make_trip(ride_id="R1", seconds=90),
        make_trip(ride_id="R1", seconds=999, month=4),
    ]
    rows += [make_trip(ride_id="legacy_0")] * 2 + [
        make_trip(ride_id="legacy_0", seconds=1)
    ]
    deduped_df = repair.deduplicate_trips(make_df(spark, rows))
    assert sorted(deduped_df.select("ride_id", "ended_at", "copies").collect()) == [
        ("R1", datetime(2021, 3, 1, 8, 1, 30), 3),
        ("legacy_0", datetime(2021, 3, 1, 8, 0, 1), 1),
        ("legacy_0", datetime(2021, 3, 1, 8, 10), 2),
    ]
    assert_same_rows(
        repair.deduplicate_trips(deduped_df.drop("copies")).drop("copies"),
        deduped_df.drop("copies"),
    )
