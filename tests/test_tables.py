"""Test table storage, scratch directories and raw file access."""

from datetime import datetime
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from spokehouse.operators.merge import upsert
from spokehouse.schema import HELD_FILES_SCHEMA, TRIPS_SCHEMA
from spokehouse.sources import paths
from spokehouse.sources.archives import unpack_archives
from spokehouse.sources.files import (
    TaskFileAccess,
    iter_folder_entries,
    safe_join,
    list_files,
)
from spokehouse.sources.scratch import materialise, scratch_path, scratch_scope
from spokehouse.sources.table import Table, WriteId
from spokehouse.sources.trip_table import TripTable
from tests.support import (
    assert_same_rows,
    write_files,
    make_df,
    get_scan_metric,
    stop_at_publish,
    make_trip,
    make_zip,
)

JANUARY, FEBRUARY = 2021 * 12, 2021 * 12 + 1


def rides(spark, *id_prefixes):
    """Return a DataFrame with one January and one February trip for each ride ID prefix."""
    return make_df(
        spark,
        [
            make_trip(f"2021-0{month}-15", ride_id=f"{prefix}{month}")
            for prefix in id_prefixes
            for month in (1, 2)
        ],
    )


def collect_ride_ids(df):
    return sorted(row["ride_id"] for row in df.select("ride_id").collect())


@pytest.fixture
def table(spark, tmp_path):
    return TripTable(spark, str(tmp_path / "trips table"))


def test_new_table_is_empty_with_full_schema(table):
    assert not table.exists()
    assert table.create().exists()
    assert table.trips().schema == TRIPS_SCHEMA
    assert table.trips().isEmpty()


def test_read_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, table.create().path, HELD_FILES_SCHEMA).read()


def test_append_keeps_duplicates_and_create_is_idempotent(spark, table):
    assert [
        table.append(rides(spark, "a")),
        table.append(rides(spark, "a")),
        table.append(rides(spark)),
    ] == [2, 2, 0]
    assert collect_ride_ids(table.create().trips()) == ["a1", "a1", "a2", "a2"]
    assert (
        table.holds("demo", 2021, 1)
        and not table.holds("other", 2021, 1)
        and not table.holds("demo", 2021, 3)
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(rides(spark, "a"))
    failing_df = rides(spark, "b").withColumn(
        "feed", F.when(F.col("month") == 1, "demo").otherwise(F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_ride_ids(table.trips()) == ["a1", "a2"]


def test_partition_overwrite_preserves_other_months_base_data_and_earlier_snapshots(
    spark, table, tmp_path
):
    base_path = str(tmp_path / "base")
    rides(spark, "a").write.parquet(base_path)
    table.create(base_path).append(rides(spark, "b"))
    snapshot_df = table.trips()
    table.replace(rides(spark, "c").filter("month = 1"), [JANUARY])
    assert collect_ride_ids(table.trips()) == ["a2", "b2", "c1"]
    table.replace(rides(spark), [FEBRUARY])
    assert collect_ride_ids(table.trips()) == ["c1"]
    assert collect_ride_ids(snapshot_df) == ["a1", "a2", "b1", "b2"]
    assert collect_ride_ids(spark.read.parquet(base_path)) == ["a1", "a2"]


def test_compaction_preserves_rows_and_reports_unused_folders(spark, table):
    table.append(rides(spark, "a"))
    table.append(rides(spark, "b"))
    assert table.unused_folders() == []
    table.compact()
    assert collect_ride_ids(table.trips()) == ["a1", "a2", "b1", "b2"]
    assert [Path(folder).name[:12] for folder in table.unused_folders()] == [
        "batch=000002",
        "batch=000001",
    ]


def test_append_with_write_id_is_idempotent(spark, table):
    for write_id in [
        WriteId("x", 0),
        WriteId("x", 0),
        WriteId("x", 1),
        WriteId("x", 0),
        WriteId("y", 0),
    ]:
        table.append(rides(spark, write_id.writer), write_id)
    assert collect_ride_ids(table.read([JANUARY])) == ["x1", "x1", "y1"]


def test_second_concurrent_commit_is_rejected(spark, table, monkeypatch):
    original_publish = paths.publish_text

    def publish_after_concurrent_write(*args):
        monkeypatch.undo()
        TripTable(spark, table.path).append(rides(spark, "a"))
        original_publish(*args)

    monkeypatch.setattr(paths, "publish_text", publish_after_concurrent_write)
    with pytest.raises(FileExistsError):
        table.append(rides(spark, "b"))
    assert collect_ride_ids(table.trips()) == ["a1", "a2"]


def test_clustering_preserves_rows_and_enables_data_skipping(spark, table):
    rows = [
        make_trip(f"{year}-{month:02d}-15", ride_id="plain")
        for year in (2020, 2021, 2022)
        for month in range(1, 13)
    ] * 5
    rows += [
        make_trip("2021-06-15", ride_id="misfiled", year=2020, month=1),
        make_trip("2020-02-01", 500 * 86400, ride_id="endless"),
        make_trip("2022-03-03", ride_id="rare", member_casual="Unknown"),
    ]
    table.append(make_df(spark, rows))
    for _ in range(2):
        table.arrange()
        assert_same_rows(table.trips(), make_df(spark, rows))

    day_bounds = datetime(2021, 6, 15), datetime(2021, 6, 16)
    assert collect_ride_ids(table.started_between(*day_bounds)) == [
        "misfiled",
        *["plain"] * 5,
    ]
    assert collect_ride_ids(table.ended_between(*day_bounds)) == [
        "endless",
        "misfiled",
        *["plain"] * 5,
    ]
    assert get_scan_metric(table.in_month(2021, 6), "numFiles") <= 2
    assert get_scan_metric(table.started_between(*day_bounds), "numPartitions") == 9
    assert get_scan_metric(table.started_between(*day_bounds), "numOutputRows") == 6
    assert get_scan_metric(table.ended_between(*day_bounds), "numOutputRows") == 7
    assert get_scan_metric(table.with_label("Unknown"), "numOutputRows") <= 6


def test_maintenance_is_incremental_resumable_and_releases_only_its_own_batches(
    spark, table
):
    TripTable(spark, table.path).append(rides(spark, "a"))
    assert collect_ride_ids(table.maintain()) == ["a1", "a2"]
    clustered_files = set(table.trips().inputFiles())
    table.append(rides(spark, "b").filter("month = 2"))
    with stop_at_publish(table.path):
        table.maintain()
    assert [collect_ride_ids(table.maintain()), collect_ride_ids(table.maintain())] == [
        ["b2"],
        [],
    ]
    assert collect_ride_ids(table.trips()) == [
        "a1",
        "a2",
        "b2",
    ] and clustered_files < set(table.trips().inputFiles())
    assert [Path(folder).name[:12] for folder in table.unused_folders()] == [
        "batch=000001"
    ]


def test_single_ride_upsert_rewrites_only_affected_files(spark, table):
    rows = [
        make_trip(ride_id=ride_id, feed=f"feed{i}")
        for i in range(40)
        for ride_id in "ab"
    ]
    table.append(make_df(spark, rows))
    original_files = set(table.trips().inputFiles())
    rows[0] |= {"member_casual": "casual"}
    upsert(table, make_df(spark, rows[:1]), ["feed", "ride_id"])
    assert_same_rows(table.trips(), make_df(spark, rows))
    assert table.trips().filter(~F.input_file_name().isin(*original_files)).count() <= 8


def test_small_writes_are_compacted_and_reads_need_few_commit_log_lookups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spokehouse.sources.table.SMALL_BATCHES", 3)
    files_table = Table(spark, str(tmp_path), HELD_FILES_SCHEMA)
    for i in range(10):
        files_table.append(
            spark.range(1, numPartitions=1).select(F.lit(i).alias("size_bytes")),
            WriteId("x", i),
        )
    exists_calls, original_exists = [], paths.exists
    monkeypatch.setattr(
        paths,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    stored_df = files_table.read()
    assert (
        len(exists_calls) <= 4
        and len({Path(file).parent for file in stored_df.inputFiles()}) <= 3
    )
    assert sorted(row["size_bytes"] for row in stored_df.collect()) == list(range(10))


def test_table_path_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="glob"):
        TripTable(spark, str(tmp_path / "trips[1]"))


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch_path(spark, "x")
    unscoped_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialise(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and unscoped_df.count() == 3


def test_unpack_avoids_member_name_collisions_and_leaves_no_output_for_corrupt_archive(
    spark, tmp_path
):
    # The corrupt archive and the path traversal member name are synthetic test data.
    corrupt_zip = make_zip("payload", compression=0).replace(b"payload", b"PAYLOAD")
    archives = {
        "a.zip": make_zip(b"\xff one"),
        "sub/a.zip": make_zip(b""),
        "up.zip": make_zip(("../x.csv", "x")),
        "bad.zip": corrupt_zip,
    }
    output_dir = tmp_path / "out"
    unpack_archives(
        list_files(spark, write_files(tmp_path / "in", archives), recursive=True),
        str(output_dir),
    )
    extracted = {
        str(path.relative_to(output_dir)): path.read_bytes()
        for path in output_dir.rglob("*")
        if path.is_file()
    }
    assert extracted == {
        "a.zip.csv": b"\xff one",
        "sub/a.zip.csv": b"",
        "up.zip.csv": b"x",
    }


def test_file_is_listed_only_after_write_completes(spark, tmp_path):
    with TaskFileAccess().create(f"file:{tmp_path}/a.csv") as stream:
        stream.write(b"half")
        assert list_files(spark, str(tmp_path)).isEmpty()
    assert list_files(spark, str(tmp_path)).collect() == [
        ("a.csv", f"file:{tmp_path}/a.csv", 4)
    ]


@pytest.mark.parametrize("name", ["../x", "/x", "a/../../x", "a//b", ""])
def test_safe_join_rejects_path_traversal_and_empty_segments(name):
    with pytest.raises(ValueError):
        safe_join("file:/data", name)


def test_local_and_generic_filesystems_list_same_entries(tmp_path):
    folder = write_files(
        tmp_path,
        {
            "a.csv": "1234",
            "empty.zip": b"",
            "sub/b.csv": "1",
            f".{'0' * 32}.draft": "1",
        },
    )
    (tmp_path / "dangling").symlink_to(tmp_path / "absent")
    for filesystem in fs.LocalFileSystem(), fs.SubTreeFileSystem(
        "/", fs.LocalFileSystem()
    ):
        sizes_by_name = {
            Path(path).name: size
            for path, size in iter_folder_entries(filesystem, folder)
        }
        assert sizes_by_name == {"a.csv": 4, "empty.zip": 0, "sub": None}


def test_local_folder_listing_is_lazy(tmp_path):
    entries = iter_folder_entries(
        fs.LocalFileSystem(), write_files(tmp_path, {"a.csv": "", "b.csv": ""})
    )
    assert next(entries)[1] == 0
    write_files(tmp_path, {"a.csv": "123", "b.csv": "123"})
    assert [size for _, size in entries] == [3]
