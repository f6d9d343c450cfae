"""Compare the archive, CSV and listing queries with brute-force reference implementations."""

import hashlib
from collections import Counter, defaultdict
from datetime import datetime
from operator import itemgetter
from statistics import fmean

from spokehouse.functions.headers import LEGACY_HEADERS
from spokehouse.plans.queries import VARIED_HEADERS
from spokehouse.schema import RECORD_COLUMNS
from tests import brute_force
from tests.brute_force import base_name, feed_month_dict, parse_feed_month
from tests.support import assert_same_rows, read_stored_rows

month_key = itemgetter("feed", "year", "month")


def test_listing_manifest(result, data_dir):
    expected = [
        dict(
            object_key=key,
            file_name=base_name(key),
            first_listed=min(times),
            last_listed=max(times),
        )
        | feed_month_dict(parse_feed_month(key, ".zip"))
        for key, times in brute_force.listed_times(data_dir).items()
    ]
    assert_same_rows(result, expected)


def test_pending_archives(result, data_dir):
    pending = brute_force.pending_keys(data_dir)
    expected = [
        dict(file_name=name, object_key=keys[0], key_count=len(keys))
        for name, keys in pending.items()
    ]
    assert_same_rows(result, expected)


def test_stream_listing_discovery(result, data_dir):
    listed_times = brute_force.listed_times(data_dir)
    expected = []
    for name, keys in brute_force.pending_keys(data_dir).items():
        first_listed, key = min((min(listed_times[key]), key) for key in keys)
        expected.append(dict(file_name=name, object_key=key, first_listed=first_listed))
    assert_same_rows(result, expected)


def test_republished_archives(result, data_dir):
    entries_by_key = defaultdict(list)
    downloads = brute_force.held_files(data_dir)
    expected = []
    for page, element in brute_force.listed_elements(data_dir, "Contents"):
        fields = {
            child.localName: brute_force.xml_text(child) for child in element.childNodes
        }
        if fields["Key"].endswith(".zip") and fields.get("ETag"):
            entries_by_key[fields["Key"]].append(
                (page["fetched_at"], page["listing_id"], fields["ETag"])
            )
    for key, entries in entries_by_key.items():
        current_etag, versions = max(entries)[2], len({etag for *_, etag in entries})
        current_since = min(time for time, _, etag in entries if etag == current_etag)
        is_stale = (
            base_name(key) in downloads
            and downloads[base_name(key)]["downloaded_at"] < current_since
        )
        if versions > 1:
            expected.append(
                dict(
                    object_key=key,
                    versions=versions,
                    current_etag=current_etag,
                    current_since=current_since,
                    held_earlier=is_stale,
                )
            )
    assert_same_rows(result, expected)


def test_download_integrity_audit(result, data_dir):
    listed_sizes, expected = defaultdict(list), []
    for page, element in brute_force.listed_elements(data_dir, "Contents"):
        fields = {
            child.localName: brute_force.xml_text(child) for child in element.childNodes
        }
        if "Size" in fields:
            listed_sizes[base_name(fields["Key"])].append(
                (page["fetched_at"], int(fields["Size"]))
            )
    for name, download in brute_force.held_files(data_dir).items():
        latest_sizes = [
            size
            for time, size in listed_sizes[name]
            if time == max(listed_sizes[name])[0]
        ]
        if latest_sizes and download["size_bytes"] not in latest_sizes:
            problem = (
                "cut_short"
                if download["size_bytes"] < max(latest_sizes)
                else "oversized"
            )
            is_outdated = any(
                size == download["size_bytes"] for _, size in listed_sizes[name]
            )
            expected.append(
                download
                | dict(
                    listed_bytes=max(latest_sizes),
                    problem="outdated" if is_outdated else problem,
                )
            )
    assert expected
    assert_same_rows(result, expected)


def test_month_coverage_audit(result, data_dir):
    listed, downloaded = (
        {parse_feed_month(name, ".zip") for name in names if name.endswith(".zip")}
        for names in (
            brute_force.listed_times(data_dir),
            brute_force.held_files(data_dir),
        )
    )
    expected = [
        feed_month_dict(month)
        | dict(
            total_trips=count,
            problem="thin" if count else "missing",
            listed=month in listed,
            held=month in downloaded,
        )
        for month, count in brute_force.find_incomplete_months(data_dir).items()
    ]
    assert_same_rows(result, expected)


def test_mend_thin_months(result, data_dir):
    def ride_key(row):
        source_id = (
            None if (row["ride_id"] or "").startswith("legacy_") else row["ride_id"]
        )
        return (
            month_key(row),
            source_id,
            *itemgetter("started_at", "ended_at", "start_station_id", "end_station_id")(
                row
            ),
        )

    incomplete_months = brute_force.find_incomplete_months(data_dir)
    expected = []
    source_rows, _ = brute_force.bulk_load(data_dir, [])
    existing_keys = set(map(ride_key, read_stored_rows(data_dir, "trips")))
    source_files = {month_key(row): row["source_file"] for row in source_rows}
    rows_added = Counter(
        month_key(row) for row in source_rows if ride_key(row) not in existing_keys
    )
    for month, rows_before in incomplete_months.items():
        outcome = dict(
            source_file=source_files.get(month),
            rows_before=rows_before,
            rows_after=rows_before + rows_added[month],
        )
        expected.append(
            feed_month_dict(month)
            | outcome
            | dict(problem="thin" if rows_before else "missing")
        )
    assert_same_rows(result, expected)


def test_configured_archive_load(result, data_dir):
    column_mapping = {
        header: name
        for name in RECORD_COLUMNS
        for header in (name, LEGACY_HEADERS.get(name, name))
    }
    column_mapping |= {header.upper(): name for header, name in column_mapping.items()}
    column_mapping |= {
        header: name for name, headers in VARIED_HEADERS.items() for header in headers
    }
    rows_by_month = {}
    for key, archive in brute_force.archives(data_dir).items():
        archive.header = [column_mapping.get(header, "") for header in archive.header]
        if (
            parse_feed_month(key)
            and key.lower().endswith(".zip")
            and not rows_by_month.get(parse_feed_month(key))
        ):
            rows_by_month[parse_feed_month(key)] = archive.trips(
                loose=False, synthetic_ids=True
            )
    assert_same_rows(result, [row for rows in rows_by_month.values() for row in rows])


def group_by_month(rows):
    rows_by_month = defaultdict(list)
    for row in rows:
        rows_by_month[row["year"], row["month"]].append(row)
    return [
        (dict(year=year, month=month, total_trips=len(rows)), rows)
        for (year, month), rows in rows_by_month.items()
    ]


def test_listing_to_reports(result, data_dir):
    expected = []
    for summary, rows in group_by_month(
        read_stored_rows(data_dir, "trips")
        + brute_force.incremental_ingest(data_dir)[0]
    ):
        durations = [
            row["ended_at"] - row["started_at"]
            for row in rows
            if row["started_at"] and row["ended_at"]
        ]
        valid_minutes = [
            duration.total_seconds() / 60
            for duration in durations
            if 60 <= duration.total_seconds() <= 3600
        ]
        rider_counts = Counter(
            (row["member_casual"] or "").lower().strip() for row in rows
        )
        summary |= dict(
            member_trips=rider_counts["member"], casual_trips=rider_counts["casual"]
        )
        new_trips = sum("source_file" in row for row in rows)
        expected.append(
            summary
            | dict(
                new_trips=new_trips,
                avg_duration_min=fmean(valid_minutes) if valid_minutes else None,
            )
        )
    assert_same_rows(result, expected)


def test_maintain_read_layout(result, data_dir):
    expected = []
    for summary, rows in group_by_month(read_stored_rows(data_dir, "trips")):
        starts, ends = (
            [row[name] for row in rows if row[name]]
            for name in ("started_at", "ended_at")
        )
        new_trips = sum(start >= datetime(2025, 7, 16) for start in starts)
        summary |= dict(
            first_start=min(starts, default=None), last_end=max(ends, default=None)
        )
        expected.append(
            summary
            | dict(
                new_trips=new_trips, rows_rewritten=new_trips, rows_rewritten_again=0
            )
        )
    assert_same_rows(result, expected)


def test_unpack_archives(result, data_dir):
    expected = [
        dict(
            object_key=key,
            status="unpacked" if archive.member else archive.fault,
            member_count=archive.member_count,
            member_name=archive.member,
            csv_bytes=archive.member and len(archive.content),
            csv_sha256=archive.member and hashlib.sha256(archive.content).hexdigest(),
        )
        for key, archive in brute_force.archives(data_dir).items()
    ]
    assert_same_rows(result, expected)


def test_archive_record_scan(result, data_dir):
    expected = [
        dict(
            object_key=key,
            member_name=archive.member,
            row_index=index,
            header=archive.header,
            cells=cells,
        )
        for key, archive in brute_force.archives(data_dir).items()
        for index, cells in enumerate(archive.records)
    ]
    assert_same_rows(result, expected)


def test_resolve_headers(result, data_dir):
    expected = []
    for file in read_stored_rows(data_dir, "csv_files"):
        header = next(iter(brute_force.split_csv_records(file["body"])[0]), [])
        column_indices = {
            target: brute_force.find_column_index(header, target, loose=True)
            for target in LEGACY_HEADERS
        }
        accepted = None not in (
            column_indices["started_at"],
            column_indices["ended_at"],
        )
        for target, index in column_indices.items():
            source = dict(
                source_header=None if index is None else header[index],
                source_position=index,
            )
            expected.append(
                dict(
                    file_name=file["file_name"],
                    target_column=target,
                    accepted=accepted,
                    **source,
                )
            )
    assert_same_rows(result, expected)


def test_schema_drift_timeline(result, data_dir):
    archives = brute_force.archives(data_dir)
    valid_archives = [
        (parse_feed_month(key), key)
        for key in archives
        if parse_feed_month(key, ".zip") and not archives[key].fault
    ]
    previous_headers, expected = defaultdict(list), []
    for month, key in sorted(valid_archives):
        old_header = previous_headers[month[0]]
        new_header = archives[key].header
        if new_header != old_header:
            diff = dict(
                added=sorted(set(new_header) - set(old_header)),
                removed=sorted(set(old_header) - set(new_header)),
            )
            expected.append(
                dict(
                    object_key=key, header=new_header, **feed_month_dict(month), **diff
                )
            )
        previous_headers[month[0]] = new_header
    assert_same_rows(result, expected)


def test_csv_folder_load(result, data_dir):
    expected = []
    for file in read_stored_rows(data_dir, "csv_files"):
        expected += brute_force.Export.from_csv(
            file["file_name"], file["body"].encode()
        ).trips(True, synthetic_ids=True)
    for row in expected:
        row["file_name"] = row.pop("source_file")
    assert_same_rows(result, expected)


def test_bulk_load_archives(result, data_dir):
    assert_same_rows(result, brute_force.bulk_load(data_dir, [])[0])


def test_bulk_load_report(result, data_dir):
    _, expected = brute_force.bulk_load(data_dir, brute_force.loaded_months(data_dir))
    assert_same_rows(result, expected)


def test_archives_to_reports(result, data_dir):
    rows_by_month, expected = defaultdict(list), []
    for row in brute_force.bulk_load(data_dir, [])[0]:
        rows_by_month[row["year"], row["month"]].append(row)
    for (year, month), rows in rows_by_month.items():
        seconds = [
            (row["ended_at"] - row["started_at"]).total_seconds() for row in rows
        ]
        valid_seconds = [duration for duration in seconds if 60 <= duration <= 3600]
        rider_types = [(row["member_casual"] or "").lower().strip() for row in rows]
        expected.append(
            dict(
                year=year,
                month=month,
                season=["Winter", "Spring", "Summer", "Autumn"][month % 12 // 3],
                total_trips=len(rows),
                avg_duration_min=(
                    sum(valid_seconds) / len(valid_seconds) / 60
                    if valid_seconds
                    else None
                ),
                member_trips=rider_types.count("member"),
                casual_trips=rider_types.count("casual"),
            )
        )
    assert_same_rows(result, expected)


def test_incremental_ingest(result, data_dir):
    assert_same_rows(result, brute_force.incremental_ingest(data_dir)[0])


def test_incremental_ingest_report(result, data_dir):
    assert_same_rows(result, brute_force.incremental_ingest(data_dir)[1])


def test_retry_unloaded_downloads(result, data_dir):
    archives = brute_force.archives(data_dir)
    loaded_months = brute_force.loaded_months(data_dir)
    sizes = {
        row["object_key"]: len(row["content"])
        for row in read_stored_rows(data_dir, "trip_archives")
    }
    added_months, expected = set(), []
    for name, download in sorted(brute_force.held_files(data_dir).items()):
        month = parse_feed_month(name)
        if not month or month in loaded_months:
            continue
        outcome = dict(size_differs=None, status="not_found", rows_added=0)
        if name in archives:
            status = archives[name].problem(loose=True) or (
                "already_loaded" if month in added_months else "loaded"
            )
            count = len(archives[name].months()[month]) if status == "loaded" else 0
            outcome = dict(
                size_differs=sizes[name] != download["size_bytes"],
                status=status,
                rows_added=count,
            )
            added_months |= {month} if count else set()
        expected.append(dict(file_name=name, **feed_month_dict(month), **outcome))
    assert_same_rows(result, expected)


def test_stream_archive_ingest(result, data_dir):
    archives = brute_force.archives(data_dir)
    loaded_months = brute_force.loaded_months(data_dir)
    expected = []
    for _, key in sorted(
        (row["published_at"], row["object_key"])
        for row in read_stored_rows(data_dir, "trip_archives")
    ):
        for month, rows in archives[key].months().items():
            if key.endswith(".zip") and month not in loaded_months:
                loaded_months.add(month)
                expected += rows
    assert_same_rows(result, expected)
