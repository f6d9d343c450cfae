"""Plain Python reference implementations of the parsers and loaders, sharing no parsing code with the library."""

import csv
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from spokehouse.functions.cells import MISSING_MARKERS
from spokehouse.functions.headers import LEGACY_HEADERS
from spokehouse.schema import RECORD_COLUMNS
from tests.support import read_stored_rows


def base_name(key):
    return key.split("/")[-1]


def parse_feed(key):
    parts = base_name(key).split("-")
    return parts[1].lower() if len(parts) > 2 else ""


def parse_feed_month(key, suffix=""):
    """Parse (feed, year, month) from an object key, or return None if the file name doesn't match."""
    parts = base_name(key).lower().split("-", 2)
    if (
        len(parts) == 3
        and re.fullmatch("[0-9]{6}", parts[0])
        and parts[2].startswith("tripdata" + suffix)
    ):
        if 1 <= int(parts[0][4:]) <= 12:
            return parts[1], int(parts[0][:4]), int(parts[0][4:])
    return None


def feed_month_dict(values):
    return dict(zip(["feed", "year", "month"], values or [None] * 3))


def parse_time(text):
    day, *time_part = re.split("[ T]", text or "", maxsplit=1)
    if match := re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", day):
        year, month, day = map(int, match.groups())
    elif match := re.fullmatch("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", day):
        month, day, year = map(int, match.groups())
    else:
        return None
    match = re.fullmatch(
        r"([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?",
        time_part[0] if time_part else "0:00",
    )
    if not match or not 1678 <= year <= 2261:
        return None
    hour, minute, second, fraction = match.groups("0")
    try:
        return datetime(
            year,
            month,
            day,
            int(hour),
            int(minute),
            int(second),
            int(fraction.ljust(6, "0")),
        )
    except ValueError:
        return None


def find_column_index(header, target, loose):
    aliases = [target, LEGACY_HEADERS.get(target, target)]
    for index, name in enumerate(header):
        if not (loose and target in LEGACY_HEADERS):
            if name in aliases:
                return index
        elif any(alias.lower() in name.lower() for alias in aliases):
            if not (target.endswith("name") and "station number" in name.lower()):
                return index
    return None


def parse_cell(name, cell):
    if cell is None:
        return None
    if name.endswith("_at"):
        return parse_time(cell)
    if name.endswith(("_lat", "_lng")):
        return float(cell) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell) else None
    return (
        cell[:-2]
        if name.endswith("station_id") and re.fullmatch(r"[0-9]+\.0", cell)
        else cell
    )


def split_csv_records(text):
    """Return the CSV records and whether the last quoted field is closed."""
    *lines, last = filter(
        None,
        csv.reader(io.StringIO(text.removeprefix(chr(0xFEFF)) + "\nEND", newline="")),
    )
    return lines, last == ["END"]


@dataclass
class Export:
    key: str
    fault: str | None = None
    member: str | None = None
    member_count: int | None = None
    content: bytes | None = None
    header: list = field(default_factory=list)
    records: list = field(default_factory=list)

    @classmethod
    def from_csv(cls, key, content, **metadata):
        try:
            lines, quotes_closed = split_csv_records(content.decode())
        except UnicodeDecodeError:
            lines, quotes_closed = [], False
        if not (lines and quotes_closed) or any(
            len(line) > len(lines[0]) for line in lines
        ):
            return cls(key, "bad_csv", content=content, **metadata)
        padded = [line + [""] * (len(lines[0]) - len(line)) for line in lines[1:]]
        records = [
            [None if cell in MISSING_MARKERS else cell for cell in line]
            for line in padded
        ]
        return cls(key, content=content, header=lines[0], records=records, **metadata)

    @classmethod
    def from_zip(cls, key, content):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            names = [
                name
                for name in archive.namelist()
                if name.endswith(".csv") and not name.startswith("__MACOSX/")
            ]
            if not names:
                return cls(key, "no_csv", member_count=len(archive.namelist()))
            return cls.from_csv(
                key,
                archive.read(names[0]),
                member=names[0],
                member_count=len(archive.namelist()),
            )
        except (zipfile.BadZipFile, zlib.error, ValueError):
            return cls(key, "bad_archive")

    def problem(self, loose):
        missing_time_columns = None in (
            find_column_index(self.header, "started_at", loose),
            find_column_index(self.header, "ended_at", loose),
        )
        return self.fault or ("missing_columns" if missing_time_columns else None)

    def trips(self, loose, synthetic_ids):
        """Return typed rows with valid start and end times. ``loose`` also normalises labels and uses the start month."""
        column_indices = {
            name: find_column_index(self.header, name, loose) for name in RECORD_COLUMNS
        }
        valid_rows = []
        for index, record in enumerate(self.records):
            row = {
                name: None if position is None else parse_cell(name, record[position])
                for name, position in column_indices.items()
            }
            if synthetic_ids and column_indices["ride_id"] is None:
                row["ride_id"] = f"legacy_{index}"
            if loose and row["member_casual"]:
                row["member_casual"] = row["member_casual"].lower().strip()
            if row["started_at"] and row["ended_at"]:
                start_feed_month = (
                    parse_feed(self.key),
                    row["started_at"].year,
                    row["started_at"].month,
                )
                feed_month = feed_month_dict(
                    start_feed_month if loose else parse_feed_month(self.key)
                )
                valid_rows.append(
                    {**row, **feed_month, "source_file": self.key, "row_index": index}
                )
        return valid_rows

    def months(self):
        groups = defaultdict(list)
        for row in self.trips(loose=True, synthetic_ids=False):
            groups[row["feed"], row["year"], row["month"]].append(row)
        return groups


def archives(data_dir):
    """Return the dataset's parsed archives by object key, in ascending key order."""
    rows = sorted(
        read_stored_rows(data_dir, "trip_archives"), key=lambda row: row["object_key"]
    )
    return {
        row["object_key"]: Export.from_zip(row["object_key"], row["content"])
        for row in rows
    }


def loaded_months(data_dir):
    return {
        (row["feed"], row["year"], row["month"])
        for row in read_stored_rows(data_dir, "trips")
    }


def find_incomplete_months(data_dir):
    """Return the row count of each feed-month that is missing or below 10% of its feed's mean."""
    counts_by_feed = defaultdict(Counter)
    incomplete = {}
    for row in read_stored_rows(data_dir, "trips"):
        counts_by_feed[row["feed"]][row["year"] * 12 + row["month"] - 1] += 1
    for feed, counts in counts_by_feed.items():
        for month_index in range(min(counts), max(counts) + 1):
            if counts[month_index] * 10 * len(counts) < counts.total():
                incomplete[feed, month_index // 12, month_index % 12 + 1] = counts[
                    month_index
                ]
    return incomplete


def held_files(data_dir):
    return {row["file_name"]: row for row in read_stored_rows(data_dir, "held_files")}


def xml_text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(xml_text, node.childNodes))


def listed_elements(data_dir, tag):
    for page in read_stored_rows(data_dir, "bucket_listings"):
        try:
            document = minidom.parseString(page["body"] or "")
        except ExpatError:
            continue
        for element in document.getElementsByTagNameNS("*", tag):
            yield page, element


def listed_times(data_dir):
    """Map each .zip key to the fetch timestamps of the bucket listings that contain it."""
    times = defaultdict(list)
    for page, element in listed_elements(data_dir, "Key"):
        if xml_text(element).endswith(".zip"):
            times[xml_text(element)].append(page["fetched_at"])
    return times


def pending_keys(data_dir):
    """Map each listed file name that isn't in ``held_files`` to its sorted object keys."""
    keys = defaultdict(list)
    existing_files = held_files(data_dir)
    for key in sorted(listed_times(data_dir)):
        if base_name(key) not in existing_files:
            keys[base_name(key)].append(key)
    return keys


def bulk_load(data_dir, loaded):
    """Return the rows to append and the load report, skipping the feed-months already in ``loaded``."""
    rows, report, loaded = [], [], set(loaded)
    for key, archive in archives(data_dir).items():
        if "/" in key or not key.endswith(".zip"):
            continue
        month = parse_feed_month(key, ".zip")
        status = (
            "bad_name"
            if not month
            else (
                "already_loaded"
                if month in loaded
                else archive.problem(False) or "loaded"
            )
        )
        added = (
            archive.trips(loose=False, synthetic_ids=True) if status == "loaded" else []
        )
        dropped = len(archive.records) - len(added) if status == "loaded" else 0
        report.append(
            dict(
                object_key=key,
                **feed_month_dict(month),
                status=status,
                rows_added=len(added),
                rows_dropped=dropped,
            )
        )
        rows += added
        if added:
            loaded.add(month)
    return rows, report


def incremental_ingest(data_dir):
    """Return the rows to append and the ingest report."""
    archives_by_key = archives(data_dir)
    loaded = loaded_months(data_dir)
    rows = []
    report = []
    candidates = defaultdict(dict)
    for key, *_ in pending_keys(data_dir).values():
        months = archives_by_key[key].months() if key in archives_by_key else {}
        for month, candidate_rows in months.items():
            candidates[month][key] = candidate_rows
        if not months:
            status = (
                archives_by_key[key].problem(loose=True) or "no_rows"
                if key in archives_by_key
                else "not_found"
            )
            report.append(
                dict(object_key=key, year=None, month=None, status=status, row_count=0)
            )
    for month, rows_by_key in candidates.items():
        selected_key = min(
            (parse_feed_month(key) != month, key) for key in rows_by_key
        )[1]
        for key, candidate_rows in rows_by_key.items():
            status = (
                "already_loaded"
                if month in loaded
                else "added" if key == selected_key else "superseded"
            )
            report.append(
                dict(
                    object_key=key,
                    year=month[1],
                    month=month[2],
                    status=status,
                    row_count=len(candidate_rows),
                )
            )
            rows += candidate_rows if status == "added" else []
    return rows, report
