"""A small edge-case test dataset. All data, including the corrupted files, is synthetic."""

import random
import zipfile
from datetime import date, datetime, timedelta

from spokehouse.schema import LEGACY_ROWS_SCHEMA, RECORD_COLUMNS
from tests.support import make_export_csv, make_trip, write_dataset, make_zip

BOM = chr(0xFEFF)
NAN = float("nan")
RIDER_LABELS = ["member", "casual"] * 4 + [
    "Member",
    " Casual\t",
    "casual\xa0",
    "MEMBER\n",
    "INVITÉ",
    "Unknown",
    " ",
    "",
    None,
]
STATION_IDS = ["1", "1", "1", "2", "10", "WS-1", "ws-1", "", "é", None]
STATION_NAMES = [
    "Oak",
    "Oak",
    "OAK",
    "Oak ",
    "Elm, North",
    'The "Hub"',
    "Two\nLines",
    "",
    None,
]
POINTS = [
    (10.0, 20.0),
    (10.0005, 20.0005),
    (10.001, 19.9995),
    (10.5, 20.0),
    (10.5, 20.5),
    (11.0, 21.0),
    (10.75, 20.5),
    (-0.001, -0.001),
    (0.001, 0.001),
    (0.0, 0.001),
    (0.0, 0.0),
    (90.0, 180.0),
    (91.0, 20.0),
    (10.0, -181.0),
    (NAN, 20.0),
    (10.0, None),
    (None, None),
]
DURATIONS_SEC = [
    -30,
    0,
    59.999999,
    60,
    60.5,
    600,
    600,
    600,
    855,
    1200.25,
    3600,
    3600.000001,
    200 * 86400,
]
RAW_TIMESTAMPS = [
    "2021-03-14 02:30:00",
    "2021-03-01T08:00:00.5",
    "3/1/2021 8:00",
    "2021-3-1",
    "2021-04-30 23:59:59.999999",
    "12/31/2026",
    "2026-02-01 0:00",
    "2026-01-15 10:00",
    "2026-01-15 10:20",
    "1678-01-01",
    "2261-12-31 23:59",
] * 3 + [
    "1677-12-31",
    "2262-01-01",
    "2021-02-30 00:00:00",
    "2021-03-01 24:00",
    "2021-03-01 08:00:60",
    "13/1/2021",
    "2021-03-01 08:00:00.1234567",
    "2021-03-01 08:00:00Z",
    "2021-03-01 08:00+01:00",
    " 2021-03-01",
    "2021-03-01\n",
    "2021-03-01 8",
    "70014",
    "2021",
    "",
    "NA",
    "null",
    None,
]
LEGACY_HEADER = "Duration,Start date,End date,Start station number,Start station,End station number,End station,Member type"
LEGACY_LINES = [
    '600,2018-01-05 08:00,1/5/2018 8:10,31001.0,"Elm St, North",31002,"Two\r\nLines", Member ',
    "600,junk,2018-01-05 08:10,1,A,2,B,Member",
    '1,2018-02-01,2018-01-31,A.0,5" gate,"NA","say ""hi"""',
]


def _make_trips(rng):
    rows = []
    for i in range(900):
        start = datetime(2019, 1, 1) + timedelta(
            hours=rng.randrange(7 * 8760), microseconds=rng.choice([0, 1, 500_000])
        )
        row = make_trip(
            start,
            rng.choice(DURATIONS_SEC),
            feed=rng.choice(["demo", "demo", "other", ""]),
        )
        row.update(
            ride_id=rng.choice(
                [f"R{i}", f"R{i % 40}", f"legacy_{i % 5}", "legacyX1", None]
            )
        )
        row.update(
            member_casual=rng.choice(RIDER_LABELS),
            rideable_type=rng.choice(["classic_bike", "", None]),
        )
        for endpoint in ("start", "end"):
            row[f"{endpoint}_station_id"], row[f"{endpoint}_station_name"] = rng.choice(
                STATION_IDS
            ), rng.choice(STATION_NAMES)
            row[f"{endpoint}_lat"], row[f"{endpoint}_lng"] = rng.choice(
                POINTS[:3] if row[f"{endpoint}_station_id"] == "1" else POINTS
            )
        row.update(
            rng.choice(
                [{}] * 20
                + [{"started_at": None}, {"ended_at": None}, {"year": 2023, "month": 7}]
            )
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    for overrides in (
        {},
        {"ended_at": None},
        {"start_lat": NAN},
        {"start_lat": 1.0},
        {"rideable_type": "b"},
    ):
        rows.append(make_trip("2021-06-24 00:00", ride_id="tied", **overrides))
    boundary_times = [
        "2020-03-08 02:30",
        "2020-03-08 01:50",
        "2020-11-01 01:30",
        "2021-07-01",
        "2021-12-31 23:59:59.999999",
        "2022-01-01",
    ]
    return (
        rows
        + [make_trip(start, 1200) for start in boundary_times]
        + [make_trip("2020-05-05", feed="thin")] * 60
        + [make_trip("2020-08-01", feed="thin")]
    )


def _make_raw_rows(rng, source_files, columns):
    choices = {
        "ride_id": ["R1", "R2", "R3", "r1", "N1", "N2", "NA", "", None],
        "member": RIDER_LABELS + ["N/A"],
        "date": RAW_TIMESTAMPS,
    }
    choices |= {
        "_at": RAW_TIMESTAMPS,
        "number": ["1.0", "1.00", "A.0", "null"],
        "station_id": ["1.0", "07.0", ".0", "2", ""],
    }
    choices |= dict.fromkeys(
        ["_lat", "_lng"],
        ["44", "-33.6", "1e3", "4,5", "NaN", "Infinity", " 1", "1d", None],
    )
    choices["duration"] = ["0", "1200", "-1200", "3600", "4800", "12.5", "NA", None]
    rows = []
    for source_file in source_files:
        for line_no in sorted(
            {-1, 0, 63, 64, 1 << 20, 1 << 40, *rng.sample(range(300), 30)}
        ):
            row = {
                "source_file": source_file,
                "line_no": line_no,
                "received_at": datetime(2026, 3, rng.randint(7, 9), 2, 30),
            }
            for column in columns:
                row[column] = rng.choice(
                    next(
                        (
                            values
                            for substring, values in choices.items()
                            if substring in column
                        ),
                        STATION_NAMES,
                    )
                )
            rows += [row] * rng.choice([1, 1, 3])
    return rows


def _make_csv_texts():
    return {
        "201801-demo": "\r\n".join([BOM + LEGACY_HEADER, *LEGACY_LINES, ""]),
        "201802-demo": "\n\n".join(["", LEGACY_HEADER.upper(), *LEGACY_LINES]),
        "201803-demo": (
            'End station number,"End station",Trip Ended_At,Start date,Start date\n'
            '1,B,2018-03-02,2018-03-01,x\n""\n \n'
        ),
        "201804-demo": LEGACY_HEADER,
        "201805-demo": "",
        "201806-demo": make_export_csv("2018-06-01") + '\nR9,"left open',
        "201807-demo": make_export_csv("2018-07-01") + ",one too many",
        "201808-demo": "ride_id,started_at\nR1,2018-08-01",
        "201809-demo": '"started_at,ended_at\n2018-09-01,2018-09-01',
        "201810-demo": 'ride_id,ended_at,started_at,start_station_name\n,2018-10-02,2018-10-01,"a"b"c\n',
        "201811-demo": make_export_csv("junk"),
        "201812-demo": BOM + "\r\n\n",
        "202307-demo": make_export_csv("2023-07-01", "2026-02-01"),
        "202601-demo": make_export_csv(
            "2026-01-01", "2026-02-01", "2026-03-08 02:30", "2026-01-01"
        ),
        "202602-demo": make_export_csv("2026-02-02", "2026-03-01"),
        "202613-demo": make_export_csv("2026-05-01"),
        "202604-": make_export_csv("2026-04-01"),
    }


def _make_archives():
    uncompressed_zip = make_zip(
        make_export_csv("2026-06-01"), compression=zipfile.ZIP_STORED
    )
    return {
        f"{name}-tripdata.zip": make_zip(text)
        for name, text in _make_csv_texts().items()
    } | {
        "201805-demo-tripdata.zip.zip": make_zip(make_export_csv("2018-05-01")),
        "201811-demo-tripdata.zip.zip": make_zip(make_export_csv("2018-11-01")),
        "202602-DEMO-TRIPDATA.zip": make_zip(make_export_csv("2026-02-03")),
        "202602-demo-tripdata.zip.zip": b"not a ZIP file",
        "202606-demo-tripdata.zip": uncompressed_zip.replace(b"Oak", b"\xff\xfe\xfd"),
        "202607-demo-tripdata.zip": b"",
        "202608-demo-tripdata.zip": make_zip(
            ("README.txt", "notes"), ("trips.CSV", make_export_csv("2026-08-01"))
        ),
        "202609-demo-tripdata.zip": make_zip(
            make_export_csv("2026-09-01").encode().replace(b"Oak", b"Caf\xe9")
        ),
        "202610-demo-tripdata.zip": make_zip(
            ("__MACOSX/._b.csv", b"\x00\xff"),
            ("x/", ""),
            ("x/b.csv", make_export_csv("2026-10-01")),
            ("a.csv", make_export_csv("2026-11-01")),
        ),
        "202611-demo-tripdata.zip": uncompressed_zip[10:],
        "202612-demo-tripdata.ZIP": make_zip(make_export_csv("2026-12-01")),
        "202701-demo-tripdata [1] & 50% + {é}*.zip": make_zip(
            make_export_csv("2027-01-01")
        ),
        "_old/202702-demo-tripdata.zip": make_zip(make_export_csv("2027-02-01")),
        "a/b/202601-demo-tripdata.zip": make_zip(
            make_export_csv("2026-01-09", "2027-03-01")
        ),
        ".notes.zip": make_zip(make_export_csv("2027-04-01")),
    }


def _make_listings(archives):
    keys = list(archives)
    sizes = {key: len(content) for key, content in archives.items()}

    def make_page(keys, etag, prefix="", xmlns_attr="", size_delta=0):
        entries = "".join(
            f"<{prefix}Contents><{prefix}Key>{key.replace('&', '&amp;')}</{prefix}Key>"
            f"<{prefix}ETag>{etag}</{prefix}ETag><{prefix}Size>{sizes.get(key, 9) + size_delta}</{prefix}Size>"
            f"</{prefix}Contents>"
            for key in keys
        )
        return f'<?xml version="1.0" encoding="UTF-8"?><{prefix}List{xmlns_attr}>{entries}</{prefix}List>'

    bodies = [
        (1, make_page(keys[:12], "&quot;a&quot;")),
        (2, make_page(keys, "b", "s:", ' xmlns:s="urn:example"')),
        (2, make_page(keys[:4], "&quot;a&quot;", "", ' xmlns="urn:example"')),
        (
            3,
            make_page(
                keys[:6]
                + ["gone.zip", "z/gone.zip", "index.html", "202006-thin-tripdata.zip"],
                "",
                size_delta=-5,
            ),
        ),
        (3, "<Key> padded.zip</Key>"),
        (
            4,
            "<a><b><Key><![CDATA[in<side]]><!-- note -->.zip</Key></b><Key/><Key>x.zip </Key><key>y.zip</key></a>",
        ),
        (4, make_page(["cut.zip"], "c")[:-3]),
        (4, make_page(["trailing.zip"], "c") + "<more/>"),
        (5, ""),
        (5, None),
    ]
    return [
        {"listing_id": n, "fetched_at": datetime(2026, 1, day), "body": body}
        for n, (day, body) in enumerate(bodies)
    ]


def write(folder):
    rng, archives = random.Random(7), _make_archives()
    source_files = [
        "202103-demo-tripdata.csv",
        "in/202103-DEMO-tripdata-rev1.csv",
        "202601-new-tripdata.csv",
        "202613-new-tripdata.csv",
        "x.csv",
    ]
    downloaded_files = [
        "201801-demo",
        "201805-demo",
        "201808-demo",
        "202007-thin",
        "202307-demo",
        "202602-demo",
        "202607-demo",
    ]
    downloaded_files = [f"{name}-tripdata.zip" for name in downloaded_files] + [
        "202602-DEMO-TRIPDATA.zip",
        "201805-demo-tripdata.zip.zip",
        "other.zip",
    ]
    zones = {
        7: [(10, 20), (10, 21), (11, 21), (10.5, 20.5), (11, 20)],
        9: [(9, 19), (12, 19), (12, 20.25), (9, 20.25)],
        3: [(-1, -1), (1, 1), (1, -1)],
    }
    return write_dataset(
        folder,
        trips=_make_trips(rng),
        modern_rows=_make_raw_rows(rng, source_files, RECORD_COLUMNS),
        legacy_rows=_make_raw_rows(rng, source_files, LEGACY_ROWS_SCHEMA.names[3:]),
        csv_files=[
            {"file_name": f"{name}-tripdata.csv", "body": text}
            for name, text in _make_csv_texts().items()
        ],
        trip_archives=[
            {
                "object_key": key,
                "published_at": datetime(2026, 3, 8, rng.randrange(5), 30),
                "content": content,
            }
            for key, content in archives.items()
        ],
        bucket_listings=_make_listings(archives),
        held_files=[
            {
                "file_name": name,
                "downloaded_at": datetime(2026, 1, 1 + n % 2),
                "size_bytes": len(archives.get(name, b"")) - n % 2,
            }
            for n, name in enumerate(downloaded_files)
        ],
        daily_weather=[
            {
                "weather_date": date(2019, 1, 1) + timedelta(day),
                "temp_c": rng.choice([5.0, 20.0, NAN]),
                "precip_mm": None,
                "wind_kph": 9.0,
            }
            for day in range(0, 2600, 3)
        ],
        postal_zones=[
            {
                "zone_id": zone_id,
                "zone_name": "Same" if zone_id > 3 else None,
                "boundary": [{"lat": lat, "lng": lng} for lat, lng in vertices],
            }
            for zone_id, vertices in zones.items()
        ],
    )
