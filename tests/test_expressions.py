"""Test column expressions and CSV parsing on hand-written and generated inputs.

All inputs, including the malformed timestamps and records, are synthetic test data.
"""

import random
import tracemalloc
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokehouse.functions import cells, geo, labels, names, periods, times
from spokehouse.schema import DOUBLE, INT, STRING, TIME, struct
from spokehouse.sources.archives import InvalidFileError
from spokehouse.sources.exports import iter_record_batches
from tests import brute_force
from tests.support import make_df, collect_rows


def evaluate_expression(spark, expression, values, data_type=STRING):
    df = make_df(
        spark,
        [{"place": i, "value": value} for i, value in enumerate(values)],
        struct(place=INT, value=data_type),
    )
    return [
        row["result"]
        for row in collect_rows(
            df.select("place", expression.alias("result")).orderBy("place")
        )
    ]


def assert_expression_results(spark, expression, expected, data_type=STRING):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


def test_parse_time(spark):
    invalid = [
        "2021-02-30 00:00:00",
        "junk",
        "31104",
        "2021",
        "",
        None,
        "2021-03-01 08:00Z",
        "2021-03-01 ",
        "2021-03-01\n",
    ]
    valid = {
        "2021-03-01 08:00:00.123": datetime(2021, 3, 1, 8, 0, 0, 123000),
        "2021-03-01T08:00:00": datetime(2021, 3, 1, 8),
        "3/1/2021 8:00": datetime(2021, 3, 1, 8),
        "2021-03-01": datetime(2021, 3, 1),
        "2021-03-14 02:30": datetime(2021, 3, 14, 2, 30),
    }
    assert_expression_results(
        spark, times.parse_time("value"), valid | dict.fromkeys(invalid)
    )


def test_parse_time_matches_brute_force_for_all_years_and_fuzzed_timestamps(spark):
    rng = random.Random(1)
    texts = [f"{year:04d}-2-29" for year in range(10_000)] + [
        f"1/31/{year:04d}" for year in range(10_000)
    ]
    for _ in range(20_000):
        chars = list(
            rng.choice(
                ["2021-03-01 08:10:20.123456", "12/31/2024T23:59", "2020-2-9 4:05:06"]
            )
        )
        for _ in range(rng.randrange(3)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*"0123456789 T:./-+", "", "00"]
            )
        texts.append("".join(chars))
    assert evaluate_expression(spark, times.parse_time("value"), texts) == list(
        map(brute_force.parse_time, texts)
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap = datetime(2020, 3, 8, 2, 30)
    dst_overlap = datetime(2020, 11, 1, 1, 59, 59, 999_999)
    assert_expression_results(
        spark,
        times.hour_start("value"),
        {dst_gap: datetime(2020, 3, 8, 2), dst_overlap: datetime(2020, 11, 1, 1)},
        TIME,
    )
    duration_us = times.duration_us(
        "value", times.timestamp_ntz_literal(datetime(2020, 3, 8, 3, 10))
    )
    assert_expression_results(
        spark,
        times.micros_to_seconds(duration_us),
        {dst_gap: 2400.0, datetime(2020, 3, 8, 1, 50): 4800.0, None: None},
        TIME,
    )


def test_rejects_invalid_parameters():
    with pytest.raises(ValueError):
        times.DurationRange(120, 60)
    with pytest.raises(ValueError):
        times.timestamp_ntz_literal(datetime(2020, 1, 1, tzinfo=UTC))


def test_rider_type_strips_unicode_whitespace(spark):
    wide_space, zero_width = chr(0x3000), chr(0x200B)
    expected = {
        "Member": "member",
        "\tCASUAL\xa0\n": "casual",
        f"{wide_space}A B": "a b",
        " ": "",
        "INVITÉ": "invité",
    }
    assert_expression_results(
        spark,
        labels.rider_type("value"),
        expected | {None: None, f"x{zero_width}": f"x{zero_width}"},
    )


def test_lowercasing_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert_expression_results(
            spark,
            labels.rider_type("value"),
            {label: label.lower() for label in ["INVITÉ", "İ", "ΟΔΟΣ", "VISITOR"]},
        )
    finally:
        locale_class.setDefault(original_locale)


def test_seasons(spark):
    assert_expression_results(
        spark,
        periods.month_to_season("value"),
        {12: "Winter", 2: "Winter", 3: "Spring", 8: "Summer", 11: "Autumn", 13: None},
        INT,
    )
    assert_expression_results(
        spark,
        periods.month_to_season("value", {"wet": (1, 2), "dry": (3,)}),
        {1: "wet", 3: "dry", 4: None},
        INT,
    )


def test_weekend_days_in_year(spark):
    def count_weekend_days(year):
        days = (date(year, 1, 1) + timedelta(offset) for offset in range(366))
        return sum(day.year == year and day.weekday() >= 5 for day in days)

    assert_expression_results(
        spark,
        periods.weekend_days_in_year("value"),
        {year: count_weekend_days(year) for year in range(1890, 2110)},
        INT,
    )


def test_file_name_parsing(spark):
    keys = [
        "202103-Demo-TRIPDATA.ZIP.tmp",
        "a-b/202112--tripdata.zip",
        "202113-x-tripdata.zip",
        "202101-x-y-tripdata.zip",
    ]
    keys += [
        "202101-x-tripdata (1).zip",
        "x202101-x-tripdata.zip",
        "one-hyphen.zip",
        "",
    ]
    feed_month = F.struct(
        *(
            value.alias(name)
            for name, value in names.parse_standard_feed_month("value").items()
        )
    )
    assert evaluate_expression(spark, feed_month, keys) == [
        brute_force.feed_month_dict(brute_force.parse_feed_month(key, ".zip"))
        for key in keys
    ]
    assert evaluate_expression(spark, names.feed_of("value"), keys) == [
        "demo",
        "",
        "x",
        "x",
        "x",
        "x",
        "",
        "",
    ]


def test_cell_parsing(spark):
    assert_expression_results(
        spark,
        cells.parse_station_id("value"),
        {"31001.0": "31001", "WS-1.0": "WS-1.0", "1.00": "1.00", "NA": None},
    )
    assert_expression_results(
        spark,
        cells.parse_coordinate("value"),
        {"-33.6": -33.6, "44": 44.0, "1e3": None, "NaN": None, "4,5": None},
    )
    assert_expression_results(
        spark,
        cells.present("value"),
        {"#N/A N/A": None, "": None, " NA": " NA", "na": "na"},
    )


def test_geometry(spark):
    assert_expression_results(
        spark,
        geo.usable_point("value", F.lit(0.0)),
        {0.0: False, 90.0: True, 90.1: False, None: False},
        DOUBLE,
    )
    assert evaluate_expression(
        spark, geo.usable_point("value", F.lit(1.0)), [float("nan")], DOUBLE
    ) == [False]
    across_date_line = geo.haversine_distance_m(
        F.lit(0.0), F.col("value"), F.lit(0.0), -F.col("value")
    )
    assert evaluate_expression(spark, across_date_line, [179.5], DOUBLE) == [
        pytest.approx(111_194.9, abs=0.1)
    ]


def parse_records(content, chunk_bytes):
    def read_chunks():
        return (
            content[start : start + chunk_bytes]
            for start in range(0, len(content), chunk_bytes)
        )

    return [record for batch in iter_record_batches(read_chunks) for record in batch]


def test_record_length_is_unlimited():
    cell = b'"' + b"x" * (130 << 20) + b'"'
    assert list(map(len, parse_records(b"a\n" + cell + b"\nbc", 1 << 20))) == [
        1,
        len(cell),
        2,
    ]


def test_unterminated_quote_in_large_file_uses_bounded_memory():
    content = b'a\n"open\n' + b"1,2\n" * (10 << 20)
    tracemalloc.start()
    try:
        with pytest.raises(InvalidFileError, match="bad_csv"):
            parse_records(content, 1 << 20)
        assert tracemalloc.get_traced_memory()[1] < 10 << 20
    finally:
        tracemalloc.stop()


def test_parses_opening_quote_after_byte_order_mark(spark):
    headers = {
        '\ufeff"Duration\n(s)",End date\n1,2': ["Duration\n(s)", "End date"],
        '\ufeff"Duration,End date': None,
    }
    assert_expression_results(
        spark, cells.split_cells(cells.extract_header_record("value")), headers
    )


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(['"', '"', ",", "a", "é", " ", "\n", "\r\n"])).map(
        "".join
    ),
    st.integers(1, 9),
)
def test_record_splitting_matches_csv_module_across_chunk_boundaries(text, chunk_bytes):
    expected, quotes_closed = brute_force.split_csv_records(text)
    if quotes_closed:
        assert [
            brute_force.split_csv_records(record)[0][0]
            for record in parse_records(text.encode(), chunk_bytes)
        ] == expected
    else:
        with pytest.raises(InvalidFileError, match="bad_csv"):
            parse_records(text.encode(), chunk_bytes)


def test_bare_carriage_return_is_not_a_record_separator():
    assert parse_records(b"\xef\xbb\xbfa\rb\r\n\r\nc", 2) == ["a\rb", "c"]


def test_cell_splitting_matches_csv_module(spark):
    rng = random.Random(2)
    texts = {
        "".join(rng.choices('""",,a \n', k=rng.randint(1, 12))) for _ in range(30_000)
    }
    parsed = {
        text: brute_force.split_csv_records(text)
        for text in texts | {'"' + '""x' * 50_000 + '",b'}
        if text.strip("\n") == text
    }
    assert_expression_results(
        spark,
        cells.split_cells("value"),
        {
            text: records[0]
            for text, (records, quotes_closed) in parsed.items()
            if quotes_closed and len(records) == 1
        },
    )
    headers = {
        text: records[0] if records else None for text, (records, _) in parsed.items()
    }
    assert_expression_results(
        spark, cells.split_cells(cells.extract_header_record("value")), headers
    )
