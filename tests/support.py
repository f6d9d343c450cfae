"""Helpers for building small test inputs and comparing results."""

import io
import math
import zipfile
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse.schema import RECORD_COLUMNS, TRIPS_SCHEMA
from spokehouse.sources import paths
from spokehouse.sources.dataset import TABLE_SCHEMAS, table_path


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=TRIPS_SCHEMA):
    """Build a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_rows(df):
    return df.toArrow().to_pylist()


def read_stored_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def write_dataset(data_dir, **tables):
    """Write a dataset, creating empty tables for any that are omitted."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def make_trip(start="2021-03-01 08:00", seconds=600, **overrides):
    """Build a trip row whose year and month partition values come from its start time."""
    started_at = datetime.fromisoformat(start) if isinstance(start, str) else start
    defaults = {
        "year": started_at.year,
        "month": started_at.month,
        "feed": "demo",
        "member_casual": "member",
    }
    return {
        "started_at": started_at,
        "ended_at": started_at + timedelta(seconds=seconds),
        **defaults,
        **overrides,
    }


def make_modern_row(source_file, line_no, start, received="2024-01-01", **overrides):
    """Build a zero-duration trip row in the modern layout."""
    lineage = {
        "source_file": source_file,
        "line_no": line_no,
        "received_at": datetime.fromisoformat(received),
    }
    return {
        **lineage,
        "started_at": start,
        "ended_at": start,
        "member_casual": "member",
        **overrides,
    }


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive built from (name, content) pairs or the content of a single CSV."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for member in members:
            archive.writestr(
                *(member if isinstance(member, tuple) else ("trips.csv", member))
            )
    return buffer.getvalue()


def make_export_csv(*start_times):
    """Build CSV text in the modern layout with one ride per start time."""
    lines = [
        f"R{n},classic_bike,{start},{start},Oak,1,Elm,2,,,,, Member"
        for n, start in enumerate(start_times)
    ]
    return "\n".join([",".join(RECORD_COLUMNS), *lines])


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


@contextmanager
def stop_at_publish(table_folder, after=0, published=False):
    """Allow ``after`` commits to a table, then inject a failure and expect the block to raise it.

    The failure occurs just before the next commit is published, or just after it if ``published`` is true.
    """
    original_publish = paths.publish_text
    remaining = [after]

    def publish_with_failure(spark, path, text):
        remaining[0] -= table_folder in path
        if remaining[0] >= 0 or published:
            original_publish(spark, path, text)
        if remaining[0] < 0:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(paths, "publish_text", publish_with_failure)
        yield


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_scan_metric(df, metric_name):
    """Run a query and return a file scan metric. The query must have a single scan and no shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric_name)
        .value()
    )


def _row_sort_key(row):
    """Return a sort key with non-float values first, so floating-point noise doesn't misalign the compared rows."""
    values = [row[name] for name in sorted(row)]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.7g}" for value in values if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Each input may be a DataFrame or a list of dictionaries.
    """
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_rows(rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys(), (sorted(row), sorted(expected_row))
        diff = {
            name: (row[name], expected_row[name])
            for name in expected_row
            if not _values_equal(row[name], expected_row[name])
        }
        assert not diff, f"{diff} in {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
