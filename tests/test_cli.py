"""End-to-end tests that run the CLI commands in sequence, as a user would."""

from pathlib import Path

import pytest

from spokehouse.catalogue import discover_queries
from spokehouse.cli import main
from spokehouse.sources.trip_table import TripTable
from tests.support import make_export_csv, write_files, make_zip


def month(month_number):
    return {
        f"20210{month_number}-demo-tripdata.zip": make_zip(
            make_export_csv(f"2021-0{month_number}-15")
        )
    }


def test_all_ingestion_commands_load_one_queryable_table(spark, tmp_path, capsys):
    table_dir, download_dir, output_dir = (
        str(tmp_path / name) for name in ("data/trips.parquet", "downloads", "out")
    )
    store_dir = write_files(tmp_path / "store", month(2) | month(3))
    listings_dir = write_files(
        tmp_path / "pages",
        {"page.xml": "<List>\n<Key>202102-demo-tripdata.zip</Key>\n</List>"},
    )

    main(["create", table_dir])
    main(
        [
            "run",
            write_files(tmp_path / "bulk", month(1)),
            table_dir,
            f"{output_dir}/reports",
        ]
    )
    main(["ingest", store_dir, download_dir, table_dir, "--listings", listings_dir])
    assert TripTable(spark, table_dir).trips().count() == 2
    main(["retry", store_dir, download_dir, table_dir])
    main(["load", store_dir, table_dir])
    main(
        [
            "watch",
            write_files(tmp_path / "landing", month(4)),
            f"{output_dir}/state",
            table_dir,
        ]
    )
    main(["unpack", write_files(tmp_path / "more", month(5)), f"{output_dir}/csv"])
    main(["load-csv", f"{output_dir}/csv", table_dir])
    main(["arrange", table_dir])
    main(["unused", table_dir])
    assert "batch=" in capsys.readouterr().out
    main(["update", store_dir, download_dir, table_dir, f"{output_dir}/reports"])
    main(["analyse", table_dir, f"{output_dir}/reports"])
    assert "2021-05" in capsys.readouterr().out

    main(
        [
            "query",
            "monthly_ridership",
            str(tmp_path / "data"),
            "--output",
            f"{output_dir}/ridership",
        ]
    )
    counts = spark.read.parquet(f"{output_dir}/ridership").select(
        "month", "total_trips"
    )
    assert counts.collect() == [(month_number, 1) for month_number in range(1, 6)]
    main(
        [
            "query",
            "trips_read_layout",
            str(tmp_path / "data"),
            "--output",
            f"{output_dir}/layout",
        ]
    )
    assert spark.read.parquet(f"{output_dir}/layout").count() == 5


def test_missing_table_or_unknown_query_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="no trips table"):
        main(["analyse", str(tmp_path), str(tmp_path)])
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "unheard_of", str(tmp_path)])


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert "Trips per month with its season." in capsys.readouterr().out


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in discover_queries() if f"`{name}`" not in docs_text] == []
