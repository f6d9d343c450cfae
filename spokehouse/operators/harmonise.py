"""Parse raw cells from legacy and modern header layouts into typed records with a common target schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.cells import parse_coordinate, parse_station_id, present
from spokehouse.functions.headers import (
    LEGACY_HEADERS,
    HeaderRule,
    find_header_positions,
)
from spokehouse.functions.names import feed_of
from spokehouse.functions.periods import year_month_from_time
from spokehouse.functions.times import parse_time
from spokehouse.schema import DELIVERY_METADATA_SCHEMA, RECORD_COLUMNS
from spokehouse.sources.exports import MISSING_COLUMNS, block_records

SYNTHETIC_ID_PREFIX = "legacy_"

_CELL_PARSERS = {
    "ride_id": present,
    "rideable_type": present,
    "start_station_name": present,
    "start_station_id": parse_station_id,
    "end_station_name": present,
    "end_station_id": parse_station_id,
    "start_lat": parse_coordinate,
    "start_lng": parse_coordinate,
    "end_lat": parse_coordinate,
    "end_lng": parse_coordinate,
    "member_casual": present,
}


def synthetic_ride_id(row_index: Column | str) -> Column:
    """Build a ride id from the zero-based row index, for exports without ids. It is unique only within its file."""
    return F.concat(F.lit(SYNTHETIC_ID_PREFIX), row_index)


def with_parsed_times(raw_df: DataFrame) -> DataFrame:
    """Parse ``started_at`` and ``ended_at``, keeping the original strings as ``raw_start`` and ``raw_end``.

    The timestamps are emitted by a single-row generator to block predicate pushdown, so a downstream filter on valid
    timestamps doesn't parse every cell a second time.
    """
    parsed_times = F.struct(parse_time("raw_start"), parse_time("raw_end"))
    renamed_df = raw_df.withColumnsRenamed(
        {"started_at": "raw_start", "ended_at": "raw_end"}
    )
    return renamed_df.select(
        "*", F.inline(F.array(parsed_times)).alias("started_at", "ended_at")
    )


def with_typed_cells(raw_df: DataFrame) -> DataFrame:
    """Parse the eleven non-timestamp record columns. Missing and unparseable values become null."""
    return raw_df.withColumns(
        {name: parse(name) for name, parse in _CELL_PARSERS.items()}
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Type all thirteen record columns of raw rows; other columns pass through and no row is dropped."""
    return with_typed_cells(with_parsed_times(raw_df)).drop("raw_start", "raw_end")


def with_start_feed_month(records: DataFrame) -> DataFrame:
    """Derive ``feed`` from ``source_file``, and ``year`` and ``month`` from ``started_at``."""
    return records.withColumns(
        {**year_month_from_time("started_at"), "feed": feed_of("source_file")}
    )


def normalise_legacy_schema(legacy_df: DataFrame) -> DataFrame:
    """Map legacy columns to the modern names without casting. Retired columns are dropped and missing ones are null."""
    source_cols = {
        target: header.lower().replace(" ", "_")
        for target, header in LEGACY_HEADERS.items()
    }
    select_exprs = (
        f"{source_cols.get(name, 'string(NULL)')} AS {name}" for name in RECORD_COLUMNS
    )
    return legacy_df.selectExpr(*DELIVERY_METADATA_SCHEMA.names, *select_exprs)


def parse_blocks(
    blocks: DataFrame, rule: HeaderRule, *, synthetic_ids: bool
) -> DataFrame:
    """Parse blocks from files with any mix of layouts into typed records, using each file's own header.

    Headers are matched once per block, before the records are exploded, which avoids a join or a plan per layout.
    Returns ``source_file``, ``row_index``, ``fault`` and the record columns. With ``synthetic_ids``, files without a
    ride id column get ids generated from the row index.
    """
    records = block_records(
        blocks.withColumn("positions", find_header_positions("header", rule))
    )
    raw_df = records.selectExpr(
        "object_key AS source_file",
        "row_index",
        "fault",
        "positions",
        *(
            f"try_element_at(cells, positions.{name}) AS {name}"
            for name in RECORD_COLUMNS
        ),
    )
    lacks_time_cols = F.isnull("positions.started_at") | F.isnull("positions.ended_at")
    parsed_df = parse_records(raw_df).withColumn(
        "fault", F.coalesce("fault", F.when(lacks_time_cols, MISSING_COLUMNS))
    )
    if synthetic_ids:
        ride_id = F.when(
            F.isnull("positions.ride_id"), synthetic_ride_id("row_index")
        ).otherwise(F.col("ride_id"))
        parsed_df = parsed_df.withColumn("ride_id", ride_id)
    return parsed_df.drop("positions")
