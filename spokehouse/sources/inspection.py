"""Inspect raw exports before any column renaming or type casting."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.cells import extract_header_record, present, split_cells
from spokehouse.functions.headers import (
    LEGACY_HEADERS,
    find_header_positions,
    loose_headers,
)
from spokehouse.functions.names import parse_standard_feed_month
from spokehouse.operators.joins import LookupTable
from spokehouse.schema import FEED_MONTH_KEY
from spokehouse.sources.exports import (
    block_records,
    error_name,
    error_rank,
    read_blocks,
)
from spokehouse.sources.scratch import materialise


class RecordScan(NamedTuple):
    """The records of the valid archives, and the ``object_key`` and ``status`` of each invalid archive."""

    records: DataFrame
    faults: DataFrame


def scan_archive_records(archives: DataFrame) -> RecordScan:
    """Read the records of every archive in a file DataFrame as ``cells``, with the source file's ``header``.

    Missing cells are null and short records are padded. An invalid archive produces no records, even if the error is
    in its last record.
    """
    scanned = materialise(block_records(read_blocks(archives, zipped=True)))
    errors_by_file = scanned.filter(F.isnotnull("fault")).groupBy("object_key")
    error_lookup = LookupTable(
        errors_by_file.agg(error_name(F.min(error_rank())).alias("status")),
        ["object_key"],
    )
    cells = F.zip_with("cells", "header", lambda cell, _: present(cell))
    records = error_lookup.exclude(scanned.filter(F.isnotnull("row_index")))
    return RecordScan(
        records.select(
            "object_key", "member_name", "row_index", "header", cells.alias("cells")
        ),
        error_lookup.table,
    )


def resolve_headers(csv_files: DataFrame) -> DataFrame:
    """Map each target column affected by schema drift to its source header and zero-based position in each file.

    ``accepted`` indicates whether both timestamp columns were found, which is required to load the file.
    """
    files = csv_files.select("file_name", extract_header_record("body").alias("header"))
    matched = (
        files.withColumn("header", split_cells("header"))
        .withColumn("positions", find_header_positions("header", loose_headers))
        .select("file_name", "header", "positions.*")
        .withColumn("accepted", F.isnotnull("started_at") & F.isnotnull("ended_at"))
        .unpivot(
            ["file_name", "header", "accepted"],
            list(LEGACY_HEADERS),
            "target_column",
            "position",
        )
    )
    return matched.select(
        "file_name",
        "target_column",
        F.try_element_at("header", "position").alias("source_header"),
        (F.col("position") - 1).alias("source_position"),
        "accepted",
    )


def schema_drift_timeline(archives: DataFrame) -> DataFrame:
    """Return each feed's initial header and every later change, with the added and removed column names.

    Only valid archives with standard names are included. The previous header is looked up within the same month,
    falling back to a monthly aggregate, so no window partition holds all the archives of a feed.
    """
    feed_month = parse_standard_feed_month("object_key")
    blocks = read_blocks(
        archives.filter(feed_month["feed"].isNotNull()), zipped=True, one_pass=True
    )
    headers = (
        block_records(blocks)
        .select(
            "object_key",
            "fault",
            F.when(F.coalesce("row_index", F.lit(0)) == 0, F.col("header")).alias(
                "header"
            ),
        )
        .filter(F.isnotnull("fault") | F.isnotnull("header"))
        .groupBy("object_key")
        .agg(F.max("header").alias("header"), F.count("fault").alias("faults"))
        .filter(F.col("faults") == 0)
        .withColumns(feed_month)
    )
    headers = materialise(headers)
    previous_month_header = F.lag("closing").over(
        Window.partitionBy("feed").orderBy("year", "month")
    )
    monthly_headers = headers.groupBy(FEED_MONTH_KEY).agg(
        F.max_by("header", "object_key").alias("closing")
    )
    changes = (
        headers.withColumn(
            "previous",
            F.lag("header").over(
                Window.partitionBy(FEED_MONTH_KEY).orderBy("object_key")
            ),
        )
        .join(
            monthly_headers.select(
                *FEED_MONTH_KEY, previous_month_header.alias("opening")
            ),
            FEED_MONTH_KEY,
        )
        .withColumn("previous", F.coalesce("previous", "opening", F.array()))
    )
    return changes.filter(F.col("header") != F.col("previous")).select(
        "object_key",
        "feed",
        "year",
        "month",
        "header",
        F.sort_array(F.array_except("header", "previous")).alias("added"),
        F.sort_array(F.array_except("previous", "header")).alias("removed"),
    )
