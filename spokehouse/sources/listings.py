"""Parse saved XML pages of the publisher's bucket listing to find the available archives."""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.names import base_name, is_zip, parse_standard_feed_month
from spokehouse.schema import LONG, STRING, TIME, struct

_ENTRIES_SCHEMA = struct(
    listing_id=LONG, fetched_at=TIME, object_key=STRING, etag=STRING, size=STRING
)


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _parse_page_entries(
    body: str | None,
) -> Iterator[tuple[str, str | None, str | None]]:
    """Yield the text of every ``Key``, with its sibling ``ETag`` and ``Size`` if the parent is a ``Contents`` element.

    Spark's ``xpath`` would fail the job on a truncated page, and ``from_xml`` requires a fixed nesting structure.
    """
    document = ElementTree.Element("document")
    try:
        document.append(ElementTree.fromstring(body or ""))
    except ElementTree.ParseError:
        return
    for parent in filter(len, document.iter()):
        children = ((_local_name(child), child) for child in parent)
        fields = [
            (name, "".join(child.itertext()))
            for name, child in children
            if name in ("Key", "ETag", "Size")
        ]
        metadata = dict(reversed(fields)) if _local_name(parent) == "Contents" else {}
        yield from (
            (text, metadata.get("ETag"), metadata.get("Size"))
            for name, text in fields
            if name == "Key"
        )


def _parse_listing_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = [
            (i, *entry)
            for i, body in enumerate(batch["body"])
            for entry in _parse_page_entries(body.as_py())
        ]
        if entries:
            page_indices, *fields = zip(*entries)
            metadata = (
                batch.select(["listing_id", "fetched_at"])
                .take(list(page_indices))
                .columns
            )
            yield pa.record_batch(
                [*metadata, *(pa.array(field, pa.string()) for field in fields)],
                names=_ENTRIES_SCHEMA.names,
            )


def read_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as a listing page, using its modification time as ``fetched_at``."""
    return spark.read.text(folder, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("listing_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.col("value").alias("body"),
    )


def listed_archives(listings: DataFrame) -> DataFrame:
    """Return one row per occurrence of a ``.zip`` key in a page, with its ``file_name``, ``etag`` and ``size``.

    Null or malformed pages are skipped. ``listings`` may be a streaming DataFrame.
    """
    entries = listings.select("listing_id", "fetched_at", "body").mapInArrow(
        _parse_listing_batches, _ENTRIES_SCHEMA
    )
    return entries.filter(is_zip("object_key")).withColumns(
        {"file_name": base_name("object_key"), "size": F.col("size").try_cast("long")}
    )


def listing_manifest(listings: DataFrame) -> DataFrame:
    """Return each listed archive with its feed-month (for standard names) and its first and last listing times."""
    return (
        listed_archives(listings)
        .groupBy("object_key")
        .agg(
            F.min("fetched_at").alias("first_listed"),
            F.max("fetched_at").alias("last_listed"),
        )
        .withColumns(
            {
                "file_name": base_name("object_key"),
                **parse_standard_feed_month("object_key"),
            }
        )
        .select(
            "object_key",
            "file_name",
            "feed",
            "year",
            "month",
            "first_listed",
            "last_listed",
        )
    )


def pending_archives(available: DataFrame, held: DataFrame) -> DataFrame:
    """Return the available archive names that haven't been downloaded, each with the lowest ``object_key`` to fetch.

    Downloads are stored under their base name, so keys in different folders can collide.
    """
    keys = available.select("object_key").filter(is_zip("object_key")).distinct()
    return (
        keys.groupBy(base_name("object_key").alias("file_name"))
        .agg(F.min("object_key").alias("object_key"), F.count("*").alias("key_count"))
        .join(held.select("file_name"), "file_name", "left_anti")
    )


def republished_archives(listings: DataFrame, held: DataFrame) -> DataFrame:
    """Return archives listed with more than one ETag, and whether the downloaded copy predates the current version.

    The incremental loader only compares file names, so it would never fetch a republished version.
    """
    versions = (
        listed_archives(listings)
        .filter(F.col("etag") != "")
        .groupBy("object_key", "etag")
        .agg(
            F.min("fetched_at").alias("since"),
            F.max(F.struct("fetched_at", "listing_id")).alias("last_listed"),
        )
    )
    republished = (
        versions.groupBy("object_key")
        .agg(
            F.count("*").alias("versions"),
            F.max(F.struct("last_listed", "etag", "since")).alias("current"),
        )
        .filter(F.col("versions") > 1)
        .withColumn("file_name", base_name("object_key"))
    )
    return republished.join(held, "file_name", "left").select(
        "object_key",
        "versions",
        F.col("current.etag").alias("current_etag"),
        F.col("current.since").alias("current_since"),
        F.coalesce(F.col("downloaded_at") < F.col("current.since"), F.lit(False)).alias(
            "held_earlier"
        ),
    )


def download_integrity_audit(listings: DataFrame, held: DataFrame) -> DataFrame:
    """Return downloaded files whose size differs from the latest one listed for their name, so they can be refetched.

    ``problem`` is ``outdated`` if the downloaded size matches an earlier listing, and ``cut_short`` or ``oversized``
    otherwise. Files that were never listed with a size can't be checked and are excluded.
    """
    entries = listed_archives(listings).filter(F.isnotnull("size"))
    sizes = entries.groupBy("file_name", "size").agg(
        F.max("fetched_at").alias("last_listed")
    )
    size_matches = F.col("size") == F.col("size_bytes")
    files = (
        held.join(sizes, "file_name")
        .groupBy("file_name", "downloaded_at", "size_bytes")
        .agg(
            F.max_by("size", F.struct("last_listed", size_matches, "size")).alias(
                "listed_bytes"
            ),
            F.bool_or(size_matches).alias("once_right"),
        )
    )
    is_truncated = F.col("size_bytes") < F.col("listed_bytes")
    problem = (
        F.when(F.col("once_right"), "outdated")
        .when(is_truncated, "cut_short")
        .otherwise("oversized")
    )
    return (
        files.filter(F.col("size_bytes") != F.col("listed_bytes"))
        .withColumn("problem", problem)
        .drop("once_right")
    )
