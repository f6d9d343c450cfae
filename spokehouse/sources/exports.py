"""Read zipped or plain CSV exports as raw records, each paired with its source file's header.

Python handles only the non-splittable work: decompressing a file and splitting the text into blocks of complete
records, with bounded memory. Cells, headers and types are parsed downstream by Spark expressions.
"""

from __future__ import annotations

import codecs
import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from spokehouse.functions.cells import CSV_RECORD_PATTERN, split_cells
from spokehouse.schema import LONG, STRING, struct
from spokehouse.sources.archives import BAD_ARCHIVE, NO_CSV, Archive, InvalidFileError
from spokehouse.sources.files import (
    BYTES_PER_TASK,
    CHUNK_BYTES,
    TaskFileAccess,
    FileStats,
    task_count,
)

BAD_CSV = "bad_csv"
MISSING_COLUMNS = "missing_columns"

# Reasons for rejecting a file, in priority order. If several apply, the first one is reported.
FILE_ERRORS = (BAD_ARCHIVE, NO_CSV, BAD_CSV, MISSING_COLUMNS)

# A file is large if it exceeds both this size and the target bytes per task.
_SMALL_FILE_BYTES = 256 << 10
# The records of a large file are distributed across tasks in splits of this size.
_RECORDS_PER_SPLIT = 50_000

_BATCH_RECORDS = 10_000

_BLOCKS_SCHEMA = struct(
    object_key=STRING,
    member_name=STRING,
    header=STRING,
    first_row=LONG,
    records=ArrayType(STRING),
    fault=STRING,
)
_BALANCED_QUOTES_RE = re.compile(CSV_RECORD_PATTERN)
_COMPLETE_RECORD_RE = re.compile(rf"({CSV_RECORD_PATTERN})\n")
# Matches up to the first quote that isn't closed on the same line. Within the match, every line is a record.
_SINGLE_LINE_RECORDS_RE = re.compile(
    r'(?:[^"]++|(?<![^,\n])"(?:[^"\n]++|"")*+"|(?<=[^,\n])")*+'
)


def _split_records(text: str) -> tuple[list[str], str]:
    """Split text into complete records and the unparsed remainder, dropping line terminators and empty lines."""
    records, start = [], 0
    while True:
        end = max(
            start,
            text.rfind("\n", start, _SINGLE_LINE_RECORDS_RE.match(text, start).end())
            + 1,
        )
        records += text[start:end].replace("\r\n", "\n").split("\n")
        multiline_match = _COMPLETE_RECORD_RE.match(text, end)
        if not multiline_match:
            return list(filter(None, records)), text[end:]
        records.append(multiline_match[1].removesuffix("\r"))
        start = multiline_match.end()


def _parser_state_prefix(partial_record: str) -> str:
    """Encode the parser state after a partial record as a one-character prefix: quoted, mid-cell or at cell start."""
    if not _BALANCED_QUOTES_RE.fullmatch(partial_record):
        return '"'
    return "x" if _BALANCED_QUOTES_RE.fullmatch(partial_record + '"') else ","


def _decode_chunks(read_chunks: Callable[[], Iterator[bytes]]) -> Iterator[str]:
    chunks = read_chunks()
    decoder = codecs.getincrementaldecoder("utf-8-sig")()
    try:
        yield from map(decoder.decode, chunks)
        yield decoder.decode(b"", final=True) + "\n"
    except UnicodeDecodeError as error:
        # Drain the stream: archive corruption takes precedence and is only detected at the end.
        deque(chunks, maxlen=0)
        raise InvalidFileError(BAD_CSV) from error


def iter_record_batches(
    read_chunks: Callable[[], Iterator[bytes]],
) -> Iterator[list[str]]:
    """Yield batches of CSV records, including the header. ``read_chunks`` must yield the same chunks on every call.

    Records may have any length. A chunk that falls entirely within a record is scanned but not buffered, so an unclosed
    quote uses no extra memory. If the record does end, a second, forward-only reader re-reads the skipped chunks.
    """
    replay_reader = _decode_chunks(read_chunks)
    replay_offset = 0
    remainder, state, skipped = "", "", 0
    for index, text in enumerate(_decode_chunks(read_chunks)):
        if remainder and not _COMPLETE_RECORD_RE.match(state + text):
            state = _parser_state_prefix(state + text)
            skipped = skipped + 1
            continue
        if skipped:
            remainder += "".join(
                islice(
                    replay_reader,
                    index - skipped - replay_offset,
                    index - replay_offset,
                )
            )
            replay_offset, skipped = index, 0
        records, remainder = _split_records(remainder + text)
        state = _parser_state_prefix(remainder)
        yield records
    if remainder:
        raise InvalidFileError(BAD_CSV)


def _iter_stream_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield a stream in chunks. Each iterator tracks its own offset, so several can share one stream."""
    offset = stream.seek(0)
    while chunk := stream.read(CHUNK_BYTES):
        yield chunk
        offset = stream.seek(offset + len(chunk))


def _iter_file_blocks(
    file_access: TaskFileAccess, file: dict[str, Any], zipped: bool
) -> Iterator[dict[str, Any]]:
    block = {
        "object_key": file["object_key"],
        "header": None,
        "first_row": 0,
        "records": [],
    }
    try:
        with file_access.open(file) as stream:
            if zipped:
                archive = Archive(stream)
                block["member_name"], read_chunks = archive.csv_name, archive.csv_chunks
            else:
                read_chunks = partial(_iter_stream_chunks, stream)
            for records in iter_record_batches(read_chunks):
                if records and block["header"] is None:
                    block["header"] = records.pop(0)
                if records:
                    yield block | {"records": records}
                    block["first_row"] += len(records)
        if block["header"] is None:
            raise InvalidFileError(BAD_CSV)
        if block["first_row"] == 0:
            yield block
    except InvalidFileError as error:
        yield block | {"fault": error.status}


def _iter_block_batches(
    batches: Iterator[pa.RecordBatch], zipped: bool
) -> Iterator[pa.RecordBatch]:
    file_access = TaskFileAccess()
    arrow_schema = to_arrow_schema(_BLOCKS_SCHEMA)
    buffer, buffer_size = [], 0
    for batch in batches:
        for file in batch.drop_null().to_pylist():
            for block in _iter_file_blocks(file_access, file, zipped):
                buffer.append(block)
                buffer_size += 1 + len(block["records"])
                if buffer_size >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)


def _decode(files: DataFrame, zipped: bool) -> DataFrame:
    return files.mapInArrow(partial(_iter_block_batches, zipped=zipped), _BLOCKS_SCHEMA)


def _range_partition_by_size(
    files: DataFrame, num_partitions: int, mean_size: float
) -> DataFrame:
    """Range-partition files. Spark balances by row count, so above-average files are padded with null-path rows."""
    num_rows = F.greatest(
        F.round(F.col("size") / max(mean_size, 1)).cast("int"), F.lit(1)
    )
    padded = files.select(
        "object_key",
        F.posexplode(F.array_repeat("path", num_rows)).alias("copy", "path"),
    )
    padded = padded.select(
        "object_key", F.when(F.col("copy") == 0, F.col("path")).alias("path")
    )
    return padded.repartitionByRange(num_partitions, "object_key")


def _repartition_blocks(blocks: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Assign consecutive splits of each file's records to consecutive partitions."""
    num_partitions = max(
        blocks.sparkSession.sparkContext.defaultParallelism, min_partitions
    )
    split_index = F.floor(F.col("first_row") / _RECORDS_PER_SPLIT)
    return blocks.repartitionById(
        num_partitions,
        F.pmod(F.hash("object_key") + split_index, num_partitions).cast("int"),
    )


def _decode_balanced(files: DataFrame, zipped: bool, volume: FileStats) -> DataFrame:
    """Decode files range-partitioned by name to colocate each month's exports, and repartition large files' blocks."""
    spark = files.sparkSession
    count, total, largest = volume
    target_bytes = min(
        2 * BYTES_PER_TASK, total // spark.sparkContext.defaultParallelism
    )
    threshold = max(target_bytes, _SMALL_FILE_BYTES)
    small = files.where(F.col("size") <= threshold)
    large = files.where(F.col("size") > threshold)
    blocks = _decode(
        _range_partition_by_size(
            small, task_count(spark, count, total), total / max(count, 1)
        ),
        zipped,
    )
    if largest <= threshold:
        return blocks

    count, total, _ = FileStats.of(large)
    large_blocks = _decode(large.repartitionByRange(count, "object_key"), zipped)
    return blocks.union(_repartition_blocks(large_blocks, total // BYTES_PER_TASK))


def _decode_in_source_partitions(files: DataFrame, zipped: bool) -> DataFrame:
    """Decode files without shuffling their content, then repartition the blocks of large files."""
    is_large = F.length("content") > BYTES_PER_TASK // 4
    return _decode(files.where(~is_large), zipped).union(
        _repartition_blocks(_decode(files.where(is_large), zipped))
    )


def read_blocks(
    files: DataFrame,
    *,
    zipped: bool,
    one_pass: bool = False,
    volume: FileStats | None = None,
) -> DataFrame:
    """Split each file in a file DataFrame into blocks of complete records. Every file produces at least one block.

    A block has its file's ``object_key``, ``member_name`` and ``header`` (an array), the raw text of its ``records``,
    and the index of its first record in ``first_row``. An invalid file ends with a block that has the error code in
    ``fault``; callers must discard that file's earlier blocks.

    For files with inline ``content``, separating the large files requires a second scan. ``one_pass`` skips it, which
    suits callers that do little work per record. For files referenced by path, size statistics are computed first
    unless provided in ``volume``.
    """
    if "content" in files.columns:
        content = F.coalesce("content", F.lit(b"")).alias("content")
        blocks = (_decode if one_pass else _decode_in_source_partitions)(
            files.select("object_key", content), zipped
        )
    else:
        blocks = _decode_balanced(
            files.select("object_key", "path", "size"),
            zipped,
            volume or FileStats.of(files),
        )
    return blocks.withColumn("header", split_cells("header"))


def block_records(blocks: DataFrame) -> DataFrame:
    """One row per record, with its zero-based ``row_index`` and its ``cells``, and the other columns of its block.

    A block without records gives one row in which both are null. A record wider than its header gets a ``fault``.
    """
    passthrough_columns = [name for name in blocks.columns if name != "records"]
    records = blocks.withColumn("width", F.size("header")).select(
        *passthrough_columns,
        "width",
        F.posexplode_outer("records").alias("position", "record"),
    )
    return (
        records.withColumns(
            {
                "row_index": F.col("first_row") + F.col("position"),
                "cells": split_cells("record"),
            }
        )
        .withColumn(
            "fault",
            F.coalesce("fault", F.when(F.size("cells") > F.col("width"), BAD_CSV)),
        )
        .drop("first_row", "position", "record", "width")
    )


def error_rank(error_column: str = "fault") -> Column:
    """Return an error's one-based position in :data:`FILE_ERRORS`. The minimum rank determines a file's error."""
    return F.array_position(F.expr(f"array{FILE_ERRORS}"), F.col(error_column)).cast(
        "int"
    )


def error_name(rank: Column) -> Column:
    """Return the error code for a rank. This is the inverse of :func:`error_rank`."""
    return F.try_element_at(F.expr(f"array{FILE_ERRORS}"), rank)
