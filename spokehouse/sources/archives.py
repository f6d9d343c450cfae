"""Find and extract the CSV in each ZIP archive on the executors, since Spark has no built-in ZIP reader."""

from __future__ import annotations

import hashlib
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse import schema
from spokehouse.schema import INT, LONG, STRING
from spokehouse.sources import paths
from spokehouse.sources.files import (
    CHUNK_BYTES,
    TaskFileAccess,
    safe_join,
    repartition_files,
)
from spokehouse.sources.scratch import materialise

BAD_ARCHIVE = "bad_archive"
NO_CSV = "no_csv"

# Raised by zipfile and its codecs for corrupt or encrypted content and unsupported compression methods.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_INVENTORY_SCHEMA = schema.struct(
    object_key=STRING,
    status=STRING,
    member_count=INT,
    member_name=STRING,
    csv_bytes=LONG,
    csv_sha256=STRING,
)


class InvalidFileError(Exception):
    """Raised when a file can't be processed, with the reason in ``status``. Other files are unaffected."""

    def __init__(self, status: str) -> None:
        super().__init__(status)
        self.status = status


class Archive:
    """An open ZIP file. Its CSV is the first member ending in ``.csv`` that isn't a macOS resource fork."""

    def __init__(self, stream: BinaryIO) -> None:
        try:
            self._zip = zipfile.ZipFile(stream)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            raise InvalidFileError(BAD_ARCHIVE) from error
        members = self._zip.infolist()
        csv_members = (
            member
            for member in members
            if member.filename.endswith(".csv")
            and not member.filename.startswith("__MACOSX/")
        )
        self._csv = next(csv_members, None)
        self.member_count = len(members)
        self.csv_name = self._csv.filename if self._csv else None

    def csv_chunks(self) -> Iterator[bytes]:
        """Yield the CSV in chunks of up to ``CHUNK_BYTES``. A checksum mismatch is only detected on the last chunk."""
        if not self._csv:
            raise InvalidFileError(NO_CSV)
        try:
            with self._zip.open(self._csv) as member:
                while chunk := member.read(CHUNK_BYTES):
                    yield chunk
        except _CORRUPT_ARCHIVE_ERRORS as error:
            raise InvalidFileError(BAD_ARCHIVE) from error


def _unpack(
    file_access: TaskFileAccess, file: dict[str, Any], output_dir: str
) -> dict[str, Any]:
    digest = hashlib.sha256()
    try:
        with file_access.open(file) as stream:
            archive = Archive(stream)
            if not archive.csv_name:
                return {"status": NO_CSV, "member_count": archive.member_count}
            with file_access.create(
                safe_join(output_dir, f"{file['object_key']}.csv")
            ) as target:
                for chunk in archive.csv_chunks():
                    digest.update(chunk)
                    target.write(chunk)
                size = target.tell()
    except InvalidFileError as error:
        return {"status": error.status}
    return {
        "status": "unpacked",
        "member_count": archive.member_count,
        "member_name": archive.csv_name,
        "csv_bytes": size,
        "csv_sha256": digest.hexdigest(),
    }


def unpack_archives(archives: DataFrame, output_dir: str) -> DataFrame:
    """Extract the CSV from each archive in a file DataFrame, unchanged, to ``<output_dir>/<object_key>.csv``.

    Naming the output after the archive prevents collisions and path traversal through member names. Returns an
    inventory with each archive's status and member count, and the name, size and SHA-256 of the extracted CSV.
    """
    output_dir = paths.make_folder(archives.sparkSession, output_dir)
    arrow_schema = to_arrow_schema(_INVENTORY_SCHEMA)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_access = TaskFileAccess()
        for batch in batches:
            results = [
                file | _unpack(file_access, file, output_dir)
                for file in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return materialise(
        repartition_files(archives).mapInArrow(unpack_partition, _INVENTORY_SCHEMA)
    )
