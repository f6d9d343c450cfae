"""A corrupt archive is a file-level error, whereas a storage failure fails the task so that Spark retries it.

The corrupt archives are synthetic test data.
"""

import random
import zipfile

import pyarrow as pa
import pytest

from spokehouse.sources.archives import Archive, InvalidFileError
from spokehouse.sources.exports import iter_record_batches
from spokehouse.sources.files import StoreError, TaskFileAccess
from tests.support import make_export_csv, make_zip

CSV = make_export_csv("2021-01-01", "2021-01-02")


def records(file):
    with TaskFileAccess().open(file) as stream:
        return [
            record
            for batch in iter_record_batches(Archive(stream).csv_chunks)
            for record in batch
        ]


def read_records_or_status(file):
    try:
        return records(file)
    except InvalidFileError as error:
        return error.status


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupt_archive_yields_file_error_or_correct_records(tmp_path, method):
    rng = random.Random(method)
    path = tmp_path / "damaged.zip"
    for _ in range(3000):
        content = bytearray(make_zip(CSV, compression=method))
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(content))
            content[offset : offset + rng.choice([1, 1, 1, 4, 40])] = rng.choice(
                [rng.randbytes(1), b"\xff" * 4]
            )
        path.write_bytes(content)
        actual = read_records_or_status({"path": f"file:{path}"})
        assert actual == read_records_or_status({"content": bytes(content)})
        assert actual in ("bad_archive", "no_csv", CSV.split("\n"))


def test_storage_failure_is_not_reported_as_bad_archive(monkeypatch):
    class FailingReader(pa.BufferReader):
        def readinto(self, buffer):
            raise OSError("connection reset")

    class FakeFileSystem:
        def open_input_file(self, path):
            return FailingReader(make_zip(CSV))

    monkeypatch.setattr(
        TaskFileAccess, "locate", lambda self, location: (FakeFileSystem(), location)
    )
    with pytest.raises(StoreError, match="connection reset"):
        records({"path": "remote:/a.zip"})
