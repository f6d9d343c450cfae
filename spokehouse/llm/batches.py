"""Apply NumPy and plain Python functions to a text column in size-bounded batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 18

_WHITESPACE_RE = re.compile(rb"\s")


def iter_batch_slices(
    sizes: np.ndarray, target_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split a sequence into slices whose sizes total about ``target_size``, exceeding it by at most one item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    batch_starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*batch_starts.tolist(), len(sizes)])
    )


def iter_text_chunks(text: bytes, chunk_size: int = BATCH_BYTES) -> Iterator[bytes]:
    """Yield the text in chunks of about ``chunk_size`` bytes, split at whitespace. Empty text yields no chunks."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_RE.search(text, start + chunk_size)
        stop = whitespace_match.end() if whitespace_match else len(text)
        yield text[start:stop]
        start = stop


def map_text_batches(
    text: Column | str, batch_fn: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of UTF-8 encoded texts in an Arrow UDF. Nulls are passed as empty bytes."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(pc.binary_length(texts).to_numpy()):
                yield batch_fn(texts[batch_slice].to_pylist())

    # Mark the UDF as nondeterministic so the optimiser doesn't evaluate it again for a filter on its result.
    batch_udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    return batch_udf(F.coalesce(text, F.lit("")).cast("binary"))
