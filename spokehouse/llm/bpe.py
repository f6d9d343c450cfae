"""Byte-level BPE as a tree reduction: each half is encoded independently, then the two encodings are joined.

The join relies on one invariant. A token pair is *stable* if re-encoding its bytes produces the same two tokens. A
sequence is the encoding of its bytes if and only if every adjacent pair is stable: the first merge to cross a token
boundary in the full sequence would also be chosen within the pair at that boundary. To join two encodings, a window
around the boundary is re-encoded and doubled until both ends form stable pairs with the tokens outside it, which are
then guaranteed not to change. Since the result is the encoding of the concatenated bytes, the join is associative, with
the empty sequence as its identity.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import map_text_batches, iter_batch_slices
from spokehouse.llm.corpus import with_struct_fields

# A token sequence is stored as a string with one character per token, whose code point is the token id. Python slices,
# concatenates and hashes strings much faster than tuples, and the garbage collector does not track them.
Tokens = str

# The GPT-2 pre-tokenization pattern, which splits text into pieces. Tokens never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_MAX_ENTRIES = 300_000
_CACHE_MAX_KEY_LENGTH = 32
_DECODING_FANOUT = 16


class _BoundedCache(dict):
    """Memoizes a function for short keys. All entries are evicted when the cache is full."""

    def __init__(self, compute: Callable[..., Tokens]) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str | bytes) -> Tokens:
        value = self.compute(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            self[key] = value
        return value


class Codec:
    """BPE encoder and decoder. ``ranks`` maps token bytes to ranks (token ids) and must cover every single byte."""

    def __init__(
        self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
    ) -> None:
        self.ranks = dict(ranks)
        self.splitter = regex.compile(split_pattern)
        self.spellings = {chr(rank): token_bytes for token_bytes, rank in ranks.items()}
        self._leaves = pa.array(
            [self.spellings.get(chr(rank)) for rank in range(max(ranks.values()) + 1)],
            pa.binary(),
        )
        self._pieces, self._subtrees, self._windows = (
            _BoundedCache(self._piece),
            _BoundedCache(self.reduce),
            _BoundedCache(self._merged_anew),
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks, self.splitter.pattern)

    @classmethod
    def from_file(
        cls,
        filename: str,
        directory: str | None = None,
        split_pattern: str = SPLIT_PATTERN,
    ) -> Codec:
        """Load a vocabulary file with one base64-encoded token and its rank per line.

        ``directory`` defaults to ``$TOKENIZER_DIR`` and does not need to be accessible from executors.
        """
        entries = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .split()
        )
        return cls(
            dict(zip(map(base64.b64decode, entries[::2]), map(int, entries[1::2]))),
            split_pattern,
        )

    def _merged_anew(self, window: Tokens) -> Tokens:
        """Re-encode a token window from its bytes by repeatedly merging the lowest-ranked pair, leftmost first."""
        data = b"".join(map(self.spellings.__getitem__, window))
        size, get_rank = len(data), self.ranks.get
        next_boundary = list(range(1, size + 2))
        prev_boundary = list(range(-1, size))
        merge_heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, middle, stop = heapq.heappop(merge_heap)
            if next_boundary[start] == middle and next_boundary[middle] == stop:
                next_boundary[start], next_boundary[middle], prev_boundary[stop] = (
                    stop,
                    0,
                    start,
                )
                if (
                    start
                    and (rank := get_rank(data[prev_boundary[start] : stop]))
                    is not None
                ):
                    heapq.heappush(
                        merge_heap, (rank, prev_boundary[start], start, stop)
                    )
                if (
                    stop < size
                    and (rank := get_rank(data[start : next_boundary[stop]]))
                    is not None
                ):
                    heapq.heappush(merge_heap, (rank, start, stop, next_boundary[stop]))
        return "".join(
            [
                chr(get_rank(data[start:stop]))
                for start, stop in zip(range(size), next_boundary)
                if stop
            ]
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two byte strings into the encoding of their concatenation."""
        window_cache = self._windows
        left_size = 1
        right_size = 1
        while True:
            window = window_cache[left[-left_size:] + right[:right_size]]
            if (
                left_size < len(left)
                and window_cache[pair := left[-left_size - 1] + window[0]] != pair
            ):
                left_size *= 2
            elif (
                right_size < len(right)
                and window_cache[pair := window[-1] + right[right_size]] != pair
            ):
                right_size *= 2
            else:
                return left[:-left_size] + window + right[right_size:]

    def reduce(self, data: bytes) -> Tokens:
        """Encode bytes as a single piece by recursively encoding and joining the two halves."""
        if len(data) < 2:
            return chr(self.ranks[data]) if data else ""
        middle = len(data) // 2
        return self.join(self._subtrees[data[:middle]], self._subtrees[data[middle:]])

    def _piece(self, piece: str) -> Tokens:
        data = piece.encode(errors="surrogateescape")
        return chr(self.ranks[data]) if data in self.ranks else self.reduce(data)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each text. Invalid UTF-8 bytes are treated like punctuation."""
        encoded = []
        for text in texts:
            pieces = self.splitter.findall(
                text.decode(errors="surrogateescape"), concurrent=False
            )
            encoded.append("".join(map(self._pieces.__getitem__, pieces)))
        ids = np.frombuffer(
            "".join(encoded).encode("utf-32-le", "surrogatepass"), np.int32
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, encoded)], dtype=np.int32), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, concatenating the tokens with a bottom-up tree reduction."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._leaves))
        )
        nodes = self._leaves.take(pc.if_else(in_range, flat_ids, None))
        node_counts = ids.value_lengths().fill_null(0).to_numpy()
        while (node_counts != 1).any():
            parent_counts = np.maximum(1, -(-node_counts // _DECODING_FANOUT))
            shift = (np.cumsum(node_counts) - node_counts) - (
                np.cumsum(parent_counts) - parent_counts
            ) * _DECODING_FANOUT
            offsets = np.arange(parent_counts.sum()) * _DECODING_FANOUT + np.repeat(
                shift, parent_counts
            )
            child_groups = pa.ListArray.from_arrays(
                np.append(offsets, len(nodes)).astype(np.int32), nodes
            )
            nodes = pc.binary_join(child_groups, b"")
            node_counts = parent_counts
        return pc.if_else(ids.is_valid(), nodes, None)


def with_token_ids(
    docs: DataFrame, codec: Codec, decode_again: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without truncation or special tokens.

    If ``decode_again`` is set, also add the round-tripped bytes as ``decoded``. Null or empty text produces an empty
    array. Encoding time is near-linear in piece length. Rows are processed independently without a shuffle, so
    duplicates are preserved. Existing columns with the same names are replaced.
    """

    def encode_batch(texts: list[bytes]) -> pa.Array:
        ids = codec.encode(texts)
        columns = (
            {"ids": ids, "decoded": codec.decode(ids)} if decode_again else {"ids": ids}
        )
        return pa.record_batch(columns).to_struct_array()

    return with_struct_fields(
        docs,
        map_text_batches(
            "text", encode_batch, "ids array<int>" + ", decoded binary" * decode_again
        ),
    )


def decode_token_ids(ids: Column | str, codec: Codec) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch.value_lengths().fill_null(0).to_numpy()
            ):
                yield codec.decode(batch[batch_slice])

    return F.arrow_udf(decode_batches, "binary")(ids)
