"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters are interleaved, with one bit per language in every slot,
so the bitwise AND of an n-gram's slots is a mask of all matching languages. Hits are counted per language over the full
text, and the language with the highest hit rate after correcting for false positives is predicted.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.batches import map_text_batches, iter_text_chunks, iter_batch_slices
from spokehouse.llm.corpus import nested_literal, with_struct_fields
from spokehouse.llm.hashing import GOLDEN_GAMMA, mix64
from spokehouse.sources.scratch import materialise

UNDETERMINED = "und"

# An n-gram's slots come from three disjoint bit ranges of its 64-bit hash. The filters use at most 64 * 2 MiB.
_NUM_HASHES = 3
_MAX_SLOT_BITS = 64 // _NUM_HASHES
_MAX_LANGUAGES = 512

# Small enough for all of a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 15
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _encode_letters(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encode lowercased letters and marks as code points, with a 0 delimiter around each word.

    Return the concatenated code points and the encoded length of each text.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    offsets = np.cumsum([0, *map(len, padded[:-1])])
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.int64
    )
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(unique_codes[-1] + 1, np.uint64)
    lookup[unique_codes] = [
        code * (unicodedata.category(chr(code))[0] in "LM")
        for code in unique_codes.tolist()
    ]
    symbols = lookup[codes]
    keep_mask = symbols != 0
    keep_mask[1:] |= symbols[:-1] != 0
    keep_mask[offsets] = True
    return symbols[keep_mask], np.add.reduceat(keep_mask, offsets)


def _iter_ngram_hashes(
    texts: Sequence[bytes], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of ``(row_indices, hashes)`` for all n-grams in the texts."""
    chunks = [
        (row, chunk)
        for row, text in enumerate(texts)
        for chunk in iter_text_chunks(text, _CHUNK_BYTES)
    ]
    for batch_slice in iter_batch_slices(
        np.array([len(chunk) for _, chunk in chunks], np.int64), _CHUNK_BYTES
    ):
        batch_rows, batch_texts = zip(*chunks[batch_slice])
        symbols, lengths = _encode_letters(batch_texts)
        row_indices = np.repeat(batch_rows, lengths)
        ends = np.cumsum(lengths)
        hashes = np.ones_like(symbols)
        in_bounds = np.ones(len(symbols), bool)
        for order in range(1, max(orders) + 1):
            hashes = hashes * GOLDEN_GAMMA + np.roll(symbols, 1 - order)
            if order in orders and in_bounds.any():
                yield row_indices[in_bounds], mix64(hashes[in_bounds])
            in_bounds[np.maximum(ends - order, ends - lengths)] = False


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bloom filters for ``languages``, most frequent first. Language n uses bit n % 8 of ``table[n // 8]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    table: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the probability that each language's filter matches an n-gram that was never inserted."""
        set_bit_counts = np.ravel(
            [np.bincount(plane, minlength=256) @ _BYTE_TO_BITS for plane in self.table]
        )
        return (
            set_bit_counts[: len(self.languages)] / self.table.shape[1]
        ) ** _NUM_HASHES

    def hit_rates(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the fraction of each text's n-grams that match each language's filter."""
        slot_mask = self.table.shape[1] - 1
        mask_counts = np.zeros((len(self.table), len(texts) * 256), np.int64)
        for row_indices, hashes in _iter_ngram_hashes(texts, self.orders):
            slots = [
                (hashes.view(np.int64) >> probe * slot_mask.bit_length()) & slot_mask
                for probe in range(_NUM_HASHES)
            ]
            bin_offsets = (row_indices - row_indices[0]) << 8
            for plane, counts in zip(self.table, mask_counts):
                batch_counts = np.bincount(
                    bin_offsets
                    + np.bitwise_and.reduce([plane.take(indices) for indices in slots])
                )
                counts[row_indices[0] * 256 :][: len(batch_counts)] += batch_counts
        mask_counts = mask_counts.reshape(len(self.table), len(texts), 256)
        hits = np.concatenate(mask_counts @ _BYTE_TO_BITS, axis=1)[
            :, : len(self.languages)
        ]
        return hits / np.maximum(1, mask_counts[0].sum(axis=1, keepdims=True))


def _count_ngrams(sample: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """Count occurrences by ``language`` and ``gram``, pre-aggregating within each batch before the shuffle."""

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]):
                texts = (
                    batch["text"]
                    .filter(pc.equal(batch["language"], language))
                    .to_pylist()
                )
                for _, hashes in _iter_ngram_hashes(texts, orders):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    partial_counts = sample.mapInArrow(
        count_batch_ngrams, "language int, gram long, count long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def fit_language_filters(
    labelled_docs: DataFrame,
    orders: tuple[int, ...] = (2, 3, 4),
    texts_per_language: int = 4000,
    min_frequency_ratio: float = 0.25,
    slot_bits: int = _MAX_SLOT_BITS,
) -> LanguageBloomFilters:
    """Fit Bloom filters with ``2 ** slot_bits`` slots for up to 512 languages from ``text`` and ``lang``.

    Languages with more than ``texts_per_language`` distinct texts are downsampled to roughly that size by text hash.
    Texts are deduplicated within each language. Rows with no language label or no letters are ignored.

    Texts can quote other languages and labels can be wrong, so an n-gram is added to a language's filter only if its
    relative frequency in that language is at least ``min_frequency_ratio`` times the maximum across languages.
    """
    labelled_docs = labelled_docs.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    text_counts = (
        labelled_docs.groupBy("lang")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.xxhash64("text")).alias("texts"),
        )
        .orderBy(F.desc("rows"), "lang")
        .select("lang", "texts")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(text_counts) > _MAX_LANGUAGES or slot_bits > _MAX_SLOT_BITS:
        raise ValueError(
            f"at most {_MAX_LANGUAGES} languages and {_MAX_SLOT_BITS} slot bits are supported"
        )

    language_ids = nested_literal(
        {lang: index for index, (lang, _) in enumerate(text_counts)}, "map<string, int>"
    )
    sample_fractions = nested_literal(
        {lang: texts_per_language / count for lang, count in text_counts},
        "map<string, double>",
    )
    sample = (
        labelled_docs.filter(
            F.pmod(F.xxhash64("text"), F.lit(1 << 52))
            < sample_fractions[F.col("lang")] * (1 << 52)
        )
        .select(
            language_ids[F.col("lang")].alias("language"), F.col("text").cast("binary")
        )
        .distinct()
    )
    ngram_counts = materialise(_count_ngrams(sample, orders))
    language_totals = ngram_counts.groupBy("language").agg(
        F.sum("count").alias("total")
    )
    frequency = F.col("count") / F.col("total")
    slots = [
        F.shiftright("gram", probe * slot_bits).bitwiseAND((1 << slot_bits) - 1)
        for probe in range(_NUM_HASHES)
    ]
    cell_masks = (
        ngram_counts.join(F.broadcast(language_totals), "language")
        .withColumn(
            "is_typical",
            frequency
            >= min_frequency_ratio * F.max(frequency).over(Window.partitionBy("gram")),
        )
        .filter("is_typical")
        .select("language", F.explode(F.array(*slots)).alias("slot"))
        .groupBy(F.expr(f"int(shiftleft(language div 8, {slot_bits}) + slot) AS cell"))
        .agg(F.expr("smallint(bit_or(shiftleft(1, language % 8))) AS mask"))
        .toArrow()
    )
    table = np.zeros(
        (max(1, math.ceil(len(text_counts) / 8)), 1 << slot_bits), np.uint8
    )
    table.put(cell_masks["cell"].to_numpy(), cell_masks["mask"].to_numpy())
    return LanguageBloomFilters(
        tuple(lang for lang, _ in text_counts), tuple(orders), table
    )


def with_language(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` based on the full ``text``, replacing existing columns with the same names.

    The score, from 0 to 1, is the fraction of the text's n-grams that match the language, corrected for false
    positives. Ties go to the more frequent language. Text that is null or has no letters is labelled ``und`` with score
    0, as is all text if ``filters`` has no languages. Rows are processed independently without a shuffle, so duplicates
    are preserved.
    """
    labels = pa.array([*filters.languages, UNDETERMINED])
    false_positive_rates = filters.false_positive_rates()

    def predict_batch(texts: list[bytes]) -> pa.Array:
        scores = (filters.hit_rates(texts) - false_positive_rates) / np.maximum(
            1 - false_positive_rates, 1e-9
        )
        scores = np.pad(scores.clip(0, 1), [(0, 0), (0, 1)])
        best_ids = np.where(
            [_has_letter(text) for text in texts],
            scores.argmax(axis=1),
            len(filters.languages),
        )
        best_scores = scores[np.arange(len(best_ids)), best_ids]
        return pa.StructArray.from_arrays(
            [labels.take(best_ids), best_scores], ["lang_pred", "score"]
        )

    return with_struct_fields(
        docs, map_text_batches("text", predict_batch, "lang_pred string, score double")
    )


def filter_by_language_score(
    docs: DataFrame, filters: LanguageBloomFilters, min_score: float = 0.2
) -> DataFrame:
    """Apply :func:`with_language` and keep rows with an identified language and a score of at least ``min_score``.

    If ``filters`` has no languages, scores are uninformative, so only rows with no letters are dropped.
    """
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return with_language(docs, filters).filter(
        is_identified if filters.languages else F.col("text").rlike(r"\p{L}")
    )
