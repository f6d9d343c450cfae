"""Document quality filtering from text statistics, using two heuristic rules and gradient-boosted trees.

The trees have monotonic constraints, so more symbols, uppercase text or repetition can never raise a score, regardless
of the training labels.
"""

from __future__ import annotations

import string
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import map_text_batches
from spokehouse.llm.boosting import BoostingConfig, BoostedTrees, fit_boosted_trees
from spokehouse.llm.corpus import with_struct_fields
from spokehouse.llm.hashing import mix64
from spokehouse.operators.joins import LookupTable

_WINDOW_WORDS = 5
_WINDOW_WEIGHTS = mix64(np.arange(1, _WINDOW_WORDS + 1, dtype=np.uint64))

# Byte classes to count: whitespace and UTF-8 continuation bytes, symbols, uppercase, digits, periods, and "!" or "?".
_BYTE_CLASSES = (
    string.whitespace.encode() + bytes(range(0x80, 0xC0)),
    b"#*$%&|<>",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b"!?",
)
_BYTE_CLASS_MASKS = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    np.int64,
)


class TextStatistics(NamedTuple):
    """Counts over a full text. Words are split on ASCII whitespace, and lines on line feeds.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters in ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by a five-word window that occurs at least twice in the text.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_capitals: int
    n_digits: int
    n_stops: int
    n_cries: int
    n_lines: int
    n_dup_lines: int
    n_repeat_words: int
    n_distinct_words: int
    n_top_word: int


# Model features as (numerator, denominator, monotonic constraint): 1 is increasing, -1 decreasing and 0 unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_stops", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_cries", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_top_word", "n_words", -1),
)


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words in repeated windows. Windows are prefiltered by hash, then compared word by word."""
    if len(word_ids) <= _WINDOW_WORDS:
        return 0
    hashes = np.correlate(word_ids.view(np.uint64), _WINDOW_WEIGHTS)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    positions = np.flatnonzero(np.isin(hashes, duplicate_hashes))[:, None] + np.arange(
        _WINDOW_WORDS
    )
    windows = word_ids[positions].view(f"V{word_ids.itemsize * _WINDOW_WORDS}").ravel()
    _, window_ids, window_counts = np.unique(
        windows, return_inverse=True, return_counts=True
    )
    return np.count_nonzero(
        np.bincount(positions[window_counts[window_ids] > 1].ravel())
    )


def compute_text_statistics(text: bytes) -> TextStatistics:
    """Compute the statistics of a UTF-8 encoded text."""
    first_positions: dict[bytes, int] = {}
    word_ids = np.fromiter(
        map(first_positions.setdefault, text.split(), count()), np.int64
    )
    n_excluded_bytes, *class_counts = (
        _BYTE_CLASS_MASKS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ).tolist()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_top_word = np.bincount(word_ids).max(initial=0)
    repetition_stats = (
        len(lines) - len(set(lines)),
        _count_repeated_words(word_ids),
        len(first_positions),
        n_top_word,
    )
    return TextStatistics(
        len(word_ids),
        len(text) - n_excluded_bytes,
        *class_counts,
        len(lines),
        *repetition_stats,
    )


def _extract_features(texts: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the statistics keyed by name and the feature matrix for a batch of texts."""
    counts = dict(
        zip(
            TextStatistics._fields,
            np.array([compute_text_statistics(text) for text in texts], np.int64).T,
        )
    )
    return counts, np.transpose(
        [
            counts[name] / np.maximum(1, counts.get(denom, 1))
            for name, denom, _ in FEATURES
        ]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train on the documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    At most ``max_examples`` are sampled by id hash, and only their features are collected to the driver. Other labels
    are ignored, and conflicting labels resolve to 0. With no training examples the model accepts every document.
    """

    def featurise_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(_extract_features(texts)[1].tolist())

    labels = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    sampled_labels = (
        labels.filter(sample_key * labels.count() < max_examples)
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    examples = (
        LookupTable(sampled_labels, ["doc_id"])
        .match(docs.select("doc_id", "text"))
        .select(
            sample_key.alias("lot"),
            map_text_batches("text", featurise_batch, "array<double>").alias(
                "features"
            ),
            "quality",
        )
        .distinct()
        .orderBy("lot", "features")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_boosted_trees(
        features,
        examples["quality"].to_numpy(),
        [constraint for *_, constraint in FEATURES],
        config,
    )


def with_quality(
    docs: DataFrame,
    model: BoostedTrees,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the :class:`TextStatistics` of each full ``text``, the model's ``score``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in
    repeated windows, so null and empty texts fail. It is kept if it passes and scores at least ``min_score``. Rows are
    scored independently without a shuffle, so duplicates are preserved. Existing columns of the same name are replaced.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        counts, features = _extract_features(texts)
        scores = model.probabilities(features)
        n_words = counts["n_words"]
        base_failed = (n_words < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * n_words
        )
        results = {
            "score": scores,
            "base_failed": base_failed,
            "kept": ~base_failed & (scores >= min_score),
        }
        return pa.record_batch(counts | results).to_struct_array()

    stats_schema = ", ".join(f"{name} long" for name in TextStatistics._fields)
    return with_struct_fields(
        docs,
        map_text_batches(
            "text",
            score_batch,
            f"{stats_schema}, score double, base_failed boolean, kept boolean",
        ),
    )
