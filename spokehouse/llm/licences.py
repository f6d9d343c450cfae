"""Licence detection with ordered signature rules, using only column expressions and no shuffle.

Each text is tokenised into words and prefiltered with a single keyword set lookup. Only signatures with a matching
keyword are evaluated, so most texts skip all of the hundreds of patterns. Each match is an interval of word positions.
Nested matches are suppressed, so "lesser general public license" takes precedence over "general public license". When
two matches partially overlap, the signature listed first wins.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.corpus import (
    bind_once,
    nested_literal,
    lower_ascii,
    with_struct_fields,
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Signature(NamedTuple):
    """A regex over space-separated words, evaluated only on texts that contain one of its keywords.

    A signature without a label suppresses other matches but is not reported.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float = 1.0


def read_signatures(content: str | None = None) -> list[Signature]:
    """Parse signatures in the ``licence_signatures.txt`` format, defaulting to the bundled file."""
    if content is None:
        content = (files(__package__) / "licence_signatures.txt").read_text("utf-8")
    signatures, macros, confidence = [], {}, 1.0
    for line in content.splitlines():
        if line.startswith("["):
            confidence = float(line.rstrip("]").split()[-1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub(r"<\w+>", lambda match: macros[match[0]], pattern)
            if keywords == "=":
                macros[label] = pattern
            else:
                label = None if label == "-" else label
                signatures.append(
                    Signature(label, tuple(keywords.split(",")), pattern, confidence)
                )
    return signatures


def _make_phrase_signature(phrase: str, label: str) -> Signature:
    """Build a signature that consumes only the phrase's first word, so overlapping occurrences all match."""
    first, *rest = words = re.findall(_WORD_PATTERN, phrase.encode().lower().decode())
    return Signature(
        label, (max(words, key=len),), f"{first}(?={' '.join(['', *rest, ''])})"
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride on each pass keeps long arrays cheap."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))), array, scan_step
        )

    return bind_once(values, scan)


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _find_signature_matches(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the ``start``, ``stop`` and ``rule`` index of every match, prefiltering the signatures by keyword."""
    keyword_index = defaultdict(list)
    for rule_id, signature in enumerate(signatures):
        for keyword in signature.keywords:
            keyword_index[keyword].append(rule_id)
    rules_by_keyword = nested_literal(keyword_index, "map<string, array<int>>")
    patterns = nested_literal(
        [f" (?:{signature.pattern})(?= )" for signature in signatures], "array<string>"
    )

    def match_rule(padded_text: Column, rule_id: Column) -> Column:
        def to_intervals(lengths: Column) -> Column:
            gaps = F.slice(F.split(padded_text, patterns[rule_id]), 1, F.size(lengths))
            stops = _prefix_scan(
                F.zip_with(
                    gaps, lengths, lambda gap, length: _count_spaces(gap) + length
                ),
                lambda a, b: a + b,
            )
            intervals = F.zip_with(
                stops,
                lengths,
                lambda stop, length: F.struct(
                    (stop - length).alias("start"),
                    stop.alias("stop"),
                    rule_id.alias("rule"),
                ),
            )
            return F.when(F.size(lengths) > 0, intervals).otherwise(F.array())

        return bind_once(
            F.transform(
                F.regexp_extract_all(padded_text, patterns[rule_id], 0), _count_spaces
            ),
            to_intervals,
        )

    def match_rules(rule_ids: Column) -> Column:
        padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        matches = bind_once(
            padded_text,
            lambda text: F.flatten(
                F.transform(rule_ids, lambda rule_id: match_rule(text, rule_id))
            ),
        )
        return F.when(F.size(rule_ids) > 0, matches).otherwise(F.array())

    keywords = F.array_intersect(words, F.map_keys(rules_by_keyword))
    return bind_once(
        F.array_distinct(
            F.flatten(F.transform(keywords, lambda word: rules_by_keyword[word]))
        ),
        match_rules,
    )


def _drop_nested_matches(matches: Column) -> Column:
    """Sort matches by position and drop any nested in another. For identical intervals, keep the first rule's match."""
    keyed = F.transform(
        matches,
        lambda match: F.struct(match["start"], -match["stop"], match.alias("match")),
    )

    def keep_outermost(ordered: Column) -> Column:
        max_stops = F.array_prepend(_prefix_scan(ordered["stop"], F.greatest), 0)
        return bind_once(
            max_stops,
            lambda prev_max: F.filter(
                ordered, lambda match, i: match["stop"] > prev_max[i]
            ),
        )

    return bind_once(F.sort_array(keyed)["match"], keep_outermost)


def _resolve_overlaps(ordered: Column) -> Column:
    """Keep the outermost matches that do not overlap a match from an earlier rule.

    Matches from the same rule never overlap, so a match overlaps at most one match per rule on each side.
    """

    def filter_overlaps(radius: Column) -> Column:
        def has_priority(match: Column, i: Column) -> Column:
            nearby = F.slice(
                ordered, F.greatest(i + 1 - radius, F.lit(1)), 2 * radius + 1
            )
            overlaps = F.filter(
                nearby,
                lambda other: (other["start"] < match["stop"])
                & (match["start"] < other["stop"]),
            )
            return F.array_min(overlaps["rule"]) == match["rule"]

        return F.filter(ordered, has_priority)

    return bind_once(F.size(F.array_distinct(ordered["rule"])), filter_overlaps)


def with_licences(
    docs: DataFrame,
    signatures: Sequence[Signature] | None = None,
    phrases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan each ``text`` in full for licence statements, and add or replace the following columns.

    * ``n_words``: the word count. A word is a run of ASCII letters, digits and any non-ASCII characters. Word positions
      are zero-based.
    * ``detections``: the ``label``, ``start``, ``stop`` and ``confidence`` of each match that is not suppressed.
    * ``score``: the highest detection confidence, or 0 if there are no detections.
    * ``mentions``: the ``label`` and ``start`` of every occurrence of ``phrases`` (a phrase-to-label mapping),
      regardless of suppression.

    Null or empty text yields zero words and empty arrays. Rows are processed independently, so duplicates are kept.
    """
    signatures = read_signatures() if signatures is None else signatures
    rules = [
        *signatures,
        *(_make_phrase_signature(*entry) for entry in (phrases or {}).items()),
    ]
    labels = nested_literal([rule.label for rule in rules], "array<string>")
    confidences = nested_literal([rule.confidence for rule in rules], "array<double>")

    def to_mention(match: Column) -> Column:
        return F.struct(
            labels[match["rule"]].alias("label"), match["start"].alias("start")
        )

    def to_detection(match: Column) -> Column:
        return (
            to_mention(match)
            .withField("stop", match["stop"])
            .withField("confidence", confidences[match["rule"]])
        )

    def build_result(words: Column, matches: Column) -> Column:
        resolved = bind_once(
            _drop_nested_matches(
                F.filter(matches, lambda match: match["rule"] < len(signatures))
            ),
            _resolve_overlaps,
        )
        mentions = F.transform(
            F.sort_array(
                F.filter(matches, lambda match: match["rule"] >= len(signatures))
            ),
            to_mention,
        )
        return bind_once(
            F.filter(
                F.transform(resolved, to_detection),
                lambda detection: detection["label"].isNotNull(),
            ),
            lambda detections: F.struct(
                F.size(words).cast("long").alias("n_words"),
                detections.alias("detections"),
                F.zeroifnull(F.array_max(detections["confidence"])).alias("score"),
                mentions.alias("mentions"),
            ),
        )

    words = F.regexp_extract_all(
        lower_ascii(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    result = bind_once(
        words,
        lambda tokens: bind_once(
            _find_signature_matches(tokens, rules),
            lambda matches: build_result(tokens, matches),
        ),
    )
    return with_struct_fields(docs, result)
