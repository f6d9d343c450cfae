"""Deduplication of repeated runs of lines, keeping the first occurrence and using only DataFrame operations.

Lines are encoded as ids and indexed in a suffix array. Suffixes that start with the same run are adjacent in the array
and form an interval in which every longest common prefix (LCP) is at least as long as the run. The interval's earliest
suffix is the original. Every other suffix duplicates it for as many lines as the minimum LCP between the two.

Two optimisations keep the array small. A unique line cannot be part of a duplicate run, so only the runs between unique
lines are indexed. Identical runs are indexed once, regardless of how many documents contain them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.corpus import WHITESPACE_PATTERN, bind_once, document_key
from spokehouse.llm.running import with_running_aggregate
from spokehouse.llm.suffix_array import (
    SuffixArray,
    assign_ordered_ids,
    build_suffix_array,
)
from spokehouse.sources.scratch import materialise, scratch_path, scratch_scope

MIN_LINES = 2
LONG_LINE_CHARS = 50

_WHITESPACE_CHARS = " \t\n\v\f\r"
_LINE_SPLIT_PATTERN = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\n])"

# A task sorts at most 2**14 adjacent suffixes at a time.
_SECTION_BITS = 14


def _split_lines(text: Column) -> Column:
    """Split text into lines, attaching blank lines to the preceding line. Joining with newlines restores the text."""
    return F.split(text, _LINE_SPLIT_PATTERN)


def _find_candidate_runs(docs: DataFrame, long_line_chars: int) -> DataFrame:
    """Return each maximal run of non-unique lines as ``doc``, ``start`` and ``symbols`` (the line ids).

    An odd id marks a line that is long or frequent enough to be removed on its own.
    """
    line = F.btrim("line", F.lit(_WHITESPACE_CHARS))
    is_long = F.length(line) >= long_line_chars
    phrase_chars = (
        F.when(~is_long & line.rlike(WHITESPACE_PATTERN), F.length(line))
        .otherwise(0)
        .alias("phrase_chars")
    )
    lines = materialise(
        docs.select(document_key(), "text")
        .select("doc", F.posexplode(_split_lines(F.col("text"))).alias("place", "line"))
        .filter(line != "")
        .select(
            "doc",
            "place",
            F.unhex(F.md5(line)).alias("digest"),
            is_long.alias("is_long"),
            phrase_chars,
        )
    )
    # Phrases (short multi-word lines) are removed based on frequency, so duplicate rows must not inflate their counts.
    occurrences = lines.filter("phrase_chars = 0").union(
        lines.filter("phrase_chars > 0").distinct()
    )
    duplicate_lines = (
        occurrences.groupBy("digest", "is_long", "phrase_chars")
        .count()
        .filter("count > 1")
    )
    is_frequent = (F.col("count") - 1) * F.col("phrase_chars") >= long_line_chars
    symbol = F.monotonically_increasing_id() * 2 + (
        F.col("is_long") | is_frequent
    ).cast("long")
    line_ids = materialise(duplicate_lines.select("digest", symbol.alias("symbol")))
    return materialise(
        lines.join(line_ids, "digest")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.struct("place", "symbol"))).alias("lines"))
        .select("doc", F.posexplode("lines").alias("number", "line"))
        .groupBy("doc", F.col("line.place") - F.col("number"))
        .agg(
            F.min("line.place").alias("start"),
            F.sort_array(F.collect_list("line"))["symbol"].alias("symbols"),
        )
        .select("doc", "start", "symbols")
    )


def _build_lcp_intervals(suffix_array: SuffixArray, min_lines: int) -> DataFrame:
    """Return each distinct suffix with its ``earliest`` position and LCPs with the suffixes ``before`` and ``after``.

    A suffix has one row for each ``depth`` at which it starts a run eligible for removal. ``interval`` is the lowest
    rank that shares that many lines with it.
    """
    suffixes = suffix_array.suffixes.select(
        "rank", "symbol", "length", F.struct("sequence", "offset").alias("earliest")
    )
    lcps = suffix_array.neighbours.selectExpr(
        "stack(2, rank, lcp, 0L, previous, 0L, lcp) AS (rank, before, after)"
    )
    depths = F.array(
        F.when(F.col("length") >= min_lines, min_lines),
        F.when(F.col("symbol") % 2 == 1, 1),
    )
    entries = materialise(
        suffixes.unionByName(lcps, allowMissingColumns=True)
        .groupBy("rank")
        .agg(
            *(F.min(name).alias(name) for name in ("symbol", "length", "earliest")),
            *(F.zeroifnull(F.max(name)).alias(name) for name in ("before", "after")),
        )
        .withColumn("depth", F.explode(F.array_distinct(F.array_compact(depths))))
    )
    interval_start = F.when(F.col("before") < F.col("depth"), F.col("rank"))
    return materialise(
        with_running_aggregate(
            entries,
            "interval",
            F.max,
            interval_start,
            ["depth", "symbol"],
            ["rank"],
            _SECTION_BITS,
        )
    )


def _find_duplicate_runs(suffix_array: SuffixArray, min_lines: int) -> DataFrame:
    """For each ``sequence`` and ``offset``, return its interval's ``original`` and the number of shared ``lines``."""
    entries = _build_lcp_intervals(suffix_array, min_lines)
    earliest = F.min(F.struct("earliest", "rank")).alias("original")
    originals = materialise(entries.groupBy("depth", "interval").agg(earliest))
    side = F.sign(F.col("rank") - F.col("original.rank")).cast("long")
    lcp_towards_original = (
        F.when(side > 0, F.col("before"))
        .when(side < 0, F.col("after"))
        .otherwise(F.col("length"))
    )
    with_originals = materialise(
        entries.join(originals, ["depth", "interval"])
        .withColumns(
            {
                "side": side,
                "inwards": lcp_towards_original,
                "original": F.col("original.earliest"),
            }
        )
        .select("depth", "interval", "rank", "side", "inwards", "original")
    )
    sort_key = F.col("side") * F.col("rank")
    partition_cols = ["depth", "interval", "side"]
    min_lcps = with_running_aggregate(
        with_originals,
        "lines",
        F.min,
        F.col("inwards"),
        partition_cols,
        [sort_key],
        _SECTION_BITS,
    )
    run_length = (
        F.when(F.col("lines") >= min_lines, F.col("lines")).otherwise(1).cast("int")
    )
    return suffix_array.suffixes.join(min_lcps, "rank").select(
        "sequence", "offset", "original", run_length.alias("lines")
    )


def repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_chars: int = LONG_LINE_CHARS
) -> DataFrame:
    """Return the runs that :func:`drop_repeated_lines` removes. Runs may overlap but are never nested.

    Each run covers ``lines`` lines from ``start`` in ``doc`` (a key with a ``doc_id`` field) and duplicates an earlier
    run at ``original_start`` in document ``original_id``. Line numbers are zero-based, and a blank line counts as part
    of the preceding line.
    """
    result_path = scratch_path(docs.sparkSession, "runs")
    with scratch_scope(docs.sparkSession):
        candidate_runs = _find_candidate_runs(docs, long_line_chars)
        first_occurrences = candidate_runs.groupBy("symbols").agg(
            F.min(F.struct("doc", "start")).alias("first")
        )
        sequences, _ = assign_ordered_ids(first_occurrences, ["first"], "sequence")

        # The first occurrence of a candidate run cannot be a duplicate of itself.
        end = F.col("offset") + F.col("lines")
        offset_window = Window.partitionBy("sequence", "is_first").orderBy(
            "offset", F.desc("lines"), "original"
        )
        maximal_runs = (
            _find_duplicate_runs(build_suffix_array(sequences), min_lines)
            .withColumn("is_first", F.explode(F.lit([True, False])))
            .filter(
                ~F.col("is_first")
                | (F.col("original") != F.struct("sequence", "offset"))
            )
            .withColumn(
                "covered",
                F.max(end).over(
                    offset_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            .filter(end > F.zeroifnull("covered"))
        )
        origins = sequences.select(F.col("sequence").alias("origin"), "first")
        occurrences = candidate_runs.join(sequences, "symbols").select(
            "doc",
            "start",
            "sequence",
            (F.col("first") == F.struct("doc", "start")).alias("is_first"),
        )
        # Materialise so the next join does not inherit this partitioning and can split a skewed key.
        runs_with_origin = materialise(
            maximal_runs.join(origins, F.col("original.sequence") == F.col("origin"))
        )
        runs = runs_with_origin.join(occurrences, ["sequence", "is_first"]).selectExpr(
            "doc",
            "start + offset AS start",
            "lines",
            "first.doc.doc_id AS original_id",
            "first.start + original.offset AS original_start",
        )
        return materialise(runs, result_path)


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, long_line_chars: int = LONG_LINE_CHARS
) -> DataFrame:
    """Remove duplicate lines from each ``text`` and add the counts ``deleted_runs`` and ``deleted_lines``.

    A line is removed if any of the following holds:

    * It is part of a run of at least ``min_lines`` lines that also starts at an earlier position.
    * It occurs earlier and has at least ``long_line_chars`` characters.
    * It occurs earlier, has multiple words, and its occurrences after the first total at least ``long_line_chars``
      characters. The shorter the line, the more often it must recur.

    Positions are ordered by ``doc_id`` (nulls last), then by line number. The first occurrence of every line is always
    kept. Single short words and rare short lines can recur by chance, so they are not removed on their own. Comparison
    ignores leading and trailing whitespace, and blank lines are kept or removed with the preceding line.

    Every input row is returned, with empty text if all its lines are removed. Null and empty texts are unchanged, and
    long texts are never truncated. Rows with the same id and text are treated as one document and get the same result.
    Existing columns with the same names as the counts are replaced.
    """
    sorted_runs = F.sort_array(
        F.collect_list(F.expr("struct(start, start + lines AS end)"))
    )
    runs = materialise(
        repeated_runs(docs, min_lines, long_line_chars)
        .groupBy("doc")
        .agg(sorted_runs.alias("runs"))
    )
    row = F.col("row")

    def build_result(
        text: Column, deleted_runs: Column, deleted_lines: Column
    ) -> Column:
        with_counts = row.withField("deleted_runs", deleted_runs).withField(
            "deleted_lines", deleted_lines
        )
        return with_counts.withField("text", text)

    def remove_runs(lines: Column) -> Column:
        starts = F.array_prepend("runs.end", 0)
        stops = F.array_append("runs.start", F.size(lines))
        gaps = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.slice(
                lines, start + 1, F.greatest(stop, start) - start
            ),
        )
        return bind_once(
            F.flatten(gaps),
            lambda retained: build_result(
                F.array_join(retained, "\n"),
                F.size("runs"),
                F.size(lines) - F.size(retained),
            ),
        )

    deduplicated = F.when(
        F.col("runs").isNull(), build_result(row["text"], F.lit(0), F.lit(0))
    )
    deduplicated = deduplicated.otherwise(
        bind_once(_split_lines(row["text"]), remove_runs)
    )
    rows = docs.select(document_key(), F.struct("*").alias("row"))
    return rows.join(runs, "doc", "left").select(F.inline(F.array(deduplicated)))
