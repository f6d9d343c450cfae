"""Queries that run each corpus operator with its production settings on a full table in a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import (
    bpe,
    html_text,
    language,
    licences,
    line_dedup,
    mixing,
    neighbours,
    quality,
    simhash,
    urls,
)
from spokehouse.llm.corpus import read_corpus

QUERY_ID_INTERVAL = 50
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(total_share=1.5, max_epochs=2)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Licence phrases mapped to their labels. Every mention of these phrases is reported.
LICENCE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for every fiftieth id, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0), k=5
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = html_text.with_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled word count (``taken``)."""
    docs = read_corpus(spark, data_dir)
    mix = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )
    sampled_word_counts = mix.spans.groupBy("doc").agg(F.sum("words").alias("taken"))
    return mix.documents.join(sampled_word_counts, "doc", "left").select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to evaluate accuracy."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out)
    filters = language.fit_language_filters(docs.filter(~F.col("held_out")))
    return language.with_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus and report how much was removed from each document."""
    return line_dedup.drop_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


def _format_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions four common licences, with the labels of mentions and signature matches."""
    scanned = licences.with_licences(
        read_corpus(spark, data_dir), phrases=LICENCE_PHRASES
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").cast("long").alias("first_word"),
        F.array_max("mentions.start").cast("long").alias("last_word"),
        _format_distinct_labels(F.col("mentions.label")).alias("base_labels"),
        _format_distinct_labels(F.concat("mentions.label", "detections.label")).alias(
            "labels"
        ),
        "score",
        _format_distinct_labels(F.col("detections.label")).alias("signature_labels"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on the rule-labelled URLs."""
    pages = urls.classify_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return pages.select("page_id", "host", "path", "rule", "verdict", "ratio", "risk")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and a model fit on the dataset labels."""
    docs = read_corpus(spark, data_dir)
    scored = quality.with_quality(
        docs, quality.fit_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoded = bpe.with_token_ids(
        read_corpus(spark, data_dir),
        bpe.Codec.from_file(VOCABULARY_FILE),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
