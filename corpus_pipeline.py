"""Convert raw documents into the token ids of a training mix in five stages.

Each stage takes a session, the previous stage's output and the dataset directory. All but the last return the columns
of ``documents`` and ignore any others. Null ids, languages and sources pass through, and an empty input produces an
empty result.
"""

from __future__ import annotations

import argparse
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import bpe, language, line_dedup, mixing, simhash
from spokehouse.llm.corpus import DOCUMENT_COLUMNS, WORD_PATTERN, read_corpus
from spokehouse.llm.queries import MIX_CONFIG, SOURCE_WEIGHTS, VOCABULARY_FILE
from spokehouse.session import build_session
from spokehouse.sources import paths
from spokehouse.sources.scratch import (
    materialise,
    scratch_path,
    scratch_scope,
    temporary_folder,
)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or match no labelled language. Impute missing ``lang`` values."""
    filtered_df = language.filter_by_language_score(
        docs.select(*DOCUMENT_COLUMNS), language.fit_language_filters(docs)
    )
    predicted_lang = F.nullif("lang_pred", F.lit(language.UNDETERMINED))
    return filtered_df.withColumn("lang", F.coalesce("lang", predicted_lang)).select(
        *DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left with no words as a result."""
    deduped_df = line_dedup.drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        deduped_df.filter(
            (F.col("deleted_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates form a cluster, as do all texts with no words."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document keeps its id and appears twice, once, in part or not at all."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    mix_plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )
    return _recompute_n_chars(mixing.build_mixed_documents(docs, mix_plan))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ``ids`` and token count. Null text produces no tokens."""
    encoded_df = bpe.with_token_ids(
        docs.select(*DOCUMENT_COLUMNS), bpe.Codec.from_file(VOCABULARY_FILE)
    )
    return encoded_df.select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents. The result is valid for the lifetime of the application.

    Each stage is materialised in shared scratch space. Its temporary files and the previous output are then cleaned up.
    """
    docs = read_corpus(spark, sf_dir)
    with ExitStack() as cleanup_stack:
        for stage_number, (stage_name, stage) in enumerate(STAGES, 1):
            with cleanup_stack.pop_all():
                is_last = stage_number == len(STAGES)
                stage_dir = (
                    scratch_path(spark, "corpus")
                    if is_last
                    else cleanup_stack.enter_context(temporary_folder(spark))
                )
                with scratch_scope(spark):
                    docs = materialise(
                        stage(spark, docs, sf_dir), f"{stage_dir}/{stage_name}"
                    )
    return docs


def run_with_checkpoints(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Like :func:`run`, but checkpoint every stage under ``output_dir`` and return the last stage's directory.

    A stage is committed once its ``<stage>.done`` marker points to its directory, so an interrupted run resumes after
    the last committed stage. Nothing is overwritten or deleted: use a new ``output_dir`` if the documents change.
    """
    docs = read_corpus(spark, data_dir)
    output_dir = paths.qualify_literal_path(spark, output_dir)
    for stage_name, stage in STAGES:
        marker_path = f"{output_dir}/{stage_name}.done"
        if not paths.exists(spark, marker_path):
            attempt_id = f"{stage_name}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{attempt_id}")
            paths.publish_text(spark, marker_path, attempt_id)
        stage_dir = f"{output_dir}/{paths.read_text(spark, marker_path)}"
        docs = spark.read.parquet(stage_dir)
    return stage_dir


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument(
        "output_dir", help="folder for the stages; give the same one again to resume"
    )
    arguments = parser.parse_args()
    print(
        run_with_checkpoints(build_session(), arguments.data_dir, arguments.output_dir)
    )
