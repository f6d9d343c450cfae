"""Shared helpers for corpus operators: table loading, word patterns and document keys."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.dataset import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Words are delimited by ASCII whitespace only, matching bytes.split().
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read one of a dataset's corpus tables: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def document_key(*extra_cols: str) -> Column:
    """Build ``doc``, a join and sort key that handles null or duplicate document ids.

    Rows with the same ``doc_id``, ``text`` and ``extra_cols`` values are treated as one document. Keys sort by id, with
    nulls last.
    """
    digest = F.xxhash64("text", F.isnull("text"), *extra_cols)
    key = F.struct(F.isnull("doc_id"), "doc_id", digest)
    # Make the fields nullable to match the stored schema. Otherwise a join would cast the key and shuffle again.
    return key.cast("struct<unnamed boolean, doc_id long, digest long>").alias("doc")


def pack_rows_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Deduplicate by ``doc``, packing all input columns into a ``row`` struct to avoid column name collisions."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        docs.select(key, F.struct("*").alias("row"))
        .groupBy("doc")
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    temp_df = df.withColumn(temp_name, struct_col)
    return temp_df.withColumns(
        {
            name: temp_df[temp_name][name]
            for name in temp_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` or a nested lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested value from a single JSON literal to keep the query plan small."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
