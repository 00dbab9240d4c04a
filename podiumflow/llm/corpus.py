"""Document readers, word patterns and sort keys shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

# Words are separated by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dataset's documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the documents: `doc_id`, `quality` and `toxic`."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def document_id() -> Column:
    """Return the `doc_id` column cast to a long."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def document_key(*extra_cols: Column) -> Column:
    """Build a compact `key` column for joining and sorting documents without their full text.

    Rows with the same id, text and `extra_cols` have the same key. Keys sort by id with nulls
    last, and ties between duplicate ids are broken by content hash.
    """
    return struct(
        isnull("doc_id").alias("no_id"),
        document_id(),
        xxhash64(text_or_empty(), *extra_cols).alias("digest"),
    ).alias("key")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")
