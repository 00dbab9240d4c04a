"""Document quality filters: text statistics and per-host boilerplate line removal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from podiumflow.functions.parsing import evaluate_once
from podiumflow.functions.text import quoted
from podiumflow.llm.arrays import indices, let, total
from podiumflow.llm.corpus import (
    WORD_PATTERN,
    document_key,
    read_documents,
    text_or_empty,
)
from podiumflow.llm.lines import hash_lines, remove_lines
from podiumflow.operators.joins import salted_join
from podiumflow.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting low-quality documents.

    A line is removed if it appears in more than `max_documents` documents from the same host. To
    cover small hosts, it is also removed if it appears in at least `min_documents` documents that
    make up more than `max_host_share` of the host. A document must have at least `min_words` words
    before and after removal. At most `max_lost_percent` of its words may be removed, and at most
    `max_repeat_percent` may fall in repeated n-grams.
    """

    max_documents: int = 100
    min_documents: int = 5
    max_host_share: float = 0.01
    min_words: int = 20
    max_lost_percent: int = 70
    max_repeat_percent: int = 30


def text_statistics(text: Column) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`."""
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_statistics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines_with_words, _count_duplicates),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_statistics)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _window_hashes(words: Column) -> Column:
    return transform(
        indices(size(words) - REPEAT_WINDOW + 1),
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting to make equal hashes adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def matches_adjacent_hash(window: Column, i: Column) -> Column:
            prev_hash = get(sorted_windows, i - 1)["hash"]
            next_hash = get(sorted_windows, i + 1)["hash"]
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, matches_adjacent_hash)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(lit(REPEAT_WINDOW), start - get(starts, i - 1))

        return total(transform(starts, count_new_words))

    indexed_windows = transform(
        windows, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    n_covered = let(
        let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(n_covered)


def _find_boilerplate(
    docs: DataFrame, host: Column, limits: QualityThresholds
) -> DataFrame:
    """Return `line_nos` and `lost_words` for each document `key` that has boilerplate lines."""
    # Normalise case and digits, since templated lines vary in case, dates and counters.
    normalised_text = regexp_replace(lower(text_or_empty()), "[0-9]+", "0")
    line_hashes = docs.select(
        document_key(host),
        xxhash64(host).alias("host"),
        hash_lines(normalised_text).alias("lines"),
    )
    line_hashes = materialize(line_hashes.distinct(), "line-hashes")
    frequent_lines = materialize(
        line_hashes.select("host", explode(array_distinct("lines.hash")).alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("n_documents"))
        .filter(
            col("n_documents") >= min(limits.min_documents, limits.max_documents + 1)
        ),
        "line-counts",
    )
    host_counts = materialize(
        line_hashes.groupBy("host").agg(F.count("*").alias("host_documents")), "hosts"
    )
    n_documents = col("n_documents")
    is_boilerplate = (n_documents > limits.max_documents) | (
        n_documents > limits.max_host_share * col("host_documents")
    )
    boilerplate = (
        salted_join(frequent_lines, host_counts, ["host"])
        .filter(is_boilerplate)
        .select("host", "hash")
    )
    occurrences = line_hashes.select("key", "host", inline("lines"))
    return (
        salted_join(
            occurrences,
            materialize(boilerplate, "boilerplate"),
            ["host", "hash"],
            "semi",
        )
        .groupBy("key")
        .agg(
            collect_list("line_no").alias("line_nos"),
            F.sum("n_words").alias("lost_words"),
        )
    )


def assess_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove each host's boilerplate lines and flag the documents that pass the quality filters.

    Returns one row per input row with `doc_id`, the `text_statistics` fields, `base_failed` (the
    original text is too short or repetitive), `kept` (passes the base checks and retains enough
    words), `n_removed_lines`, `n_removed_words` and the cleaned `text`. Lines are counted by hash,
    so no text is shuffled if the caller drops `text`.

    Null text is treated as empty and fails. Null hosts are grouped as one host. Rows with the same
    id (null-safe), host and text count as one document, and each gets that document's result. The
    cost per text is O(n log n) in its word count. Other columns are ignored, and empty input
    returns no rows.
    """
    host_name = col(quoted(host)).cast("string")
    texts = docs.select(document_key(host_name), text_or_empty().alias("text"))
    texts_with_stats = texts.withColumn(
        "counts", evaluate_once(text_statistics(col("text")))
    )
    n_words = col("counts.n_words")
    n_removed = coalesce("lost_words", lit(0))
    is_repetitive = (
        100 * col("counts.n_repeat_words") > limits.max_repeat_percent * n_words
    )
    base_failed = (n_words < limits.min_words) | is_repetitive
    too_short_after_removal = n_words - n_removed < limits.min_words
    failed_after_removal = too_short_after_removal | (
        100 * n_removed > limits.max_lost_percent * n_words
    )
    removals = materialize(_find_boilerplate(docs, host_name, limits), "losses")
    return texts_with_stats.join(removals, "key", "left").select(
        "key.doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~failed_after_removal).alias("kept"),
        coalesce(array_size("line_nos"), lit(0))
        .cast("bigint")
        .alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        remove_lines(col("text"), col("line_nos")).alias("text"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag short, repetitive or mostly boilerplate documents."""
    return assess_quality(read_documents(spark, data_dir)).drop("text")
