"""Line-level deduplication: use winnowing to remove runs of lines seen earlier in the corpus.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash of every window as a
fingerprint. Two copies of a run contain the same windows, so they always share fingerprints.

1. Count the fingerprints and keep the positions of those that occur more than once.
2. Join each position to the earliest one with the same window hash. Joining on the fingerprint
   alone would either pair all occurrences of a common line or miss runs that depend on it.
3. Extend each match in both directions while the lines are equal. A match only has to reach the
   next one, so a long run is a chain of short extensions and the cost stays linear.
4. Remove the later occurrence of every match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from podiumflow.llm.arrays import indices, total
from podiumflow.llm.corpus import (
    document_key,
    read_documents,
    row_struct,
    text_or_empty,
)
from podiumflow.llm.lines import hash_lines, remove_lines
from podiumflow.operators.joins import salted_join
from podiumflow.workspace import materialize


@dataclass(frozen=True)
class RunThreshold:
    """The minimum size of a duplicate run to remove: this many `lines` or this many `words`."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if min(self.lines, self.words) < 1:
            raise ValueError("A run has at least one line and one word.")

    def reached_by(self, run: Column) -> Column:
        """Check whether an array of lines from `hash_lines` meets the threshold."""
        return (size(run) >= self.lines) | (total(run["n_words"]) >= self.words)


def dedupe_lines(
    docs: DataFrame, threshold: RunThreshold = RunThreshold(), keep_emptied: bool = True
) -> DataFrame:
    """Remove exactly the lines of runs that meet `threshold` and have an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller id, or earlier in the same
    one. Matching ignores spacing and blank lines, and removing a line also removes the blank lines
    after it. Returns the input columns, with `text` and `n_chars` (if present) updated. A document
    that loses all its words is dropped unless `keep_emptied` is set.

    Null and empty texts pass through unchanged, as do other columns and an empty table. Null ids
    sort last and texts with the same id are ordered by hash. Rows with the same id and text count
    as one document and get the same result. The cost is linear in the number of lines, even for
    very long texts.
    """
    duplicates = materialize(_find_repeated_lines(docs, threshold), "repeated-lines")
    is_unchanged = isnull("line_nos")
    # The duplicates grow with the corpus, so never broadcast them. A shuffle hash join avoids
    # sorting the texts.
    deduplicated = (
        docs.select(document_key(), row_struct())
        .join(duplicates.hint("shuffle_hash"), "key", "left")
        .filter(lit(keep_emptied) | is_unchanged | (size("line_nos") < col("n_lines")))
        .withColumn(
            "text", remove_lines(col("row.text").cast("string"), col("line_nos"))
        )
    )
    updated_cols = {
        "text": col("text"),
        "n_chars": when(is_unchanged, col("row.n_chars")).otherwise(length("text")),
    }
    return deduplicated.select(
        *(updated_cols.get(c, col("row")[c]).alias(c) for c in docs.columns)
    )


def _find_repeated_lines(docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return the `line_nos` to remove and the total `n_lines` for each affected document `key`."""
    hashed_docs = docs.select(
        document_key(), hash_lines(text_or_empty()).alias("lines")
    ).distinct()
    seeds = materialize(
        _find_seed_matches(materialize(hashed_docs, "line-hashes"), threshold), "seeds"
    )
    first_occurrences = (
        seeds.groupBy("window")
        .agg(
            expr(
                "min(struct(struct(key, position) AS place, around.hash AS hash)) AS earliest"
            ),
            count("*").alias("n_places"),
        )
        .filter("n_places > 1")
    )
    matched_lines = _extend_match(col("around"), col("earliest.hash"), threshold.lines)
    return (
        salted_join(seeds, first_occurrences, ["window"])
        .filter("struct(key, position) > earliest.place")
        .select("key", "n_lines", explode(matched_lines["line_no"]).alias("line_no"))
        .groupBy("key", "n_lines")
        .agg(collect_set("line_no").alias("line_nos"))
    )


def _fingerprint_windows(
    lines: Column, starts: Column, threshold: RunThreshold
) -> Column:
    """Return each window's `hash` and the `position` of its minimum line hash.

    A window is any run that begins at one of `starts`, has at most `threshold.lines` lines and
    meets the threshold.
    """

    def get_lines(span: Column) -> Column:
        return transform(span, lambda i: lines[i])

    def winnow(span: Column) -> Column:
        def update_argmin(min_idx: Column, i: Column) -> Column:
            return when(lines[i]["hash"] <= lines[min_idx]["hash"], i).otherwise(
                min_idx
            )

        position = aggregate(span, span[0], update_argmin)
        return struct(
            position.alias("position"), xxhash64(get_lines(span)["hash"]).alias("hash")
        )

    def build_spans(start: Column) -> Column:
        ends = sequence(start, least(start + threshold.lines, size(lines)) - 1)
        return transform(ends, lambda end: sequence(start, end))

    spans = flatten(transform(starts, build_spans))
    return transform(
        F.filter(spans, lambda span: threshold.reached_by(get_lines(span))), winnow
    )


def _find_seed_matches(hashed_docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return one row per `position` of a duplicate fingerprint and `window` that selected it.

    The `around` column holds the context lines centered on that position.
    """
    lines, radius = col("lines"), threshold.lines
    selected_positions = array_distinct(
        _fingerprint_windows(lines, indices(size(lines)), threshold)["position"]
    )
    fingerprint_structs = transform(
        selected_positions,
        lambda i: struct(i.alias("position"), lines[i]["hash"].alias("fingerprint")),
    )
    fingerprints = materialize(
        hashed_docs.select("key", inline(fingerprint_structs)), "fingerprints"
    )
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    positions = (
        salted_join(fingerprints, duplicate_fingerprints, ["fingerprint"], "semi")
        .groupBy("key")
        .agg(collect_list("position").alias("positions"))
    )

    def build_seed(position: Column) -> Column:
        starts = sequence(greatest(position - radius + 1, lit(0)), position)
        windows = F.filter(
            _fingerprint_windows(lines, starts, threshold),
            lambda w: w["position"] == position,
        )
        context_indices = sequence(position - radius, position + radius)
        context = transform(context_indices, lambda i: get(lines, i))
        return struct(
            position.alias("position"), context.alias("around"), windows.alias("won")
        )

    return (
        hashed_docs.join(positions, "key")
        .withColumn("n_lines", size(lines))
        .select("key", "n_lines", inline(transform("positions", build_seed)))
        .select(
            "key", "n_lines", "position", "around", explode("won.hash").alias("window")
        )
    )


def _extend_match(context: Column, other_hashes: Column, radius: int) -> Column:
    """Return the contiguous lines around the center of `context` that match `other_hashes`."""

    def count_matches(direction: int) -> Column:
        def extend(n_matched: Column, distance: Column) -> Column:
            i = radius + direction * distance
            can_extend = (n_matched == distance - 1) & (
                context[i]["hash"] == other_hashes[i]
            )
            return when(can_extend, distance).otherwise(n_matched)

        return aggregate(sequence(lit(1), lit(radius)), lit(0), extend)

    matched_indices = sequence(radius - count_matches(-1), radius + count_matches(1))
    return transform(matched_indices, lambda i: context[i])


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the runs of lines seen earlier in the corpus."""
    docs = read_documents(spark, data_dir)
    original_docs = docs.select(
        "doc_id", "text", length(text_or_empty()).alias("chars_before")
    )
    n_removed = (col("chars_before") - length(text_or_empty())).cast("bigint")
    return dedupe_lines(original_docs).select(
        "doc_id", "text", n_removed.alias("n_removed_chars")
    )
