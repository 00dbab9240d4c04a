"""Tests that subtracting and decoding paragraph fingerprints matches a direct paragraph diff."""

import pytest
import xxhash
from pyspark.sql.functions import col, length, lit

from podiumflow.llm.fingerprints import (
    DEFAULT_WIDTH,
    TextVersion,
    fingerprint,
    reconcile_versions,
    diff_fingerprints,
)
from tests.builders import table
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpora import (
    prose,
    collect_document_rows,
    with_conflicting_columns,
    words_of,
)


@pytest.fixture
def old(spark):
    return col("old")


@pytest.fixture
def new(spark):
    return col("new")


def version(text, width=DEFAULT_WIDTH):
    return TextVersion(text, fingerprint(text, width))


def hash_paragraphs(text):
    paragraphs = {" ".join(words_of(line)) for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(p.encode(), 42), signed=True)
        for p in paragraphs
    }


def reference_diff(old_text, new_text):
    before = hash_paragraphs(old_text)
    after = hash_paragraphs(new_text)
    jaccard_similarity = (
        len(before & after) / len(before | after) if before | after else 1.0
    )
    return sorted(before - after), sorted(after - before), jaccard_similarity


def make_pairs_table(spark, pairs):
    rows = [(index, *pair) for index, pair in enumerate(pairs)]
    return with_conflicting_columns(table(spark, "n int, old string, new string", rows))


def test_recovers_exact_paragraph_diff(spark, corpus, old, new):
    texts = [text for _, text, _ in collect_document_rows(corpus)]
    truncated_pairs = [(text, text and text[: len(text) // 2]) for text in texts]
    pairs = [*zip(texts, texts[1:]), *zip(texts, texts), *truncated_pairs]
    diff_df = make_pairs_table(spark, pairs).select(
        "n", reconcile_versions(version(old), version(new)).alias("d")
    )
    assert_rows(
        diff_df.select("n", "d.removed", "d.added", "d.likeness"),
        [(index, *reference_diff(*pair)) for index, pair in enumerate(pairs)],
    )


def test_only_large_diffs_require_wider_fingerprints(spark, old, new):
    long_text = prose(1, 5, 2000)
    pairs_df = make_pairs_table(
        spark, [(long_text, f"A foreword.\n{long_text}"), (long_text, prose(2, 5, 300))]
    )
    result_df = pairs_df.select(
        "n",
        diff_fingerprints(fingerprint(old), fingerprint(new))["width"],
        reconcile_versions(version(old), version(new))["width"],
        length(fingerprint(old)) < 3500,
    )
    assert_rows(
        result_df,
        [(0, DEFAULT_WIDTH, DEFAULT_WIDTH, True), (1, None, 64 * DEFAULT_WIDTH, True)],
    )


def test_decodes_diff_of_40k_paragraphs(spark, old, new):
    pair = prose(1, 4, 20_000), prose(2, 4, 20_000)
    diff_df = make_pairs_table(spark, [pair]).select(
        reconcile_versions(version(old), version(new))
    )
    [(diff,)] = collect_tuples(diff_df)
    assert (diff["removed"], diff["added"], diff["likeness"]) == reference_diff(*pair)


def test_recomputes_missing_or_incompatible_fingerprints(spark, old, new):
    version_without_fingerprint = TextVersion(new, lit(None).cast("string"))
    result_df = make_pairs_table(spark, [("a\nb", "b\nc")]).select(
        diff_fingerprints(fingerprint(old), fingerprint(new, 8))["likeness"],
        reconcile_versions(version(old), version(new, 8))["likeness"],
        reconcile_versions(version_without_fingerprint, version(old))["likeness"],
    )
    assert_rows(result_df, [(None, 1 / 3, 1 / 3)])


def test_fingerprint_ignores_paragraph_spacing_order_and_duplicates(spark, old, new):
    pairs = [("a b\nc", "c\n\n a\tb \r\nc"), (None, ""), ("", " \n"), ("a b", "a\nb")]
    result_df = make_pairs_table(spark, pairs).select(
        "n", fingerprint(old) == fingerprint(new)
    )
    assert dict(collect_tuples(result_df)) == {0: True, 1: True, 2: True, 3: False}
