"""Tests for source mixing: exact targets, sample sizes and priority-weighted sampling."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from podiumflow.llm.mixing import SourceMixer, cyclic_weights
from tests.builders import table
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpora import documents, collect_document_rows, words_of


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        sources_over_cap = [
            source for source in targets if targets[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 2.0 * sizes[source]
            del weights[source]


def test_each_source_is_within_half_a_sampling_unit_of_target(corpus):
    rows = collect_document_rows(corpus)
    sizes = Counter()
    max_unit_sizes = Counter()
    for (_, text, source), n_rows in Counter(rows).items():
        sizes[source] += n_rows * len(words_of(text))
        max_unit_sizes[source] = max(
            max_unit_sizes[source], n_rows * len(words_of(text))
        )
    targets = reference_targets(sizes)
    weights = cyclic_weights(corpus)
    allocation = collect_tuples(SourceMixer().allocate(corpus, weights))
    assert_rows(
        [row[:4] for row in allocation],
        [
            (doc_id, len(words_of(text)), sizes[s], targets[s])
            for doc_id, text, s in rows
        ],
    )
    assert all(
        n in (0, 1, 2) and sampled_size == n * size
        for _, size, _, _, sampled_size, n, _ in allocation
    )
    for source, target in targets.items():
        sampled_size = sum(row[4] for row in allocation if row[6] == source)
        assert abs(sampled_size - target) <= max_unit_sizes[source] / 2

    mixed_df = SourceMixer().mix(corpus.repartition(5), weights)
    assert mixed_df.dtypes == corpus.dtypes and set(collect_tuples(mixed_df)) <= set(
        collect_tuples(corpus)
    )
    assert_rows(
        mixed_df.select("doc_id"),
        [row[:1] for row in allocation for _ in range(row[5])],
    )


def test_sampling_probability_is_proportional_to_priority_and_capped_at_one(spark):
    priorities = lit([0.0, 1.0, 2.0, 100.0, float("nan")])[
        (col("doc_id") % 5).cast("int")
    ]
    docs = documents(spark, [(n, "a b") for n in range(10_000)]).withColumn(
        "worth", priorities
    )
    weights = table(spark, "source string, weight double", [("web", 1.0)])
    allocation_df = SourceMixer(share=0.38, priority="worth").allocate(docs, weights)
    rates = dict(collect_tuples(allocation_df.groupBy(col("doc_id") % 5).avg("copies")))
    assert rates == pytest.approx({0: 0, 1: 0.3, 2: 0.6, 3: 1, 4: 0}, abs=0.025)
    assert sum(rates.values()) == pytest.approx(1.9) and rates[3] == 1 and rates[0] == 0


def test_skips_sources_without_positive_weight_even_when_others_are_exhausted(spark):
    docs = documents(spark, [(n, "a b c", source) for n, source in enumerate("abcde")])
    weights = [
        ("a", 0.5),
        ("a", 0.5),
        ("b", None),
        ("c", -3.0),
        ("d", 1e-9),
        ("absent", 9.0),
    ]
    weights = table(spark, "source string, weight double", weights)
    allocation_df = (
        SourceMixer(max_copies=3).allocate(docs, weights).select("source", "copies")
    )
    assert_rows(allocation_df, zip("abcde", [3, 0, 0, 3, 0]))
