"""Tests for learning sentence toxicity from document labels. Texts and insults are synthetic."""

import math
import random
import zlib

import pytest
from pyspark.sql.functions import col

from podiumflow.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainer,
    drop_toxic,
    build_toxicity_report,
)
from tests.builders import table
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpora import documents, prose, collect_document_rows

INSULTS = ["zwyx", "fjuzz", "vexjo", "vexjaw", "vexjey", "vexjuf"]
LABEL_TYPES = "doc_id bigint, toxic int"


def is_holdout(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def forum(spark):
    """Return documents and their labels. Every fourth document has two toxic sentences."""
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        sentences = prose(doc_id, 8, rng.randint(2, 12)).split("\n")
        for index in rng.sample(range(len(sentences)), 2) if doc_id % 4 == 0 else ():
            sentences[index] = f"{rng.choice(INSULTS)} {sentences[index]}"
        rows.append((doc_id, " ".join(sentences)))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    return documents(spark, rows), labels


@pytest.fixture(scope="module")
def model(spark, forum):
    docs, labels = forum
    return ToxicityTrainer(max_per_label=120).fit(
        docs, table(spark, LABEL_TYPES, labels)
    )


def test_classifies_holdout_documents_without_label_leakage(spark, forum):
    docs, labels = forum
    flipped_labels = [
        (doc_id, 1 - y if is_holdout(doc_id) else y) for doc_id, y in labels
    ]
    report = build_toxicity_report(docs, table(spark, LABEL_TYPES, labels))
    expected = [(doc_id, is_holdout(doc_id), toxic) for doc_id, toxic in labels]
    assert_rows(report.select("doc_id", "held_out", "predicted"), expected)
    flipped_report = build_toxicity_report(
        docs.repartition(5), table(spark, LABEL_TYPES, flipped_labels)
    )
    assert_rows(
        flipped_report.select("doc_id", "score"),
        collect_tuples(report.select("doc_id", "score")),
    )


def test_detects_toxic_sentence_at_end_of_long_document(spark, model):
    clean = "😀 " + prose(1000, 8, 40_000)
    insult = " You VEXJIZZ, you!"
    docs = documents(spark, [(1, clean), (2, clean + insult + " Bye")]).coalesce(1)
    assessments = dict(collect_tuples(docs.select("doc_id", model.assess(col("text")))))
    assert assessments[1]["score"] < 0.1 and assessments[1]["offending"] == []
    [sentence] = assessments[2]["offending"]
    assert (sentence["start"], sentence["end"]) == (len(clean), len(clean + insult))
    assert assessments[2]["score"] >= sentence["score"] >= 0.7


def test_document_length_downweights_ambiguous_words_but_not_explicit_insults(spark):
    def make_text(seed, n_sentences, word, n_occurrences):
        sentences = prose(seed, 8, n_sentences).split("\n")
        return " ".join(
            [f"{word} {sentence}" for sentence in sentences[:n_occurrences]]
            + sentences[n_occurrences:]
        )

    specs = [(3, "fjuzz", 2, 1)] * 3 + [(300, "fjuzz", 2, 0), (3, "zwyx", 2, 1)]
    specs += [(3, "", 0, 0)] * 10
    cases = [(doc_id, *specs[doc_id % len(specs)]) for doc_id in range(600)]
    train_docs = documents(
        spark, [(doc_id, make_text(doc_id, *spec)) for doc_id, *spec, _ in cases]
    )
    model = ToxicityTrainer().fit(
        train_docs, table(spark, LABEL_TYPES, [(c[0], c[-1]) for c in cases])
    )
    test_cases = list(enumerate([*specs[2:6], (3000, "zwyx", 2, 1)], 1000))
    test_docs = documents(
        spark, [(doc_id, make_text(doc_id, *spec)) for doc_id, (*spec, _) in test_cases]
    )
    clean_ids = [(doc_id,) for doc_id, (*_, toxic) in test_cases if not toxic]
    assert_rows(drop_toxic(test_docs, model).select("doc_id"), clean_ids)


def test_combines_sentence_scores_with_noisy_or(spark):
    model = ToxicityModel({"zwyx": 5.5, "fju-": 1.0}, leak=0.1)
    docs = documents(spark, [(1, "Zwyx, zwyx! Fine.\nzwyx-fjuzz")])
    [(assessment,)] = collect_tuples(docs.select(model.assess(col("text"))))
    probabilities = [
        1 - (1 + math.exp(-5)) / (1 + math.exp(weight - 5)) for weight in (5.5, 6.5)
    ]
    assert [sentence["score"] for sentence in assessment["offending"]] == pytest.approx(
        probabilities
    )
    assert 1 - assessment["score"] == pytest.approx(
        math.exp(-0.1) * math.prod(1 - p for p in probabilities)
    )


def test_clean_rows_pass_unchanged(corpus, model):
    assert_rows(drop_toxic(corpus, model), collect_tuples(corpus))


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (1, None), (2, 1), (2, 0), (5, 1), (-77, 1)]]
)
def test_scores_every_row_despite_missing_or_invalid_labels(spark, corpus, labels):
    report = build_toxicity_report(corpus, table(spark, LABEL_TYPES, labels))
    assert_rows(
        report.selectExpr("doc_id", "held_out", "score > 0 AND score <= 1"),
        [
            (doc_id, is_holdout(doc_id), True)
            for doc_id, _, _ in collect_document_rows(corpus)
        ],
    )
