"""Tests for the quality rules against an in-memory reference implementation."""

import re
from collections import Counter

from podiumflow.llm.quality import QualityThresholds, assess_quality
from tests.compare import assert_rows
from tests.llm.corpora import documents, prose, collect_document_rows, words_of


def reference_statistics(text):
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_line_templates(text):
    lines = re.sub("[0-9]+", "0", text.lower()).split("\n")
    return [tuple(words) for words in map(words_of, lines) if words]


def reference_decisions(rows, thresholds):
    rows = [(doc_id, text or "", host) for doc_id, text, host in rows]
    docs_per_host = Counter(host for _, _, host in set(rows))
    doc_frequencies = Counter(
        (host, line)
        for _, text, host in set(rows)
        for line in set(extract_line_templates(text))
    )

    def is_boilerplate(host, line):
        n_docs = doc_frequencies[host, line]
        is_frequent = (
            n_docs >= thresholds.min_documents
            and n_docs > thresholds.max_host_share * docs_per_host[host]
        )
        return is_frequent or n_docs > thresholds.max_documents

    for doc_id, text, host in rows:
        n_words, *_, n_repeat_words = statistics = reference_statistics(text)
        failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        removed_lines = [
            line for line in extract_line_templates(text) if is_boilerplate(host, line)
        ]
        n_removed_words = sum(map(len, removed_lines))
        is_kept = (
            not failed
            and n_words - n_removed_words >= 20
            and 100 * n_removed_words <= 70 * n_words
        )
        yield doc_id, *statistics, failed, is_kept, len(removed_lines), n_removed_words


def test_decisions_match_reference(corpus):
    thresholds = QualityThresholds(min_documents=2)
    expected = reference_decisions(collect_document_rows(corpus), thresholds)
    assert_rows(assess_quality(corpus, limits=thresholds).drop("text"), expected)


def test_overlapping_repeated_ngrams_count_each_word_once(spark):
    phrase = "a b c d e f g h i"
    same_letters_text = "ab c " * 4 + "a bc " * 4
    texts = [
        "x " * 8,
        "x " * 9,
        "x " * 50_000,
        f"{phrase} 1 {phrase} 2 3",
        same_letters_text,
    ]
    counts_df = assess_quality(documents(spark, enumerate(texts))).select(
        "doc_id", "n_repeat_words"
    )
    assert_rows(counts_df, enumerate([0, 9, 50_000, 18, 0]))


def test_removes_host_boilerplate_and_rejects_mostly_boilerplate_documents(
    spark, unfriendly
):
    footer = "Page {} of 9. " + prose(0, 20)
    rows = [
        (n, f"{prose(n)}\n{footer.format(n)}\n\nBye {'x' * n}", "big")
        for n in range(1, 5)
    ]
    rows += [(5, f"Hello\n{footer.format(77).upper()}", "big")]
    rows += [(6, footer.format(1), "other")] * 6
    for thresholds in (
        QualityThresholds(),
        QualityThresholds(max_documents=4, max_host_share=1.0),
    ):
        assert_rows(
            assess_quality(documents(spark, rows), limits=thresholds).select(
                "doc_id", "kept", "text"
            ),
            [(n, True, f"{prose(n)}\nBye {'x' * n}") for n in range(1, 5)]
            + [(5, False, "Hello")]
            + [(6, True, footer.format(1))] * 6,
        )
