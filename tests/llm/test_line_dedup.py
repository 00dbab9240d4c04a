"""Tests that winnowing-based deduplication matches a brute-force search over runs of lines."""

import random

import pytest
import xxhash

from podiumflow.llm.line_dedup import RunThreshold, dedupe_lines
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpora import documents, prose, collect_document_rows, words_of

# The search can stop at this length: longer runs are covered by shorter runs that meet the threshold.
MAX_RUN_LENGTH = 12


def split_lines_with_blanks(text):
    lines = []
    for line in text.split("\n"):
        if lines and not words_of(line):
            lines[-1] += "\n" + line
        else:
            lines.append(line)
    return lines


def reference_dedup(rows, threshold):
    def sort_key(document):
        doc_id, text = document
        digest = int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
        return doc_id is None, doc_id or 0, digest

    seen_runs, deduplicated_texts = set(), {}
    for doc_id, text in sorted(
        {(doc_id, text) for doc_id, text, _ in rows if text}, key=sort_key
    ):
        lines = split_lines_with_blanks(text)
        nonblank_lines = [
            (i, tuple(words_of(line))) for i, line in enumerate(lines) if words_of(line)
        ]
        duplicate_indices = set()
        for start in range(len(nonblank_lines)):
            for end in range(
                start + 1, min(start + MAX_RUN_LENGTH, len(nonblank_lines)) + 1
            ):
                line_indices, run = zip(*nonblank_lines[start:end])
                if len(run) >= threshold.lines or sum(map(len, run)) >= threshold.words:
                    duplicate_indices.update(line_indices if run in seen_runs else ())
                    seen_runs.add(run)
        deduplicated_texts[doc_id, text] = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
    return [
        (doc_id, deduplicated_texts.get((doc_id, text), text))
        for doc_id, text, _ in rows
    ]


def test_removes_duplicate_runs_and_preserves_other_data(corpus):
    deduplicated_df = dedupe_lines(corpus)
    assert deduplicated_df.dtypes == corpus.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        reference_dedup(collect_document_rows(corpus), RunThreshold()),
    )
    assert_rows(
        deduplicated_df.drop("text", "n_chars"),
        collect_tuples(corpus.drop("text", "n_chars")),
    )


@pytest.mark.parametrize(
    "minimum", [RunThreshold(1, 50), RunThreshold(3, 8), RunThreshold(5, 1000)]
)
def test_finds_all_duplicate_runs_when_every_line_is_frequent(spark, minimum):
    rng = random.Random(minimum.lines)
    line_pool = ["a", " a ", "b b", "c", "", "d d d d d", "e e e e e e e e"]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(0, 14))), None)
        for n in range(80)
    ]
    deduplicated_df = dedupe_lines(documents(spark, rows), minimum)
    assert_rows(
        deduplicated_df.select("doc_id", "text"), reference_dedup(rows, minimum)
    )


def test_keeps_only_first_occurrence_of_heavily_duplicated_runs(spark, unfriendly):
    passage = prose(0, 8, 4)
    repetitive_text = "la la\n" * 20_000
    rows = [(n, f"{prose(n, 5)}\n{passage}") for n in range(1, 200)]
    rows += [(0, passage), (200, passage + "\n"), (201, repetitive_text), (202, None)]
    deduplicated_df = dedupe_lines(documents(spark, rows), keep_emptied=False)
    expected_texts = {
        0: passage,
        201: "la la",
        **{n: prose(n, 5) for n in range(1, 200)},
    }
    assert_rows(
        deduplicated_df.select("doc_id", "text", "n_chars"),
        [
            (202, None, None),
            *((n, text, len(text)) for n, text in expected_texts.items()),
        ],
    )
