"""Small test corpora. All text is synthetic, and many rows are deliberate edge cases."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table
from tests.compare import collect_tuples

DOCUMENT_TYPES = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key row lines line_nos n_lines host hash counts fingerprint root score found spans size odds "
    "priority copies copy place target weight whole part start ids n_tokens toxic a.b"
).split()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 30, n_lines: int = 1) -> str:
    """Generate reproducible lines of random words, with distinct text for each seed."""
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(rng.choices("abdegiklmnoprstu", k=rng.randint(3, 8)))

    return "\n".join(
        " ".join(make_word() for _ in range(n_words)) + "." for _ in range(n_lines)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return (doc_id, text, source) rows covering nulls, duplicates, ties and a very long text."""
    shared_text = prose(1, 12, 5)
    return [
        (1, shared_text, "a"),
        (1, shared_text, "a"),
        (2, shared_text, "b"),
        (2, prose(2, 60), "b"),
        (None, prose(3, 25, 2), "a"),
        (None, prose(4, 9, 4) + "\n" + shared_text, None),
        (None, None, None),
        (5, None, "a"),
        (6, "", "ä"),
        (7, " \n\t\r\n", "B"),
        (8, "ONE", None),
        (-9, "Ünï cödé İ 😀 語\x1c x y\x0b#$\n\n<b>|\r\n<b>|\r\n\n", "a"),
        (2**62, prose(5, 9, 3000) + "\n" + shared_text, "a"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return table(spark, DOCUMENT_TYPES, full_rows).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its own name as a literal value."""
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_document_rows(docs: DataFrame) -> list[tuple]:
    """Collect the documents as (doc_id, text, source) tuples."""
    return collect_tuples(docs.select("doc_id", "text", "source"))
