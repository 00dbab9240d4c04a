"""Helpers to number, hash and remove lines. Blank lines count as part of the preceding line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from podiumflow.llm.arrays import indices, let
from podiumflow.llm.corpus import WHITESPACE_PATTERN

_LINE_BREAK_PATTERN = r"\n(?=[\x20\t\x0B\f\r]*+[^\n])"
_IRREGULAR_WHITESPACE_PATTERN = rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]"


def _split_lines(text: Column) -> Column:
    return split(text, _LINE_BREAK_PATTERN)


def hash_lines(text: Column) -> Column:
    """Return a struct of `line_no`, `hash` and `n_words` for each non-blank line.

    Whitespace is normalized first, so lines that differ only in spacing have the same hash.
    """

    def build_line_struct(line: Column, line_no: Column) -> Column:
        n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
        n_words = when(line == "", 0).otherwise(n_spaces + 1)
        return struct(
            line_no.alias("line_no"),
            xxhash64(line).alias("hash"),
            n_words.alias("n_words"),
        )

    normalized_lines = transform(
        _split_lines(text),
        lambda line: trim(regexp_replace(line, _IRREGULAR_WHITESPACE_PATTERN, " ")),
    )
    return F.filter(
        transform(normalized_lines, build_line_struct), lambda line: line["n_words"] > 0
    )


def remove_lines(text: Column, line_nos: Column) -> Column:
    """Remove the given lines, as numbered by `hash_lines`; a null `line_nos` is a no-op."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(indices(size(lines)), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return when(line_nos.isNull(), text).otherwise(
        let(_split_lines(text), join_remaining_lines)
    )
