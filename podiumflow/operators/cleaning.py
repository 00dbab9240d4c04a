"""Schema-driven cleaning, deduplication and type casting for DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from podiumflow.functions.parsing import (
    as_double,
    as_finite,
    parse_column,
    canonicalize_column,
)
from podiumflow.functions.text import normalize_text, quoted

_SHA256_HEX_LENGTH = 64


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [name for name, type_name in df.dtypes if type_name == "string"]


def clean_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Lowercase and trim `columns`, which defaults to all string columns."""
    names = text_columns(df) if columns is None else columns
    return df.withColumns({name: normalize_text(name) for name in names})


def dedupe_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal.

    If `keep` is given, all columns are still compared but only those are returned. Long strings
    in the other columns are replaced by their SHA-256 hash to reduce shuffle size.
    """
    if keep is None:
        return df.distinct()
    hash_template = (
        f"IF(octet_length({{0}}) < {_SHA256_HEX_LENGTH}, {{0}}, sha2({{0}}, 256))"
    )
    hashed_columns = {
        name: expr(hash_template.format(quoted(name)))
        for name in text_columns(df)
        if name not in keep
    }
    return df.withColumns(hashed_columns).distinct().selectExpr(*map(quoted, keep))


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to double, allowing NaN and Infinity. Unparseable values become null."""
    return df.withColumns({name: as_double(name) for name in columns})


def cast_to_finite_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to double. Unparseable and non-finite values become null."""
    return df.withColumns({name: as_finite(name) for name in columns})


def filter_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all `columns` are non-null and parse as doubles, leaving values unchanged."""
    for name in columns:
        df = df.filter(isnotnull(as_double(name)))
    return df


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the columns in `types` and cast them accordingly. Unparseable strings become null."""
    string_columns = text_columns(df)
    cast_exprs = {
        name: (
            parse_column(name, type_name)
            if name in string_columns
            else col(quoted(name)).try_cast(type_name)
        )
        for name, type_name in types.items()
    }
    return df.withColumns(cast_exprs).selectExpr(*map(quoted, types))


def canonicalize_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Canonicalize string columns to compare as their `types`, preserving unparseable values."""
    typed_columns = [
        name for name in text_columns(df) if types.get(name, "string") != "string"
    ]
    return df.withColumns(
        {name: canonicalize_column(name, types[name]) for name in typed_columns}
    )
