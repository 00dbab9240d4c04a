"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, lower, sha2, to_json, unhex

# Space, tab, carriage return, line feed and no-break space.
TRIM_CHARS = " \t\r\n\u00a0"


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def normalize_text(name: str) -> Column:
    """Lowercase a column and trim surrounding spaces, preserving tabs and no-break spaces."""
    return expr(f"trim(lower({quoted(name)}))")


def normalize_text_strict(name: str) -> Column:
    """Lowercase a column and trim all leading and trailing `TRIM_CHARS`."""
    return btrim(lower(quoted(name)), lit(TRIM_CHARS))


def digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 of a string array or struct; null and empty hash differently."""
    return unhex(sha2(to_json(value), 256))
