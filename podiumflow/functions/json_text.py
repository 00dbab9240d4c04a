"""Strict JSON parsing and deterministic JSON serialization."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json

from podiumflow.functions.text import quoted

_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}

# Matches Spark's output when it coerces a JSON object, array, boolean or float to a string field.
_NON_TEXT_LITERAL = r'^([\[{]|(true|false|-?\d+\.\d+(E-?\d+)?|"(NaN|-?Infinity)")$)'
# Random field name, so that input documents cannot forge it.
_SENTINEL_KEY = f"end_{uuid.uuid4().hex[:16]}"


def to_json_object(columns: Sequence[str]) -> Column:
    """Serialize columns as a compact JSON object with no nulls and millisecond UTC timestamps."""
    return to_json(struct(*map(quoted, columns)), _WRITE_OPTIONS)


def parse_json_object(json_col: str, fields: Mapping[str, str]) -> Column:
    """Parse `fields` from a JSON column, returning null unless it is exactly one JSON object.

    `from_json` ignores trailing content and returns the same nulls for malformed JSON as for `{}`.
    Wrapping the document in an array with a trailing sentinel distinguishes these cases in a
    single pass: the parser only reaches the sentinel after one complete value, and its random key
    cannot be forged by a document that closes the array itself.
    """
    fields_ddl = ", ".join(
        f"{quoted(name)}: {type_name}" for name, type_name in fields.items()
    )
    options = "map('allowSingleQuotes', 'false')"
    pair_schema = f"ARRAY<STRUCT<{fields_ddl}, {_SENTINEL_KEY}: BOOLEAN>>"
    result_sql = f"struct({', '.join(f'pair[0].{name} AS {name}' for name in map(quoted, fields))})"
    return _extract_if_single_object(
        f"from_json({_append_sentinel_sql(json_col)}, '{pair_schema}', {options})",
        result_sql,
    )


def parse_json_members(json_col: str) -> Column:
    """Parse a JSON column into a map of variants, or null unless it is exactly one JSON object."""
    pair_sql = f"try_cast(try_parse_json({_append_sentinel_sql(json_col)}) AS ARRAY<MAP<STRING, VARIANT>>)"
    return _extract_if_single_object(pair_sql)


def json_type(variant_col: str) -> Column:
    """Return a variant's JSON type: integer, number, text, boolean, object, array or null."""
    return expr(
        f"""CASE regexp_extract(schema_of_variant({quoted(variant_col)}), '^[A-Z]+', 0)
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'DECIMAL' THEN 'number'
            WHEN 'DOUBLE' THEN 'number'
            WHEN 'STRING' THEN 'text'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array'
            ELSE 'null'
        END"""
    )


def _append_sentinel_sql(json_col: str) -> str:
    return f"'[' || string({quoted(json_col)}) || ',{{\"{_SENTINEL_KEY}\":true}}]'"


def _extract_if_single_object(pair_sql: str, result_sql: str = "pair[0]") -> Column:
    is_single_object = (
        f"get(pair, 1)['{_SENTINEL_KEY}'] IS NOT NULL AND get(pair, 0) IS NOT NULL"
    )
    return expr(
        f"transform(array({pair_sql}), pair -> IF({is_single_object}, {result_sql}, NULL))[0]"
    )


def validate_text_field(json_col: str, name: str) -> Column:
    """Return the parsed string column `name`, or null if its JSON value is not a string or integer.

    The document is only re-parsed when the value looks like another JSON type.
    """
    value = quoted(name)
    variant_sql = (
        f"from_json(string({quoted(json_col)}), 'STRUCT<{value}: VARIANT>').{value}"
    )
    # Use a separate IF branch: with AND, Spark would hoist the parse and run it for every row.
    is_string = f"schema_of_variant(member) = 'STRING' AND string(member) = {value}"
    validated_sql = (
        f"IF(exists(array({variant_sql}), member -> {is_string}), {value}, NULL)"
    )
    return expr(f"IF({value} RLIKE r'{_NON_TEXT_LITERAL}', {validated_sql}, {value})")
