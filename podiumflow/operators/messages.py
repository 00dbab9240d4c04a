"""JSON message encoding and decoding for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from podiumflow.functions.json_text import (
    to_json_object,
    parse_json_object,
    validate_text_field,
)
from podiumflow.functions.parsing import as_timestamp, evaluate_once
from podiumflow.functions.text import quoted


def encode_messages(df: DataFrame, key: str | None = None) -> DataFrame:
    """Encode each row as a (key, value) message: the `key` column as a string, the row as JSON."""
    key_sql = "NULL" if key is None else quoted(key)
    return df.select(
        expr(f"CAST({key_sql} AS STRING) AS key"),
        to_json_object(df.columns).alias("value"),
    )


def decode_messages(messages: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add the top-level JSON `fields` (name to type) of `msg_value` and a `well_formed` flag.

    Names are case-sensitive. A missing or mistyped field becomes null without affecting the others.
    A value that is not exactly one JSON object is malformed, and all its fields are null.
    """
    wire_types = {
        name: "string" if type_name == "timestamp" else type_name
        for name, type_name in fields.items()
    }
    decoded = messages.withColumn(
        "_object", evaluate_once(parse_json_object("msg_value", wire_types))
    ).selectExpr(
        "* EXCEPT (_object)", "_object.*", "_object IS NOT NULL AS well_formed"
    )
    return decoded.withColumns(
        {
            name: (
                as_timestamp(name)
                if type_name == "timestamp"
                else validate_text_field("msg_value", name)
            )
            for name, type_name in fields.items()
            if wire_types[name] == "string"
        }
    )
