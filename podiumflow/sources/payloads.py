"""Payload schemas and decoders for the result and feature topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from podiumflow.domain import FEATURE_TYPES
from podiumflow.operators.messages import decode_messages

RESULT_FIELDS = {
    "result_id": "bigint",
    "contest_id": "bigint",
    "athlete_id": "bigint",
    "sport": "string",
    "event_name": "string",
    "medal": "string",
    "country_noc": "string",
    "place": "int",
    "timestamp": "string",
}
# The result fields needed to compute the running means.
ENTRY = ("athlete_id", "sport", "medal")
ENTRY_TYPES = {name: RESULT_FIELDS[name] for name in ENTRY}


def decode_results(messages: DataFrame, fields: Sequence[str] = ENTRY) -> DataFrame:
    """Decode the selected `RESULT_FIELDS` into new columns; other fields are not parsed."""
    return decode_messages(messages, {name: RESULT_FIELDS[name] for name in fields})


def decode_features(messages: DataFrame) -> DataFrame:
    """Decode feature messages, adding the group keys, means and calculation timestamp."""
    return decode_messages(messages, FEATURE_TYPES)
