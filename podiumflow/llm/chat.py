"""Convert chat logs with tool calls into canonical JSON transcripts.

A log has one row per message: `conv_id`, `turn`, `role` and `text`. A message may have
`tool_calls`, each with an `id`, the tool's `name`, JSON `arguments` and the ids of the calls that
it `depends_on`. A message with role `tool` is the result of the call identified by `tool_call_id`.
Results are logged on completion, so they may arrive several turns later and out of order.

Messages are shuffled once, by conversation and part, and calls and results are then hash-joined by
id within each part. Multi-part conversations first need a distributed join on call id, so that
each result is assigned to the same part as its call.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from podiumflow.llm.batches import MAX_SLICE_BYTES, configure_arrow_batch_size
from podiumflow.llm.corpus import text_or_empty
from podiumflow.llm.exchanges import Message, format_part
from podiumflow.llm.tool_arguments import Schema, require_supported_schema
from podiumflow.operators.joins import hot_keys_for_join, salted_join
from podiumflow.operators.ordered import with_exclusive_running_sum
from podiumflow.workspace import materialize

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
EXCHANGES_PER_PART = 256

_CALL_KEYS = ["conversation", "call_id"]
_MESSAGE_KEYS = ["conversation", "place"]
_EXCHANGE_KEYS = ["conversation", "head"]
_TRANSCRIPT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_exchanges": pa.int64(),
        "n_calls": pa.int64(),
        "issues": pa.list_(pa.string()),
        "valid": pa.bool_(),
        "json": pa.string(),
    }
)


def format_chats(
    chat_log: DataFrame,
    tools: Mapping[str, Schema],
    exchanges_per_part: int = EXCHANGES_PER_PART,
) -> DataFrame:
    """Format each conversation as `{"messages": [...]}`, with every result right after its call.

    A message's calls are sorted in dependency order, and their arguments are validated against
    the tool's JSON Schema in `tools`. Returns `conv_id`, `part`, `n_exchanges`, `n_calls`, the
    distinct `issues`, `valid` (true if there are no issues) and `json`. An exchange is a message
    plus its tool results. Long conversations are split into parts of `exchanges_per_part`
    exchanges, so that no conversation has to fit in one task.

    Only exact duplicate rows are dropped. Within a conversation, the first call with a given id is
    matched to the first result with that id. Other calls and results stay in place and are
    reported as issues, as are null roles and call ids. Null conversation ids form one
    conversation, null turns sort last, and ties are broken by message hash. Null text is treated
    as empty and null arguments as `{}`. Text is never truncated. The two tool columns are
    optional, extra columns are ignored, and an empty log returns no rows.
    """
    if exchanges_per_part < 1:
        raise ValueError("A part must hold at least one exchange.")
    for schema in tools.values():
        require_supported_schema(schema)
    configure_arrow_batch_size(chat_log.sparkSession)
    return (
        _with_part(_messages(chat_log), exchanges_per_part)
        .select("conversation.conv_id", "part", "turn", "content", "issued_before")
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id", "part", asc_nulls_last("turn"), xxhash64("content")
        )
        .mapInArrow(
            partial(_format_transcripts, tools), from_arrow_schema(_TRANSCRIPT_SCHEMA)
        )
    )


def _messages(chat_log: DataFrame) -> DataFrame:
    """Serialize each row as JSON `content`, with the call ids it `issues`, `needs` and `answers`.

    The join keys `conversation` and `place` (the sort key within a conversation) are never null.
    """

    def optional_column(name: str, type_name: str) -> Column:
        return (col(name) if name in chat_log.columns else lit(None)).cast(type_name)

    typed_log = chat_log.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        col("turn").cast("bigint").alias("turn"),
        col("role").cast("string").alias("role"),
        text_or_empty().alias("text"),
        array_compact(optional_column("tool_calls", TOOL_CALLS_SCHEMA)).alias(
            "tool_calls"
        ),
        optional_column("tool_call_id", "string").alias("tool_call_id"),
    )
    fields = struct("role", "text", "tool_calls", "tool_call_id")
    return typed_log.withColumn(
        "content", to_json(fields, {"ignoreNullFields": "true"})
    ).selectExpr(
        "conversation",
        "turn",
        "content",
        "struct(turn IS NULL AS no_turn, turn, xxhash64(content) AS digest) AS place",
        "tool_calls.id AS issues",
        "flatten(array_compact(tool_calls.depends_on)) AS needs",
        "IF(role = 'tool' AND nvl(array_size(tool_calls), 0) = 0, tool_call_id, NULL) AS answers",
    )


def _with_part(messages: DataFrame, part_size: int) -> DataFrame:
    """Add the `part` column. Conversations with at most `part_size` rows only have part 0."""
    join_keys = ["conversation"]
    counts = (
        messages.groupBy("conversation.conv_id").count().where(col("count") > part_size)
    )
    long_chats = materialize(
        counts.selectExpr("struct(conv_id) AS conversation"), "long-chats"
    )
    single_part_cols = {
        "part": expr("0L"),
        "issued_before": lit(None).cast("array<string>"),
    }
    if long_chats.isEmpty():
        return messages.withColumns(single_part_cols)
    hot_keys = hot_keys_for_join(messages, long_chats, join_keys)
    short_df, long_df = (
        salted_join(messages, long_chats, join_keys, how, hot=hot_keys)
        for how in ("anti", "semi")
    )
    long_df = materialize(long_df.distinct(), "messages")
    return short_df.withColumns(single_part_cols).unionByName(
        long_df.join(_assign_message_parts(long_df, part_size), _MESSAGE_KEYS)
    )


def _assign_message_parts(messages: DataFrame, part_size: int) -> DataFrame:
    """Return each distinct message's `part` and which of its call ids were `issued_before` it."""
    first_calls = (
        messages.select(*_MESSAGE_KEYS, explode("issues").alias("call_id"))
        .groupBy(*_CALL_KEYS)
        .agg(F.min("place").alias("issued_at"))
    )
    first_calls = materialize(first_calls, "calls")
    first_results = messages.groupBy(
        "conversation", col("answers").alias("call_id")
    ).agg(F.min("place").alias("place"))
    # Both sides have one row per join key, even if the log reuses a call id.
    matched_results = first_results.join(first_calls.hint("shuffle_hash"), _CALL_KEYS)
    message_heads = messages.join(matched_results, _MESSAGE_KEYS, "left").selectExpr(
        *_MESSAGE_KEYS, "nvl(issued_at, place) AS head"
    )
    message_heads = materialize(message_heads, "exchanges")
    exchanges = message_heads.where("head = place").selectExpr(
        *_EXCHANGE_KEYS, "1 AS one"
    )
    parts = with_exclusive_running_sum(
        exchanges, ["conversation"], ["head"], "one", "number"
    ).selectExpr(*_EXCHANGE_KEYS, f"number DIV {part_size} AS part")
    call_refs = messages.selectExpr(
        *_MESSAGE_KEYS, "explode(array_union(issues, needs)) AS call_id"
    )
    prior_calls = (
        salted_join(call_refs.dropna(), first_calls, _CALL_KEYS)
        .where("issued_at < place")
        .groupBy(*_MESSAGE_KEYS)
        .agg(collect_list("call_id").alias("issued_before"))
    )
    return (
        message_heads.join(parts, _EXCHANGE_KEYS)
        .join(prior_calls, _MESSAGE_KEYS, "left")
        .drop("head")
    )


def _format_transcripts(
    tools: Mapping[str, Schema], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Format sorted messages as transcripts, loading one conversation part at a time."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffer, n_chars = [], 0
    for (conv_id, part), part_rows in groupby(rows, lambda row: row[:2]):
        deduplicated = {
            (turn, content): prior_ids for _, _, turn, content, prior_ids in part_rows
        }
        messages = [
            Message.from_json(content, prior_ids)
            for (_, content), prior_ids in deduplicated.items()
        ]
        buffer.append(
            {"conv_id": conv_id, "part": part, **format_part(messages, tools)}
        )
        n_chars += len(buffer[-1]["json"])
        if n_chars >= MAX_SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _TRANSCRIPT_SCHEMA)
            buffer, n_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _TRANSCRIPT_SCHEMA)
