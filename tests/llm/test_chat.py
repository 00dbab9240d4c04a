"""Tests for linking tool calls to results. All conversations, tools and results are synthetic."""

import json
import random

import pytest

from podiumflow.llm.chat import TOOL_CALLS_SCHEMA, format_chats
from podiumflow.llm.exchanges import topological_order
from podiumflow.llm.tool_arguments import (
    canonical,
    parse_strict_json,
    require_supported_schema,
    iter_schema_violations,
)
from tests.builders import table
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpora import with_conflicting_columns

BASIC_LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {
    "weather": {
        "type": "object",
        "properties": {
            "city": {"type": "string"},
            "days": {"type": "integer", "maximum": 7},
        },
        "required": ["city"],
        "additionalProperties": False,
    },
    "locate": True,
}


def make_tool_call(call_id, name="locate", arguments=None, depends_on=None):
    return call_id, name, arguments, depends_on


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def answers(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def make_chat_log(spark, rows):
    log_df = spark.createDataFrame(
        rows, f"{BASIC_LOG_SCHEMA}, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
    )
    return with_conflicting_columns(log_df).selectExpr(
        "*", "1 json", "2 conversation", "3 links"
    )


def test_results_follow_calls_in_dependency_order(spark):
    weather_call = make_tool_call(
        "w", "weather", '{"days": 2.0, "city": "K\\u00f6ln"}', ["l"]
    )
    rows = [
        answers(1, 5, "l", "Köln"),
        (1, 4, "assistant", 'It will "rain".', None, None),
        answers(1, 2, "w", "rain"),
        make_tool_call_turn(1, 1, weather_call, make_tool_call("l")),
        (1, 0, "user", "Rain?\n", None, None),
    ]
    transcript = (
        '{"messages":[{"content":"Rain?\\n","role":"user"},'
        '{"content":"","role":"assistant","tool_calls":[{"arguments":{},"id":"l","name":"locate"},'
        '{"arguments":{"city":"Köln","days":2},"depends_on":["l"],"id":"w","name":"weather"}]},'
        '{"content":"Köln","role":"tool","tool_call_id":"l"},'
        '{"content":"rain","role":"tool","tool_call_id":"w"},'
        '{"content":"It will \\"rain\\".","role":"assistant"}]}'
    )
    assert_rows(
        format_chats(make_chat_log(spark, rows * 2), TOOLS),
        [(1, 0, 3, 2, [], True, transcript)],
    )


def test_reports_issues_without_dropping_messages(spark, unfriendly):
    def make_exchange(conv_id, *calls):
        return [
            make_tool_call_turn(conv_id, 0, *calls),
            *(answers(conv_id, 1, call[0]) for call in calls),
        ]

    cases = {
        "unanswered_call": [make_tool_call_turn(1, 0, make_tool_call("a"), None)],
        "unlinked_result": [
            *make_exchange(2, make_tool_call("a")),
            answers(2, 2, "a"),
            answers(2, 3, None),
        ],
        "repeated_call_id": [
            *make_exchange(3, make_tool_call("a")),
            make_tool_call_turn(3, 2, make_tool_call("a")),
        ],
        "missing_call_id": [make_tool_call_turn(4, 0, make_tool_call(None))],
        "dependency_cycle": make_exchange(
            5,
            make_tool_call("a", depends_on=["b"]),
            make_tool_call("b", depends_on=["a"]),
        ),
        "unknown_dependency": [
            *make_exchange(6, make_tool_call("a", depends_on=["later", None])),
            make_tool_call_turn(6, 2, make_tool_call("later", depends_on=["a"])),
            answers(6, 3, "later"),
        ],
        "unknown_tool": make_exchange(7, make_tool_call("a", None)),
        "malformed_arguments": make_exchange(
            8, make_tool_call("a", arguments='{"x": ')
        ),
        "invalid_arguments:weather:$:required": make_exchange(
            9, make_tool_call("a", "weather")
        ),
        "missing_role": [(None,) * 6, *make_exchange(None, make_tool_call("a"))],
    }
    message_count_expr = "json_array_length(get_json_object(json, '$.messages'))"
    formatted_df = format_chats(make_chat_log(spark, sum(cases.values(), [])), TOOLS)
    assert_rows(
        formatted_df.selectExpr("conv_id", "issues", message_count_expr, "valid"),
        [(rows[0][0], [issue], len(rows), False) for issue, rows in cases.items()],
    )


def test_splits_long_conversation_into_parts(spark, unfriendly):
    turns = [
        (1, turn, "user", f"{turn} " * (200_000 if turn == 3 else 1))
        for turn in range(25)
    ]
    unnumbered_turns = [(1, None, "user", letter) for letter in "abcdefghijkl"]
    log_df = table(
        spark,
        BASIC_LOG_SCHEMA,
        [*unnumbered_turns, *reversed(turns), (2, 0, "user", "")],
    )
    parts = sorted(
        collect_tuples(
            format_chats(log_df, TOOLS, 10).select("conv_id", "part", "json")
        )
    )
    texts = [
        [message["content"] for message in json.loads(row[2])["messages"]]
        for row in parts
    ]
    assert list(map(len, texts)) == [10, 10, 10, 7, 1]
    ordered_texts = sum(texts[:4], [])
    assert ordered_texts[:25] + sorted(ordered_texts[25:]) == [
        row[3] for row in turns + unnumbered_turns
    ]


def test_splitting_into_parts_preserves_links_and_issues(spark, unfriendly):
    rng = random.Random(0)
    call_ids = [*"abcdefghijklmnop", None]

    def make_random_message(conv_id):
        turn = rng.choice([*range(30), None])
        calls = [
            make_tool_call(call_id, depends_on=rng.sample(call_ids, rng.randrange(3)))
            for call_id in rng.choices(call_ids, k=rng.randrange(3))
        ]
        result = answers(conv_id, turn, rng.choice(call_ids), str(rng.random()))
        return rng.choice([make_tool_call_turn(conv_id, turn, *calls), result])

    def format_and_merge_parts(exchanges_per_part):
        conversations = {}
        for row in (
            format_chats(log_df, TOOLS, exchanges_per_part).orderBy("part").collect()
        ):
            assert row.n_exchanges <= exchanges_per_part
            messages, issues = conversations.setdefault(row.conv_id, ([], set()))
            messages += json.loads(row.json)["messages"]
            issues.update(row.issues)
        return conversations

    rows = [
        make_random_message(conv_id or None)
        for conv_id in range(40)
        for _ in range(40 - conv_id)
    ]
    log_df = make_chat_log(spark, rows + rows[::7])
    assert format_and_merge_parts(3) == format_and_merge_parts(1000)


def test_messages_are_shuffled_once(spark):
    formatted_df = format_chats(
        make_chat_log(
            spark, [make_tool_call_turn(1, 0, make_tool_call("a")), answers(1, 1, "a")]
        ),
        TOOLS,
    )
    assert (
        formatted_df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        == 1
    )


def test_empty_log_produces_no_transcripts(spark):
    assert_rows(format_chats(make_chat_log(spark, []), TOOLS), [])


def test_topological_order_preserves_order_of_independent_calls():
    assert topological_order([{2}, set(), set(), {4}, {3}, {3}, {6}]) == (
        [1, 2, 0],
        [3, 4, 5, 6],
    )


def test_equivalent_arguments_have_same_canonical_json():
    json_variants = ['{"b": [1e2, 0.50], "a": "\\u00e9"}', '{"a":"é","b":[100,5e-1]}']
    assert {canonical(parse_strict_json(text)) for text in json_variants} == {
        '{"a":"é","b":[100,0.5]}'
    }


@pytest.mark.parametrize(
    "text",
    [
        '{"a":1,"a":2}',
        "NaN",
        "1e999",
        '"\\ud800"',
        "{} x",
        "[" * 99 + "]" * 99,
        "[" * 10**5,
    ],
    ids=lambda text: text[:15],
)
def test_rejects_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse_strict_json(text)


def test_reports_path_of_every_schema_violation():
    item_schema = {
        "anyOf": [
            {"enum": [1.0, None]},
            {"type": "string", "pattern": "^x", "maxLength": 2},
        ]
    }
    schema = {
        "properties": {
            "list": {"items": item_schema, "minItems": 9},
            "day": TOOLS["weather"],
        }
    }
    value = {"list": [1, True, None, "xy", "xyz"], "day": {"days": 8.5, "wind": 0}}
    assert list(iter_schema_violations(value, schema)) == [
        "$.day:required",
        "$.day.days:type",
        "$.day.days:maximum",
        "$.day.wind:forbidden",
        "$.list:minItems",
        "$.list[1]:anyOf",
        "$.list[4]:anyOf",
    ]
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"items": {"oneOf": []}})
