"""Tests for value-level cleaning, parsing and serialization."""

import datetime as dt
import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from podiumflow.functions.parsing import as_double, as_finite, parse_column
from podiumflow.functions.times import utc_date, utc_period_start, utc_year
from podiumflow.operators.cleaning import clean_text, dedupe_rows, filter_numeric
from podiumflow.operators.messages import decode_messages, encode_messages
from tests.builders import parse_utc, table
from tests.compare import assert_rows, collect_tuples

NUMBERS = {
    "70": 70.0,
    " 70\t": 70.0,
    "70d": 70.0,
    "1.78e2": 178.0,
    "-1": -1.0,
    ".5f": 0.5,
}
NON_FINITE = {"NaN": math.nan, "nan": math.nan, "INF": math.inf, "-infinity": -math.inf}
NON_NUMERIC_VALUES = [None, "", "unknown", "70-75", "63, 64", "180 cm", "1,78", "1_0"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_measurements_leniently(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = table(
        session,
        "text string",
        [(t,) for t in [*NUMBERS, *NON_FINITE, *NON_NUMERIC_VALUES]],
    )
    assert_rows(
        df.select("text", as_double("text"), as_finite("text")),
        [(text, number, number) for text, number in NUMBERS.items()]
        + [(text, number, None) for text, number in NON_FINITE.items()]
        + [(text, None, None) for text in NON_NUMERIC_VALUES],
    )
    assert_rows(
        filter_numeric(df, ["text"]), [(text,) for text in NUMBERS | NON_FINITE]
    )


@pytest.mark.parametrize(
    ("type_name", "readings"),
    [
        ("bigint", {"7": 7, "-7": -7, "7.5": None, "9223372036854775808": None}),
        ("boolean", {"TRUE": True, "false": False, "y": None, "1": None}),
        (
            "date",
            {"2020-02-29": dt.date(2020, 2, 29), "2021-02-29": None, "2020": None},
        ),
        (
            "timestamp",
            {
                "2024-03-10T11:48:05.301Z": parse_utc("2024-03-10T11:48:05.301"),
                "2024-03-10T01:00:00+05:30": parse_utc("2024-03-09T19:30"),
                "2024-03-10T01:00:00": parse_utc("2024-03-10T01:00"),
                "2024-03-01T10:11Z": parse_utc("2024-03-01T10:11"),
                "2024-03-01T10:11+02:00": parse_utc("2024-03-01T08:11"),
                "2024-03-01T10:11": parse_utc("2024-03-01T10:11"),
                "2024-13-10T01:00:00Z": None,
                "2024": None,
                "10:11": None,
            },
        ),
    ],
)
def test_parse_column_returns_typed_value_or_null(
    spark, unfriendly, type_name, readings
):
    df = table(spark, "text string", [(text,) for text in readings])
    assert_rows(df.select("text", parse_column("text", type_name)), readings.items())


def test_calendar_fields_are_in_utc(spark, unfriendly):
    timestamps = [
        parse_utc("2020-01-01T00:00"),
        parse_utc("2019-12-31T23:59:59.999999"),
        parse_utc("1969-12-31T23:00"),
    ]
    fields = table(spark, "t timestamp", [(t,) for t in timestamps]).select(
        utc_date("t"), utc_year("t"), utc_period_start("t", "month")
    )
    assert_rows(
        fields, [(t.date(), t.year, t.date().replace(day=1)) for t in timestamps]
    )


def test_clean_text_trims_only_ascii_spaces_and_accepts_any_column_name(spark):
    expected_by_input = {
        " A  b ": "a  b",
        "   ": "",
        "\tÅ\n": "\tå\n",
        " Я ": " я",
        None: None,
    }
    df = table(
        spark,
        {"a.b `c`": "string", "N": "int"},
        [(text, 1) for text in expected_by_input],
    )
    cleaned_df = clean_text(df)
    assert cleaned_df.columns == df.columns
    assert_rows(cleaned_df, [(text, 1) for text in expected_by_input.values()])
    assert_rows(clean_text(cleaned_df), collect_tuples(cleaned_df))


def test_deduplication_compares_columns_excluded_from_output(spark):
    notes = ["x" * 500 + "a", "x" * 500 + "b", "x" * 500 + "a", "", None, None]
    df = table(spark, "id int, note string", [(1, note) for note in notes])
    assert_rows(dedupe_rows(df, keep=["id"]), [(1,)] * 4)


def test_messages_are_compact_json_without_nulls(spark, unfriendly):
    df = table(
        spark,
        "id bigint, text string, ok boolean, t timestamp",
        [
            (5, 'Я "a"\\\t', True, parse_utc("2019-05-03T10:11:12.120999")),
            (None, None, None, None),
        ],
    )
    payload = (
        '{"id":5,"text":"Я \\"a\\"\\\\\\t","ok":true,"t":"2019-05-03T10:11:12.120Z"}'
    )
    assert_rows(encode_messages(df, key="id"), [("5", payload), (None, "{}")])
    assert_rows(encode_messages(df), [(None, payload), (None, "{}")])


def decode_values(spark, values):
    messages = table(spark, "n int, msg_value binary", enumerate(values))
    decoded_df = decode_messages(messages, {"id": "bigint", "s": "string"}).drop(
        "msg_value"
    )
    return [row[1:] for row in sorted(collect_tuples(decoded_df))]


def test_decodes_invalid_field_as_null_and_malformed_message_as_all_nulls(spark):
    # These messages are synthetic, and most are intentionally invalid.
    parseable = {
        ' {"x": {"id": 9}, "s": "a", "id": 1} ': (1, "a"),
        '{"id": "1", "s": 5}': (None, "5"),
        '{"id": 1.0, "s": "true"}': (None, "true"),
        '{"id": 9223372036854775808, "s": "[a]"}': (None, "[a]"),
        '{"id": 4294967296, "s": true}': (2**32, None),
        '{"id": [1], "s": {"a": 1}}': (None, None),
        '{"ID": 1, "s": 1.5}': (None, None),
        "{}": (None, None),
        '{"id": 1, "s": 1e400}': (1, None),
        '{"id": 1, "s": NaN}': (1, None),
        '{"s": "\\"NaN\\""}': (None, '"NaN"'),
        '{"s": true, "x": 1, "x": 2}': (None, None),
        '{"s": "true", "x": 1, "x": 2}': (None, "true"),
    }
    malformed = [
        None,
        "",
        "null",
        "7",
        '[{"id": 1}]',
        "{'id': 1}",
        '{"id": 1',
        '{"id": 1, "s": "a',
    ]
    malformed += [
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
        '{"id": 1}]',
    ]
    malformed += ['{"id":1,"s":"a"},{}]', '{"id":1,"s":"a"},null] junk']
    assert decode_values(spark, parseable) == [
        (*fields, True) for fields in parseable.values()
    ]
    assert decode_values(spark, malformed) == [(None, None, False)] * len(malformed)


@settings(max_examples=8, deadline=None, database=None)
@given(number=st.integers(-(2**63), 2**63 - 1), text=st.text(max_size=30))
def test_decodes_complete_message_and_rejects_truncated_messages(spark, number, text):
    payload = json.dumps(
        {"id": number, "s": text, "more": [{"s": text}]}, ensure_ascii=False
    )
    prefixes = [payload[:end] for end in range(len(payload))]
    assert decode_values(spark, [payload, *prefixes]) == [
        (number, text, True),
        *[(None, None, False)] * len(prefixes),
    ]
