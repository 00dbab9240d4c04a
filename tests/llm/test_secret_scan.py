"""Tests that the prefiltered secret scan matches a plain regex scan. All credentials are fake."""

import hashlib
import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from podiumflow.llm import checksums
from podiumflow.llm.secret_scan import (
    BASE_RULES,
    CHECKSUM_RULES,
    SecretScanner,
    summarize_secrets,
)
from tests.compare import assert_rows
from tests.llm.corpora import documents, collect_document_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
FRAGMENTS = [
    *(
        "token",
        "PassWd",
        "password",
        "api_key",
        "APIKEY",
        "secret",
        "secretoken",
        "toKen",
    ),
    *(
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n",
        "İ",
        "😀",
        "x",
        "AKIA",
        "akia",
        "ABCD1234",
        "0123456789ab",
    ),
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def reference_summary(doc_id, text, more=""):
    spans = reference_spans(text)
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans + more,
    )


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**exponent % base] for exponent in reversed(range(width))
    )


def make_crc32_token(prefix):
    body = "MadeUpForTheTest" + "0" * 14
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def make_fake_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), checksums.BASE58, 111)


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefilter_preserves_all_matches(text):
    assert SecretScanner(BASE_RULES).spans(text) == reference_spans(text)


def test_summarizes_every_row(corpus):
    expected = [
        reference_summary(doc_id, text)
        for doc_id, text, _ in collect_document_rows(corpus)
    ]
    assert_rows(summarize_secrets(corpus), expected)


def test_spans_use_code_point_offsets_in_long_text(spark):
    text = (
        "😀 token " * 100_000
        + f"AKIA{'X' * 16} secret='{'ab12' * 6}' {make_crc32_token('ghp_')}"
    )
    expected = reference_summary(1, text, more=f",github:{len(text) - 40}:{len(text)}")
    assert expected[1:4] == (1, 1, 1)
    assert_rows(summarize_secrets(documents(spark, [(1, text)])), [expected])


def test_detects_only_keys_with_valid_checksums():
    keys = {
        "github": make_crc32_token("gho_"),
        "npm": make_crc32_token("npm_"),
        "wallet": make_fake_wallet_key(),
        # Example key from the age specification: the byte 0x42 repeated 32 times.
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    scanner = SecretScanner(CHECKSUM_RULES)
    for kind, key in keys.items():
        assert scanner.spans(f"é {key}.") == [(kind, 2, 2 + len(key))]
        assert (
            scanner.spans(key[:30] + ("3" if key[30] == "2" else "2") + key[31:]) == []
        )
