"""Secret scanning: detect credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is then evaluated
only at offsets where one of its keywords starts. Formats with an embedded checksum must also pass
checksum validation, which distinguishes real keys from placeholders in the same format.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from podiumflow.llm import checksums
from podiumflow.llm.batches import configure_arrow_batch_size
from podiumflow.llm.corpus import document_id, read_documents, text_or_empty


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret: prefilter keywords, a regex and a validator.

    Every match of `pattern` that `confirms` accepts must start with one of the ASCII `keywords`,
    ignoring case. A rule without keywords is evaluated on each long run of hexadecimal digits.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    confirms: Callable[[re.Match], bool]


MIN_HEX_DIGITS = 24
_HEX_DIGIT_TABLE = bytes(byte in b"0123456789abcdef" for byte in range(256))

BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule("hex", (), r"[0-9a-f]+", lambda match: len(match[0]) >= MIN_HEX_DIGITS),
)
# Published key formats that end in an embedded checksum.
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_([A-Za-z0-9]{36})\b",
        lambda match: checksums.has_base62_crc32_suffix(match[1]),
    ),
    SecretRule(
        "npm",
        ("npm_",),
        r"\bnpm_([A-Za-z0-9]{36})\b",
        lambda match: checksums.has_base62_crc32_suffix(match[1]),
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"\b[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        lambda match: checksums.is_base58check(match[0]),
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"\bAGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        lambda match: checksums.is_bech32(match[0]),
    ),
)
RULES = BASE_RULES + CHECKSUM_RULES

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class SecretScanner:
    """Scans text for secrets using a precompiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._hex_rules = [
            rule_index for rule_index, rule in enumerate(rules) if not rule.keywords
        ]
        rules_by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[keyword.lower()].append(rule_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), rule_indices))
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each secret, sorted by start and then by rule order."""
        findings = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in sorted(self._hits(text)):
            if start >= last_match_ends[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                last_match_ends[rule_index] = match.end()
                if self._rules[rule_index].confirms(match):
                    findings.append((self._rules[rule_index].kind, start, match.end()))
        return findings

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield candidate matches as (start offset, rule index)."""
        # Encode one byte per code point so that offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self._keywords):
            for last_index, (length, rule_indices) in self._keywords.iter(
                ascii_bytes.lower().decode()
            ):
                yield from (
                    (last_index + 1 - length, rule_index) for rule_index in rule_indices
                )
        hex_mask = ascii_bytes.translate(_HEX_DIGIT_TABLE) + b"\0"
        end = 0
        while (start := hex_mask.find(b"\1" * MIN_HEX_DIGITS, end)) >= 0:
            yield from ((start, rule_index) for rule_index in self._hex_rules)
            end = hex_mask.find(0, start)


def find_secret_spans(text: Column, rules: Sequence[SecretRule] = RULES) -> Column:
    """Return detected secrets as an array of (`kind`, `start`, `end`), with code point offsets.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Each
    text is scanned in full, in linear time, and null or empty text has no matches. Rows are
    processed independently without a shuffle, so ids, duplicates and other columns have no effect.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.spans(value.as_py() or "") for value in texts], _SPANS_TYPE
            )

    return arrow_udf(
        scan_batches, "array<struct<kind: string, start: long, end: long>>"
    )(text)


def summarize_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's match count per base rule, a digest of those spans and all spans as text."""

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    configure_arrow_batch_size(docs.sparkSession)
    base_kinds = [rule.kind for rule in BASE_RULES]
    return docs.select(
        document_id(), find_secret_spans(text_or_empty()).alias("spans")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, keys and tokens in every document without exposing their values."""
    return summarize_secrets(read_documents(spark, data_dir))
