"""Batch tokenization of documents and computation of global token offsets."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit
from tokenizers import Tokenizer, pre_tokenizers

from podiumflow.llm.batches import to_list_array, slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_REMEMBERED_WORDS = 1 << 18
_MAX_CACHED_WORD_LENGTH = 48
_LAST_CYRILLIC = "\u04ff"
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
# Byte-level vocabularies map unprintable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE = sorted(
    set(range(256)) - set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
)
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


class EncodedBatch(NamedTuple):
    """A batch of consecutive documents: their ids, token counts and concatenated tokens."""

    doc_ids: pa.Array
    sizes: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer's JSON `definition` and the EOS token id appended to each document.

    No other special tokens are added, but any that appear literally in the text are encoded to
    their ids, following the `tokenizers` library's default.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, end_id: int, path: str | None = None) -> TokenizerConfig:
        """Load a `tokenizers` file, defaulting to the byte-level tokenizer in `$TOKENIZER_DIR`.

        The file is read on the driver, so executors do not need a copy.
        """
        tokenizer_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(tokenizer_path.read_text(encoding="utf-8"), end_id)

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode one task's batches of `doc_id` and non-null `text`, a few megabytes at a time."""
        encoder = None
        for batch in batches:
            encoder = encoder or CachedWordEncoder(self.definition)
            for row_slice in slices(pc.binary_length(batch["text"]).to_numpy()):
                tokens, end_offsets = encoder.encode(batch["text"][row_slice])
                yield EncodedBatch(
                    batch["doc_id"][row_slice],
                    np.diff(end_offsets, prepend=0) + 1,
                    np.insert(tokens, end_offsets, self.end_id).astype(
                        "<u4", copy=False
                    ),
                )


class CachedWordEncoder:
    """Wraps a tokenizer with a cache of recently seen words, producing identical token ids.

    A byte-level tokenizer never merges across the whitespace before a word, or between a word and
    its trailing punctuation. Text is split at those boundaries, and cached ids are reused for each
    segment. For any other type of tokenizer, text is not split.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._is_byte_level = _is_plain_byte_level(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_bytes = set("".join(token.content for token in added_tokens).encode())
        first_bytes = {token.content.encode()[0] for token in added_tokens}
        self._opens_word = _byte_mask(
            set(range(ord("!"), 256)) - _UNICODE_SPACE_LEAD_BYTES - first_bytes
        )
        self._is_mark = _byte_mask(set(string.punctuation.encode()) - reserved_bytes)
        self._is_alphanumeric = _byte_mask(
            set((string.ascii_letters + string.digits).encode())
        )
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of all texts and the end offset of each text."""
        segments, segment_ends = self._cut(texts.cast(pa.large_string()))
        dict_encoded = pc.dictionary_encode(segments)
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = [self._known.get(word) or self._look_up(word) for word in words]
        if len(self._known) > _REMEMBERED_WORDS:
            self._known = {
                word: self._known[word] for word in words if word in self._known
            }
        token_counts = (
            np.fromiter(map(len, packed_ids), np.int64) // np.dtype(np.uintc).itemsize
        )
        tokens = to_list_array(
            np.frombuffer(b"".join(packed_ids), np.uintc), token_counts
        ).take(dict_encoded.indices)
        return tokens.values.to_numpy(), tokens.offsets.to_numpy()[segment_ends].astype(
            np.int64
        )

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Return zero-copy segments of the texts and the cumulative segment count per text."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        raw_bytes = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        is_split_point = np.zeros(len(raw_bytes) + 1, bool)
        is_split_point[bounds - bounds[0]] = True
        if self._is_byte_level:
            prev_bytes = raw_bytes[:-1]
            next_bytes = raw_bytes[1:]
            space_indices = np.flatnonzero(
                (prev_bytes == ord(" ")) | (prev_bytes == ord("\n"))
            )
            space_indices = space_indices[
                self._opens_word[next_bytes[space_indices]]
                & ~is_split_point[space_indices + 1]
            ]
            is_split_point[space_indices] = True
            is_split_point[space_indices + 1] = prev_bytes[space_indices] == ord("\n")
            is_split_point[1:-1] |= (
                self._is_alphanumeric[prev_bytes] & self._is_mark[next_bytes]
            )
        split_offsets = np.flatnonzero(is_split_point) + bounds[0]
        segments = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), data
        )
        return segments, np.searchsorted(split_offsets, bounds[1:])

    def _look_up(self, segment: str) -> bytes:
        if self._is_byte_level and _is_one_word(segment):
            # A single word needs no pre-tokenization, and calling the model directly is 4x as fast.
            byte_level_word = (
                segment.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = [token.id for token in self._model.tokenize(byte_level_word)]
        else:
            ids = self._tokenizer.encode(segment, add_special_tokens=False).ids
        packed_ids = array("I", ids).tobytes()
        if len(segment) <= _MAX_CACHED_WORD_LENGTH:
            self._known[segment] = packed_ids
        return packed_ids


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether text reaches the standard byte-level pre-tokenizer unmodified.

    Added tokens such as `<|end|>` are the only exception allowed.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<\S+>", token.content)
            and not (token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _is_one_word(segment: str) -> bool:
    """Return whether a segment contains only letters after an optional leading space.

    The code point range is restricted so that the result does not depend on the Unicode version.
    """
    return segment.removeprefix(" ").isalpha() and (
        segment.isascii() or max(segment) <= _LAST_CYRILLIC
    )


def _byte_mask(byte_values: set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def with_global_offset(df: DataFrame) -> DataFrame:
    """Convert each row's `start` from an offset within its partition (`part`) to a global offset.

    The first pass sums `n_tokens` per partition and the second adds the total of the preceding
    partitions to each row, so input rows are not shuffled. `df` must be materialized so that both
    passes see the same partitions. The window and broadcast hold only two numbers per writer task.
    """
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = (
        df.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .select(
            "part",
            coalesce(F.sum("total").over(preceding_partitions), lit(0)).alias("base"),
        )
    )
    return (
        df.join(broadcast(partition_offsets), "part")
        .withColumn("start", col("base") + col("start"))
        .drop("part", "base")
    )
