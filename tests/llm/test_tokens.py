"""Tests for tokenization, packing and the token store, using full-text encoding as the reference."""

import os
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from podiumflow.llm.packing import assemble_sequences, pack_documents
from podiumflow.llm.planes import ShardLayout, ShardReader, ShardWriter
from podiumflow.llm.token_store import read_tokens, write_tokens
from podiumflow.llm.tokenizing import EncodedBatch, TokenizerConfig, CachedWordEncoder
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpora import documents, prose, collect_document_rows

END = 1
# Pre-tokenizer edge cases: whitespace, contractions, punctuation, diacritics and a special token.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85   　.,'<|>aZ7é×ªʰя語😀́\x00",
    *("  ", "\n\n", " the", "'s", "'ll", "<|endoftext|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def encoding():
    return TokenizerConfig.from_file(END)


@pytest.fixture(scope="module")
def plain_ids(encoding):
    tokenizer = Tokenizer.from_str(encoding.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file):
    definition = TokenizerConfig.from_file(
        END, os.path.join(os.environ["TOKENIZER_DIR"], file)
    ).definition
    tokenizer = Tokenizer.from_str(definition)
    encoder = CachedWordEncoder(definition)

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(TEXTS, min_size=1, max_size=8))
    def assert_encodings_match(texts):
        tokens, end_offsets = encoder.encode(pa.array(["not part of it", *texts])[1:])
        ids_per_text = [
            tokens[start:end].tolist() for start, end in pairwise([0, *end_offsets])
        ]
        assert ids_per_text == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_word_cache_eviction_preserves_token_ids(encoding, plain_ids, monkeypatch):
    monkeypatch.setattr("podiumflow.llm.tokenizing._REMEMBERED_WORDS", 40)
    encoder = CachedWordEncoder(encoding.definition)
    for text in map(prose, (1, 2, 3, 1)):
        assert [*encoder.encode(pa.array([text]))[0], END] == plain_ids(text)


def test_packed_segments_are_contiguous_and_reconstruct_documents(
    corpus, encoding, plain_ids
):
    segments = (
        pack_documents(corpus, encoding, 100).orderBy("sequence_id", "offset").collect()
    )
    reconstructed, n_packed = [], 0
    for segment in segments:
        assert divmod(n_packed, 100) == (segment.sequence_id, segment.offset)
        assert 0 < segment.length <= 100 - segment.offset
        assert (len(segment.ids), zlib.crc32(segment.ids)) == (
            4 * segment.length,
            segment.ids_crc32,
        )
        if segment.start == 0:
            reconstructed.append((segment.doc_id, segment.doc_tokens, bytearray()))
        assert (segment.doc_id, 4 * segment.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(segment.ids)
        n_packed += segment.length
    encoded = [
        (doc_id, plain_ids(text)) for doc_id, text, _ in collect_document_rows(corpus)
    ]
    assert_rows(
        reconstructed,
        [(doc_id, len(ids), bytearray(as_bytes(ids))) for doc_id, ids in encoded],
    )


@pytest.mark.parametrize(("n_words", "n_pads"), [(10, 5), (11, 0), (15, 0)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, encoding, plain_ids, n_words, n_pads
):
    text = " a" * n_words
    segments_df = pack_documents(documents(spark, [(7, text)]), encoding, 8)
    first, last = (
        assemble_sequences(segments_df, pad_id=513, sequence_length=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert first.ids + last.ids == as_bytes(plain_ids(text) + [513] * n_pads)
    assert [tuple(boundary) for boundary in last.boundaries] == [(0, 7, 8, n_words - 7)]


def test_token_store_round_trip_preserves_documents_in_order(
    spark, corpus, encoding, plain_ids, tmp_path
):
    path = f"{tmp_path}/token store"
    write_tokens(corpus, path, encoding, ShardLayout(chunk_tokens=1000))
    stored_rows = sorted(
        collect_tuples(read_tokens(spark, path)), key=lambda row: row[1]
    )
    encoded = [
        (doc_id, as_bytes(plain_ids(text)))
        for doc_id, text, _ in collect_document_rows(corpus)
    ]
    assert_rows(
        [(doc_id, *rest) for doc_id, _, *rest in stored_rows],
        [(doc_id, len(ids) // 4, zlib.crc32(ids), ids) for doc_id, ids in encoded],
    )
    doc_ids = [row[0] for row in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row[1] for row in stored_rows] == list(
        accumulate((r[2] for r in stored_rows), initial=0)
    )[:-1]


def test_reads_only_shards_listed_in_manifest(spark, encoding, tmp_path):
    text = " a" * 600_000
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    docs = documents(session, [(doc_id, text) for doc_id in range(5)])
    write_tokens(docs, str(tmp_path), encoding, shard_tokens=1000)
    shards = list((tmp_path / "shards").iterdir())
    assert len(shards) > 1
    (tmp_path / "shards" / "left-by-a-lost-task.planes").write_bytes(
        shards[0].read_bytes()
    )
    stored_df = read_tokens(session, str(tmp_path), with_ids=False).select(
        "doc_id", "start"
    )
    assert_rows(stored_df, [(doc_id, doc_id * 600_001) for doc_id in range(5)])
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path), encoding)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_shard_supports_arbitrary_range_reads(plane_bits):
    tokens = np.random.default_rng(0).integers(0, 300, 5003).astype("<u4")
    tokens[77] = 2**32 - 1
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, ShardLayout(chunk_tokens=1001, plane_bits=plane_bits))
    writer.add(EncodedBatch(pa.array([4, None]), np.array([3, 5000]), tokens))
    writer.finish()
    buffer = stream.getvalue()

    reader = ShardReader(pa.BufferReader(buffer))
    assert reader.documents.tolist() == [(4, True, 3), (0, False, 5000)]
    for start, stop in [(0, 5003), (1000, 1002), (5002, 5003), (70, 80), (9, 9)]:
        assert b"".join(reader.read(start, stop)) == tokens[start:stop].tobytes()
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(buffer[:-1]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_plane_compression_approaches_token_id_entropy(plane_bits):
    tokens = np.random.default_rng(0).integers(0, 1 << 12, 100_000).astype("<u4")
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, ShardLayout(plane_bits=plane_bits))
    writer.add(EncodedBatch(pa.array([1]), np.array([len(tokens)]), tokens))
    writer.finish()
    assert 8 * len(stream.getvalue()) / len(tokens) < 12.5
