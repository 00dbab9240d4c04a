"""Shard file format: token ids in fixed-size chunks, transposed into planes and compressed.

The high bits of token ids are mostly zero and the low bits nearly random. Grouping the same byte,
or bit, of all ids in a chunk into a plane lets zstandard compress each with its own statistics.

    frames          one zstandard frame per plane, in chunk order, lowest plane first
    chunk index     the byte offset of every frame and of the end of the last, as uint64
    document index  per document: id (int64), id validity flag (uint8), token count (int64)
    trailer         tokens, documents (uint64), tokens per chunk, bits per plane (uint32), magic

All numbers are little-endian and token ids are 32-bit. Only a shard's last chunk can be short.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from podiumflow.llm.tokenizing import EncodedBatch

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<QQII8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_OFFSET_DTYPE = np.dtype("<u8")
_TOKEN_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class ShardLayout:
    """The chunk size in tokens and the plane width: 8 for byte planes or 1 for bit planes."""

    chunk_tokens: int = 1 << 18
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.chunk_tokens < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "A chunk needs at least one token, and a plane 1 or 8 bits of each."
            )

    @property
    def n_planes(self) -> int:
        """The number of planes in a chunk."""
        return 8 * _TOKEN_ID_DTYPE.itemsize // self.plane_bits

    def to_planes(self, tokens: np.ndarray) -> np.ndarray:
        """Transpose a chunk's tokens into one row of bytes per plane."""
        byte_matrix = tokens.view(np.uint8).reshape(-1, _TOKEN_ID_DTYPE.itemsize)
        if self.plane_bits == 1:
            byte_matrix = np.packbits(
                np.unpackbits(byte_matrix, axis=1, bitorder="little"), axis=0
            )
        return np.ascontiguousarray(byte_matrix.T)

    def from_planes(self, planes: list[bytes], n_tokens: int) -> np.ndarray:
        """Reconstruct a chunk's tokens from its planes; the inverse of `to_planes`."""
        byte_matrix = np.stack(
            [np.frombuffer(plane, np.uint8) for plane in planes], axis=1
        )
        if self.plane_bits == 1:
            bits = np.unpackbits(byte_matrix, axis=0, count=n_tokens)
            byte_matrix = np.packbits(bits, axis=1, bitorder="little")
        return byte_matrix.view(_TOKEN_ID_DTYPE).ravel()


class ShardWriter:
    """Writes documents to a stream, buffering less than one chunk of tokens between calls."""

    def __init__(self, stream: pa.NativeFile, layout: ShardLayout):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, _TOKEN_ID_DTYPE)
        self._offsets = [0]
        self._documents: list[np.ndarray] = []
        self.n_tokens = self.n_documents = 0

    def add(self, batch: EncodedBatch) -> None:
        """Append a batch of tokenized documents."""
        records = np.empty(len(batch.sizes), _DOCUMENT_DTYPE)
        records["doc_id"] = batch.doc_ids.fill_null(0).to_numpy()
        records["has_id"] = batch.doc_ids.is_valid().to_numpy(zero_copy_only=False)
        records["n_tokens"] = batch.sizes
        self._documents.append(records)
        self.n_documents += len(records)
        self.n_tokens += len(batch.tokens)
        self._pending = np.concatenate([self._pending, batch.tokens])
        while len(self._pending) >= self._layout.chunk_tokens:
            self._write_chunk()

    def finish(self) -> None:
        """Write the last chunk, both indexes and the trailer."""
        if len(self._pending):
            self._write_chunk()
        for index in (np.array(self._offsets, _OFFSET_DTYPE), *self._documents):
            self._stream.write(index.tobytes())
        layout_fields = (self._layout.chunk_tokens, self._layout.plane_bits)
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT, self.n_tokens, self.n_documents, *layout_fields, _MAGIC
            )
        )

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_tokens])
        for plane in self._layout.to_planes(chunk):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class ShardReader:
    """Reads any range of a shard's tokens, decompressing only the chunks that overlap it."""

    def __init__(self, file: pa.NativeFile):
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        trailer_offset = max(file.size() - trailer_size, 0)
        trailer = file.read_at(trailer_size, trailer_offset)
        if len(trailer) < trailer_size or not trailer.endswith(_MAGIC):
            raise ValueError("This is no complete token shard.")
        self.n_tokens, n_documents, *layout_fields, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._file = file
        self._layout = ShardLayout(*layout_fields)
        n_frames = (
            -(-self.n_tokens // self._layout.chunk_tokens) * self._layout.n_planes
        )
        self.documents = self._index_before(
            trailer_offset, _DOCUMENT_DTYPE, n_documents
        )
        doc_index_offset = trailer_offset - self.documents.nbytes
        self._offsets = self._index_before(
            doc_index_offset, _OFFSET_DTYPE, n_frames + 1
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()
        self._open_no, self._open_chunk = None, None

    def read(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """Yield the tokens from `start` to `stop` (exclusive), as one array per chunk."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"The shard has no tokens {start} to {stop}.")
        while start < stop:
            chunk_idx, offset = divmod(start, self._layout.chunk_tokens)
            tokens = self._chunk(chunk_idx)[offset : offset + stop - start]
            yield tokens
            start += len(tokens)

    def _index_before(self, end: int, dtype: np.dtype, count: int) -> np.ndarray:
        n_bytes = dtype.itemsize * count
        return np.frombuffer(self._file.read_at(n_bytes, end - n_bytes), dtype)

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        if chunk_idx != self._open_no:
            chunk_size = self._layout.chunk_tokens
            n_planes = self._layout.n_planes
            start, *ends = self._offsets[
                chunk_idx * n_planes : (chunk_idx + 1) * n_planes + 1
            ]
            frames = self._file.read_at(ends[-1] - start, start)
            bounds = pairwise([0, *(end - start for end in ends)])
            planes = [self._decompressor.decompress(frames[a:b]) for a, b in bounds]
            n_tokens = min(chunk_size, self.n_tokens - chunk_idx * chunk_size)
            self._open_no, self._open_chunk = chunk_idx, self._layout.from_planes(
                planes, n_tokens
            )
        return self._open_chunk
