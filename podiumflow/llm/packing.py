"""Pack documents into training sequences by concatenating and chunking their tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, expr, lit, rpad, transform, when

from podiumflow.llm.batches import sizes_to_offsets, configure_arrow_batch_size
from podiumflow.llm.corpus import document_id, read_documents, text_or_empty
from podiumflow.llm.tokenizing import TokenizerConfig, with_global_offset
from podiumflow.workspace import materialize

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
_TOKEN_ID_BYTES = 4


def pack_documents(
    docs: DataFrame, tokenizer: TokenizerConfig, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split the tokens of all documents, in input order, into sequences of `sequence_length`.

    Returns one boundary record per document segment in a sequence: `doc_id`, its `start` in
    the document, its `length` and `ids_crc32`, the document's `doc_tokens`, the `sequence_id`,
    its `offset` in that sequence, and its `ids` as little-endian 32-bit integers. Only the last
    sequence can be short. Each text is tokenized once, and neither texts nor tokens are shuffled.

    Every row is a separate document, even if its id is null or duplicated, and its segments are
    contiguous. A null or empty text yields only the EOS token, and a long one spans as many
    sequences as needed. Other columns are ignored, and empty input produces no rows.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    length_sql = f"{sequence_length}L"
    return (
        with_global_offset(materialize(_tokenize_documents(docs, tokenizer), "tokens"))
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {length_sql}, (start + n_tokens - 1) DIV {length_sql})) AS n",
        )
        .selectExpr(
            "*",
            f"greatest(n * {length_sql} - start, 0) AS first",
            f"least((n + 1) * {length_sql} - start, n_tokens) AS stop",
        )
        .withColumn(
            "ids",
            expr(
                f"substr(ids, int({_TOKEN_ID_BYTES} * first + 1), int({_TOKEN_ID_BYTES} * (stop - first)))"
            ),
        )
        .selectExpr(
            "doc_id",
            "first AS start",
            "stop - first AS length",
            "crc32(ids) AS ids_crc32",
            "n_tokens AS doc_tokens",
            "n AS sequence_id",
            f"(start + first) % {length_sql} AS offset",
            "ids",
        )
    )


def _tokenize_documents(docs: DataFrame, tokenizer: TokenizerConfig) -> DataFrame:
    """Tokenize each document and record its `start` token offset within its partition."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batch_start = 0
        for doc_ids, sizes, tokens in tokenizer.encode(batches):
            offsets = sizes_to_offsets(sizes)
            buffers = [
                None,
                pa.py_buffer(offsets * _TOKEN_ID_BYTES),
                pa.py_buffer(tokens),
            ]
            ids = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
            yield pa.record_batch(
                {
                    "part": pa.repeat(partition_id, len(sizes)),
                    "doc_id": doc_ids,
                    "start": batch_start + offsets[:-1],
                    "n_tokens": sizes,
                    "ids": ids.cast(pa.binary()),
                }
            )
            batch_start += len(tokens)

    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(document_id(), text_or_empty().alias("text")).mapInArrow(
        tokenize_partition,
        "part long, doc_id long, start long, n_tokens long, ids binary",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the segments from `pack_documents` into one row per training sequence.

    Returns `sequence_id`, `n_tokens`, the `boundaries` that attention must not cross, and `ids`.
    A short sequence is padded with `pad_id`, unless its length is a power of two.
    """
    pad_bytes = lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little"))
    ids = expr("aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))")
    is_power_of_two = bit_count("n_tokens") == 1
    return (
        segments.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            expr(
                "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) pieces"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            transform("pieces", lambda segment: segment.dropFields("ids")).alias(
                "boundaries"
            ),
            when(is_power_of_two, ids)
            .otherwise(rpad(ids, _TOKEN_ID_BYTES * sequence_length, pad_bytes))
            .alias("ids"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and return each segment's position."""
    return pack_documents(
        read_documents(spark, data_dir), TokenizerConfig.from_file(EOS_TOKEN_ID)
    ).drop("ids")
