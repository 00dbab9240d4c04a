"""Storage for a tokenised corpus: shard files of bit or byte planes, listed in a manifest.

Tasks write shards directly to the store, using unique file names for each attempt. A shard only
becomes part of the corpus once it is listed in the manifest, which Spark commits. Orphan files
from failed or speculative tasks are therefore never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64

from podiumflow.llm.batches import sizes_to_offsets, configure_arrow_batch_size, slices
from podiumflow.llm.corpus import document_id, read_documents, text_or_empty
from podiumflow.llm.planes import ShardLayout, ShardReader, ShardWriter
from podiumflow.llm.tokenizing import TokenizerConfig, with_global_offset
from podiumflow.session import shuffle_partitions
from podiumflow.sources import files
from podiumflow.workspace import materialize, scratch_folder

EOS_TOKEN_ID = 2
TOKENS_PER_SHARD = 1 << 26
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_config: TokenizerConfig,
    layout: ShardLayout = ShardLayout(),
    shard_tokens: int = TOKENS_PER_SHARD,
) -> None:
    """Tokenise all documents and write them to a new store at `path`, in ascending id order.

    Documents never span shards, and a shard is closed soon after it reaches `shard_tokens`.

    Each row is a separate document. Null ids sort last, and rows with duplicate ids are ordered by
    text hash. Null or empty text produces only the EOS token, and long text spans multiple chunks.
    Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"There already is a token store at {path}.")
    files.make_folder(spark, f"{path}/shards")
    uri = _shards_uri(spark, path)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shards_dir = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        encoded_batches = tokenizer_config.encode(batches)
        for first_batch in encoded_batches:
            file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.planes"
            with file_system.open_output_stream(f"{shards_dir}/{file_name}") as stream:
                shard = ShardWriter(stream, layout)
                shard.add(first_batch)
                while shard.n_tokens < shard_tokens and (
                    next_batch := next(encoded_batches, None)
                ):
                    shard.add(next_batch)
                shard.finish()
            metadata = {
                "start": token_offset,
                "n_tokens": shard.n_tokens,
                "n_documents": shard.n_documents,
            }
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "file": file_name, **metadata}]
            )
            token_offset += shard.n_tokens

    configure_arrow_batch_size(spark)
    shards = (
        docs.select(document_id(), text_or_empty().alias("text"))
        .orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
        .mapInArrow(write_shards, f"part long, {_MANIFEST_SCHEMA}")
    )
    with_global_offset(materialize(shards, "shards")).write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode a store into `doc_id`, `start`, `n_tokens`, `ids_crc32` and `ids` per document.

    `start` is the document's global token offset, and `ids` holds little-endian 32-bit integers.
    If `with_ids` is false, the ids are still decoded and checksummed but not returned to Spark.
    """
    uri = _shards_uri(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shards_dir = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with file_system.open_input_file(f"{shards_dir}/{entry['file']}") as file:
                for decoded in _documents(ShardReader(file), entry["start"]):
                    yield decoded if with_ids else decoded.drop_columns("ids")

    output_schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids binary" * with_ids
    )
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return manifest.repartition(shuffle_partitions(spark)).mapInArrow(
        read_shards, output_schema
    )


def _documents(shard: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
    offsets = sizes_to_offsets(shard.documents["n_tokens"])
    for row_slice in slices(shard.documents["n_tokens"]):
        records = shard.documents[row_slice]
        token_counts = np.ascontiguousarray(records["n_tokens"])
        spans = zip(
            offsets[row_slice].tolist(), (offsets[row_slice] + token_counts).tolist()
        )
        ids = [b"".join(shard.read(*span)) for span in spans]
        yield pa.record_batch(
            {
                "doc_id": pa.array(records["doc_id"].copy(), mask=~records["has_id"]),
                "start": shard_start + offsets[row_slice],
                "n_tokens": token_counts,
                "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()),
                "ids": pa.array(ids, pa.binary()),
            }
        )


def _shards_uri(spark: SparkSession, path: str) -> str:
    """Return the shard directory's URI for Arrow, mapping Hadoop's `s3a` scheme to `s3`."""
    scheme, _, rest = files.qualify_path(spark, f"{path}/shards").partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back their offsets and checksums."""
    path = scratch_folder(spark, "token-store")
    write_tokens(
        read_documents(spark, data_dir), path, TokenizerConfig.from_file(EOS_TOKEN_ID)
    )
    return read_tokens(spark, path, with_ids=False)
