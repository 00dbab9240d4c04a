"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    first,
    format_string,
    lit,
    pmod,
)

from podiumflow.llm.batches import configure_arrow_batch_size
from podiumflow.llm.components import connected_components
from podiumflow.llm.corpus import (
    document_key,
    read_documents,
    row_struct,
    text_or_empty,
)
from podiumflow.llm.gray_index import GrayIndex
from podiumflow.operators.joins import salted_join
from podiumflow.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Average number of fingerprints per shard. Each bucket contributes at most `MAX_BUCKET_SIZE`.
SHARD_SIZE = 512
MAX_BUCKET_SIZE = 1 << 16
_BITS = 64
_SEED = 42
_SHINGLES_PER_BLOCK = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a long: the bits set in more than half of the XXH64 shingle hashes.

    Only ASCII letters are lowercased. Text with fewer than `shingle_words` words forms a single
    shingle. Null text and text with no words have fingerprint zero.
    """

    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [_simhash(t.as_py() or b"", shingle_words) for t in texts], pa.int64()
            )

    return arrow_udf(hash_batches, "long")(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while block := b"".join(islice(hashes, _SHINGLES_PER_BLOCK)):
        bits = np.unpackbits(np.frombuffer(block, np.uint8)).reshape(-1, _BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) that transitively connect fingerprints within `max_distance` bits.

    `fingerprints` must be a materialized table of distinct `fingerprint` values. Each shard is
    searched with its own `GrayIndex` and emits one edge per group member instead of all pairs.
    """

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        members = np.unique(shard["fingerprint"].to_numpy())
        representatives = members[GrayIndex(members).groups(max_distance)]
        has_edge = representatives != members
        return pa.table({"a": members[has_edge], "b": representatives[has_edge]})

    n_shards = math.ceil((max_distance + 1) * fingerprints.count() / SHARD_SIZE) or 1
    return (
        _assign_buckets(fingerprints, max_distance, bucket_limit)
        .select("fingerprint", pmod("bucket", lit(n_shards)).alias("shard"))
        .groupBy("shard")
        .applyInArrow(find_shard_edges, "a long, b long")
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, limit: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most `limit` so each near-duplicate pair shares one.

    With the bits split into `max_distance + 1` blocks, near duplicates match exactly on at least
    one block. Oversized buckets are split again on blocks of their remaining bits. This preserves
    every pair and terminates quickly: a bucket with n bits left holds at most 2 ** n fingerprints.
    """
    if max_distance < 0 or limit < 2**max_distance:
        raise ValueError(
            f"Buckets of {limit} cannot serve a distance of {max_distance} bits."
        )
    pending, masks, assignments = (
        fingerprints.selectExpr("fingerprint", "0L AS mask"),
        [0],
        [],
    )
    while masks:
        map_entries_sql = ", ".join(
            f"{mask}L, {_refine_masks_sql(mask, max_distance + 1)}" for mask in masks
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(map({map_entries_sql})[mask]) AS mask"
        )
        bucketed = bucketed.withColumn(
            "bucket", expr("xxhash64(mask, fingerprint & mask)")
        )
        bucket_sizes = bucketed.groupBy("bucket", "mask").count()
        oversized_buckets = materialize(
            bucket_sizes.filter(col("count") > limit), "crowded"
        )
        masks = [
            mask for (mask,) in oversized_buckets.select("mask").distinct().collect()
        ]
        if masks:
            pending = salted_join(
                bucketed, oversized_buckets.select("bucket"), ["bucket"], "semi"
            )
            pending = materialize(pending, "crowds")
            bucketed = salted_join(
                bucketed, oversized_buckets.select("bucket"), ["bucket"], "anti"
            )
        assignments.append(bucketed)
    return reduce(DataFrame.unionByName, assignments)


def _refine_masks_sql(mask: int, n_blocks: int) -> str:
    """Return a SQL array expression of `mask` ORed with each block of its unset bits."""
    unset_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    refined_masks = (
        mask % 2**_BITS | sum(unset_bits[block::n_blocks]) for block in range(n_blocks)
    )
    signed_masks = np.fromiter(refined_masks, np.uint64).view(np.int64)
    return f"array({', '.join(f'{value}L' for value in signed_masks)})"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, hexadecimal `fingerprint` and `component_id`.

    Groups are the connected components formed by fingerprints within `max_distance` bits. The
    component id is the smallest document id, or null if all ids are null. Null text and text with
    no words have fingerprint zero and are grouped as usual. Each row is grouped by its own text,
    even if its id is duplicated. Long texts are hashed in full, block by block. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    components = _assign_components(fingerprints, max_distance)
    component_ids = components.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    component_lookup = salted_join(
        components.select("fingerprint", "root"), component_ids, ["root"]
    )
    return salted_join(
        fingerprints.select("key.doc_id", "fingerprint"),
        component_lookup,
        ["fingerprint"],
    ).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id in each group from `group_near_duplicates`.

    Null ids sort last and ties are broken by text hash. If both are equal, one row is kept.
    """
    components = _assign_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    keys_to_keep = (
        components.groupBy("root")
        .agg(F.min("key").alias("key"))
        .selectExpr("key", "true stays")
    )
    # One aggregation both matches the keys to keep and deduplicates rows, so text is shuffled once.
    return (
        docs.select(document_key(), row_struct())
        .unionByName(keys_to_keep, allowMissingColumns=True)
        .groupBy("key")
        .agg(first("row", ignorenulls=True).alias("row"), F.max("stays").alias("stays"))
        .filter("stays")
        .select("row.*")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    return materialize(docs.select(document_key(), fingerprint), "simhashes")


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `key` and its component's `root`."""
    # Partial aggregation merges exact duplicates before the shuffle, so they can't skew the search.
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")), "distinct"
    )
    roots = connected_components(
        find_near_duplicate_edges(deduplicated, max_distance)
    ).toDF("fingerprint", "root")
    components = deduplicated.join(roots, "fingerprint", "left")
    return materialize(
        components.withColumn("root", coalesce("root", "fingerprint")), "rooted"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return group_near_duplicates(read_documents(spark, data_dir))
