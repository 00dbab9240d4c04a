"""Helpers for processing Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes of text to process at a time, to limit each task's temporary memory use.
MAX_SLICE_BYTES = 2 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `MAX_SLICE_BYTES`, unless the session already sets a limit.

    With the 64 MB default, each task would hold several times that amount off-heap. The setting
    is not restored, because Spark reads it at execution time; it does not affect results.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, MAX_SLICE_BYTES)


def slices(sizes: np.ndarray, limit: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices whose total size exceeds `limit` by at most their last row."""
    if len(sizes):
        split_points = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
        )
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Group flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
