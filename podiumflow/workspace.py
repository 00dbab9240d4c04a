"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from podiumflow.session import is_local_mode
from podiumflow.sources import files

_run_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="podiumflow-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's temporary folder, which is removed when the run ends."""
    shared_dir = shared_folder(spark)
    if shared_dir not in _run_folders:
        _run_folders[shared_dir] = files.make_temp_folder(
            spark, shared_dir, "podiumflow"
        )
    return f"{_run_folders[shared_dir]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to scratch storage and read it back, truncating its lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate
    size statistics, which Spark uses to decide whether to broadcast a join side.
    """
    return _write_and_read_back(
        df, scratch_folder(df.sparkSession, label), partition_by
    )


class IterationMaterializer:
    """Truncates lineage in a loop like `materialize`, but keeps only the latest iteration on disk."""

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and delete the previous iteration, whose DataFrame becomes unreadable."""
        previous_path, self._path = self._path, scratch_folder(
            df.sparkSession, self._label
        )
        materialized = _write_and_read_back(df, self._path)
        if previous_path:
            files.remove(df.sparkSession, previous_path)
        return materialized


def _write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
