"""Spark session defaults and helpers for query planning and concurrent execution."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Outcome = TypeVar("Outcome")

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Micro-batches rebuild their plans; recording a call site per column makes that much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JVM case mapping also handles Unicode and avoids the seconds ICU takes to load its tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Unlike INT96, these timestamps carry statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "podiumflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULTS`, overridden by `settings`.

    The defaults only affect performance; job output does not depend on them.
    """
    config = {**DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, n_rows: float, rows_per_task: int) -> int:
    """Return the task count needed to use every core with at most `rows_per_task` rows per task.

    Spark sizes tasks by compressed input size, which is a poor estimate of memory usage.
    """
    return max(math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


def run_concurrently(
    spark: SparkSession, func: Callable[[str], Outcome], tables: Sequence[str]
) -> dict[str, Outcome]:
    """Run `func` on each table concurrently, so small tables do not leave cores idle.

    Returns the results by table name. Any exception is raised after all calls have finished.
    """
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in tables
        }
    return {name: future.result() for name, future in futures.items()}


def java_class(spark: SparkSession, name: str):
    """Look up a JVM class, for file system and JDBC calls that PySpark does not wrap."""
    return getattr(spark._jvm, name)
