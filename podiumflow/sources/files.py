"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from podiumflow.session import java_class


def _path(spark: SparkSession, path: str):
    return java_class(spark, "org.apache.hadoop.fs.Path")(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, with the scheme and host Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if matches is None:
        return []
    # Join the paths in the JVM so the number of Py4J calls does not grow with the listing.
    paths = java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    path_iter = java_class(
        spark, "org.apache.commons.collections4.IteratorUtils"
    ).getIterator(paths)
    return (
        java_class(spark, "org.apache.commons.lang3.StringUtils")
        .join(path_iter, "\r\n")
        .splitlines()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in `parent` that is deleted when the JVM exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move `source` to `target`, which must not exist. Atomic on HDFS and POSIX file systems."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(_path(spark, source), target_path):
        raise OSError(f"Could not move {source} to {target}.")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively. Use only on directories written by the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
