"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to its own folder and is committed once Spark creates the `_SUCCESS` marker there.
Failed and repeated writes therefore leave the table unchanged, so micro-batches can be replayed
and loads rerun safely. Each table supports one writer at a time, with increasing version numbers.
A writer deletes obsolete folders, but only those that it wrote itself.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.operators.joins import null_safe_join
from podiumflow.operators.ordered import latest_per_key
from podiumflow.sources import files
from podiumflow.sources.schemas import Types, ddl, empty_table

# Some clusters disable the `_SUCCESS` marker, which would make every write look uncommitted.
_WRITES_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Partition ids are taken modulo this value, which bounds the folder count regardless of the keys.
MAX_PARTITIONS = 1024


def id_ranges(column: str, width: int = 1 << 16) -> str:
    """Build a SQL expression that range-partitions an id column.

    Ids increase over time, so each batch touches few partitions.
    """
    return f"({column}) DIV {width}"


class _VersionedStore:
    def __init__(self, spark: SparkSession, path: str, types: Types):
        self.spark = spark
        self.path = path
        self.types = types
        self._own_versions: set[int] = set()

    def versions(self, before: float = math.inf) -> list[int]:
        """List the retained, committed versions below `before` in ascending order."""
        markers = files.glob(self.spark, f"{self.path}/version-*/_SUCCESS")
        committed = (
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(version for version in committed if version < before)

    def holds(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        return version <= max(self.versions(), default=-1)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version:09d}"

    def _write(
        self, df: DataFrame, version: int, partition_by: str | None = None
    ) -> None:
        writer = df.write.option(_WRITES_MARKER, True)
        writer.parquet(
            self._folder(version), mode="overwrite", partitionBy=partition_by
        )
        self._own_versions.add(version)

    def _keep_only(self, versions: Iterable[int]) -> None:
        for version in self._own_versions - set(versions):
            files.remove(self.spark, self._folder(version))
            self._own_versions.remove(version)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.types)
        return self.spark.read.schema(ddl(self.types)).parquet(*folders)


def _drain_batch(df: DataFrame) -> None:
    """Run an already stored batch through the noop sink so a stateful stream commits its state."""
    df.write.format("noop").mode("append").save()


class VersionedTable(_VersionedStore):
    """A table that each write fully replaces. Retains the latest `keep` versions (all if None)."""

    def __init__(
        self, spark: SparkSession, path: str, types: Types, keep: int | None = 3
    ):
        super().__init__(spark, path, types)
        self._keep = keep

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write `df` as `version`, which defaults to the next version number."""
        committed = self.versions()
        latest_version = max(committed, default=-1)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return _drain_batch(df)
        self._write(df.selectExpr(*self.types), version)
        if self._keep:
            self._keep_only([*committed, version][-self._keep :])

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the latest version below `before`, or an empty DataFrame if there is none."""
        return self._read(
            [self._folder(version) for version in self.versions(before)[-1:]]
        )


class _Segment(NamedTuple):
    """A folder within a `version` that holds one partition's rows for batches `first` to `last`."""

    version: int
    partition: int
    first: int
    last: int


class BatchLog(_VersionedStore):
    """An append-only table with tiered compaction.

    `partition` is an integer SQL expression that lets reads prune to the partitions a batch
    touches. Once a partition has `compact_every` segments, the next write also compacts them,
    skipping old segments that span more batches than all later ones combined. Each row is thus
    rewritten a logarithmic number of times. `combine` reduces related rows, such as partial sums,
    on every read and compaction; related rows must be in the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Types,
        partition: str | None = None,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        compact_every: int = 16,
    ):
        super().__init__(spark, path, types)
        self._is_partitioned = partition is not None
        self._partition = f"int(pmod(nvl({partition or 0}, 0), {MAX_PARTITIONS}))"
        self._combine = combine
        self._compact_every = compact_every

    def append_once(self, df: DataFrame, batch_no: int) -> None:
        """Append a batch unless it has already been committed."""
        if self.holds(batch_no):
            return _drain_batch(df)
        segments = self._pieces()
        partition_groups = _get_active_segments(segments)
        output = self._labelled(df, str(batch_no), batch_no)
        to_compact = [
            _select_segments_to_compact(group)
            for group in partition_groups
            if len(group) >= self._compact_every
        ]
        if to_compact:
            map_entries = ", ".join(
                f"{tier[0].partition}, {tier[0].first}" for tier in to_compact
            )
            compacted = self._read_pieces(
                segment for tier in to_compact for segment in tier
            )
            first_batch_sql = f"map({map_entries})[{self._partition}]"
            output = output.union(
                self._labelled(compacted, first_batch_sql, batch_no - 1)
            )
        if to_compact or self._is_partitioned:
            output = output.hint("rebalance", "piece")
        self._write(output, batch_no, "piece")

        # Retain the segments just compacted until the next write, as readers may still use them.
        in_use = {segment for group in partition_groups for segment in group}
        for segment in set(segments) - in_use:
            if segment.version in self._own_versions:
                files.remove(self.spark, self._piece_folder(segment))
        self._keep_only([batch_no, *(segment.version for segment in in_use)])

    def read(
        self,
        before: float = math.inf,
        near: DataFrame | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the batches below `before`, pruned to the partitions that `near` touches if given.

        `before` is meant for replaying the last batch, as earlier ones may have been compacted.
        `narrow` filters rows before `combine` runs, and must keep or drop related rows
        together.
        """
        segments = self._pieces()
        selected = [segment for segment in segments if segment.last < before]
        required = {
            (segment.partition, segment.first)
            for segment in segments
            if segment.first < before
        }
        if required != {(segment.partition, segment.first) for segment in selected}:
            raise LookupError(
                f"The batches before {before} have been merged with later ones."
            )
        if near is not None and selected and self._is_partitioned:
            partitions = {
                partition
                for (partition,) in near.selectExpr(self._partition)
                .distinct()
                .collect()
            }
            selected = [
                segment for segment in selected if segment.partition in partitions
            ]
        return self._read_pieces(
            (segment for group in _get_active_segments(selected) for segment in group),
            narrow,
        )

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read a single uncompacted batch. The latest batch is always uncompacted."""
        return self._read(
            [
                self._piece_folder(s)
                for s in self._pieces()
                if s.first == s.version == batch_no
            ]
        )

    def _labelled(
        self, df: DataFrame, first_batch_sql: str, last_batch: int
    ) -> DataFrame:
        segment_sql = f"concat_ws('_', {self._partition}, {first_batch_sql}, {last_batch}) AS piece"
        return df.selectExpr(*self.types, segment_sql)

    def _pieces(self) -> list[_Segment]:
        committed = set(self.versions())
        paths = files.glob(self.spark, f"{self.path}/version-*/piece=*")
        parsed = (
            re.search(r"(\d+)/piece=(\d+)_(\d+)_(\d+)$", path).groups()
            for path in paths
        )
        segments = (_Segment(*map(int, fields)) for fields in parsed)
        return [segment for segment in segments if segment.version in committed]

    def _piece_folder(self, segment: _Segment) -> str:
        return f"{self._folder(segment.version)}/piece={segment.partition}_{segment.first}_{segment.last}"

    def _read_pieces(
        self,
        segments: Iterable[_Segment],
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        return self._combine(
            narrow(self._read([self._piece_folder(segment) for segment in segments]))
        )


def _get_active_segments(segments: Iterable[_Segment]) -> list[list[_Segment]]:
    """Return the segments not superseded by compaction, grouped by partition, oldest first."""
    by_partition = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: (segment.first, -segment.last)):
        active = by_partition[segment.partition]
        if not active or segment.first > active[-1].last:
            active.append(segment)
    return list(by_partition.values())


def _select_segments_to_compact(segments: Sequence[_Segment]) -> Sequence[_Segment]:
    """Select the trailing segments of a partition for compaction.

    Starts with the last two and extends backwards while the preceding segment spans no more
    batches than all later ones combined.
    """
    start = max(len(segments) - 2, 0)
    end = segments[-1].last
    while (
        start
        and segments[start - 1].last - segments[start - 1].first
        < end - segments[start - 1].last
    ):
        start -= 1
    return segments[start:]


def create_totals_log(
    spark: SparkSession,
    path: str,
    key_types: Types,
    sum_types: Types,
    partition: str | None = None,
) -> BatchLog:
    """Create a log of running totals per key, where each batch appends only its partial sums."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_types).agg(
            *(expr(f"sum({name}) AS {name}") for name in sum_types)
        )

    return BatchLog(spark, path, {**key_types, **sum_types}, partition, sum_by_key)


class KeyedTable:
    """A merge-on-read upsert table with one row per `keys`, using null-safe key equality.

    Each upsert writes only its own rows. Reads return the latest row per key, by `order` if given
    and then by batch. `partition` works as in `BatchLog` and must be derived from the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Types,
        keys: Sequence[str],
        order: Sequence[str] = (),
        partition: str | None = None,
        compact_every: int = 16,
    ):
        def get_latest_rows(df: DataFrame) -> DataFrame:
            # A key's rows are in different files, so a pre-shuffle sort would not remove any.
            return latest_per_key(df.repartition(*keys), keys, [*order, "_batch_no"])

        self._keys = keys
        log_types = {**types, "_batch_no": "bigint"}
        self._upserts = BatchLog(
            spark,
            f"{path}/upserts",
            log_types,
            partition,
            get_latest_rows,
            compact_every,
        )

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Upsert the rows of `df` unless this batch has already been committed."""
        self._upserts.append_once(
            df.withColumn("_batch_no", expr(f"{batch_no}L")), batch_no
        )

    def read(
        self, before: float = math.inf, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table state produced by the batches below `before`.

        If given, `only` filters the result with a semi join on whichever key columns it contains.
        """
        if only is None:
            return self._upserts.read(before).drop("_batch_no")
        join_keys = [key for key in self._keys if key in only.columns]
        key_values = only.select(*join_keys).distinct()
        return self._upserts.read(
            before,
            near=only,
            narrow=lambda df: null_safe_join(df, key_values, join_keys, "semi"),
        ).drop("_batch_no")

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read the rows written by a single uncompacted upsert, such as the latest one."""
        return self._upserts.read_batch(batch_no).drop("_batch_no")
