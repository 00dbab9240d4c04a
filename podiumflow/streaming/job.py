"""Configured streaming queries that run indefinitely or until the available input is processed."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from podiumflow.session import is_local_mode
from podiumflow.sources.schemas import Types
from podiumflow.sources.versioned import BatchLog
from podiumflow.workspace import scratch_folder

BatchWriter = Callable[[DataFrame, int], None]
Transform = Callable[[DataFrame], DataFrame]

# For state that grows with message count rather than group count: RocksDB keeps it off-heap, and
# changelog checkpointing writes only each micro-batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = threading.Lock()


class StreamJob:
    """A streaming query with its sink and checkpoint location.

    Every run resumes from the checkpoint. `settings` apply only to this query and never override
    values already set on the session.
    """

    def __init__(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None,
    ):
        self._spark = spark
        self._writer = writer
        self._settings = dict(settings or {})
        if is_local_mode(spark):
            # Streaming partitions are not coalesced, so the default 200 would each keep a state store.
            cores = spark.sparkContext.defaultParallelism
            self._settings.setdefault("spark.sql.shuffle.partitions", str(cores))

    @classmethod
    def for_each_batch(
        cls,
        stream: DataFrame,
        write_batch: BatchWriter,
        checkpoint: str,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamJob:
        """Call `write_batch` with each micro-batch and its number. The last batch may be replayed."""
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        return cls(
            stream.sparkSession, writer.options(checkpointLocation=checkpoint), settings
        )

    @classmethod
    def to_log(
        cls, stream: DataFrame, transform: Transform, output: BatchLog, checkpoint: str
    ) -> StreamJob:
        """Cache each micro-batch, apply `transform` and append the result to `output` exactly once."""

        def append_batch(batch: DataFrame, batch_no: int) -> None:
            with cached(batch):
                output.append_once(transform(batch), batch_no)

        return cls.for_each_batch(stream, append_batch, checkpoint)

    @classmethod
    def to_parquet(
        cls,
        stream: DataFrame,
        path: str,
        checkpoint: str,
        partition_by: Sequence[str] = (),
    ) -> StreamJob:
        """Append the stream to a Parquet table, exactly once across failures and restarts."""
        writer = stream.writeStream.format("parquet").options(path=path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return cls(
            stream.sparkSession, writer.options(checkpointLocation=checkpoint), None
        )

    def start(self, interval: str = "1 second") -> StreamingQuery:
        """Run in the background until stopped, polling for new input at the given trigger interval."""
        return self._start(processingTime=interval)

    def drain(self) -> None:
        """Process all currently available input in as many micro-batches as needed, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger) -> StreamingQuery:
        # A streaming query copies the session configuration when it starts.
        with _START_LOCK, _temporary_conf_defaults(self._spark, self._settings):
            return self._writer.trigger(**trigger).start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch so the planner has its size statistics, and unpersist it on exit."""
    try:
        batch.persist().count()
        yield batch
    finally:
        batch.unpersist()


def materialize_stream(stream: DataFrame) -> DataFrame:
    """Write a stream's available rows to a new scratch table and return the table."""
    spark = stream.sparkSession
    path = scratch_folder(spark, "output")
    checkpoint = scratch_folder(spark, "checkpoint")
    StreamJob.to_parquet(stream, path, checkpoint).drain()
    return spark.read.schema(stream.schema).parquet(path)


def materialize_stream_batches(
    stream: DataFrame, transform: Transform, types: Types
) -> DataFrame:
    """Like `materialize_stream`, but apply `transform` per batch and keep the columns in `types`."""
    spark = stream.sparkSession
    output = BatchLog(spark, scratch_folder(spark, "output"), types)
    StreamJob.to_log(
        stream, transform, output, scratch_folder(spark, "checkpoint")
    ).drain()
    return output.read()
