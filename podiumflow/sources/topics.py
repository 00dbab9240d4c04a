"""Kafka-backed and file-backed message topics that expose the same five-column schema."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from podiumflow.sources import files
from podiumflow.sources.schemas import ddl

MESSAGE_ID_TYPES = {"msg_partition": "int", "msg_offset": "bigint"}
MESSAGE_TYPES = MESSAGE_ID_TYPES | {
    "arrived_at": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
MESSAGE_ID = tuple(MESSAGE_ID_TYPES)
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_ID)


class ReadableTopic(Protocol):
    """A source of messages with the `MESSAGE_TYPES` schema."""

    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, skipping lost offsets."""


class Topic(ReadableTopic, Protocol):
    """A readable and writable topic."""

    def publish(self, messages: DataFrame) -> None:
        """Append (`key`, `value`) messages with at-least-once delivery."""


def sasl_plain(
    username: str, password: str, protocol: str = "SASL_SSL"
) -> dict[str, str]:
    """Build the Kafka client settings for SASL/PLAIN authentication."""
    user, secret = (re.sub(r'(["\\])', r"\\\1", text) for text in (username, password))
    module = "org.apache.kafka.common.security.plain.PlainLoginModule"
    return {
        "security.protocol": protocol,
        "sasl.mechanism": "PLAIN",
        "sasl.jaas.config": f'{module} required username="{user}" password="{secret}";',
    }


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `client` holds Kafka client settings such as `bootstrap.servers` and those from `sasl_plain`.
    `max_per_batch` limits the number of messages per micro-batch.
    """

    spark: SparkSession
    name: str
    client: Mapping[str, str] = field(repr=False)
    max_per_batch: int | None = 10_000_000

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream
        if self.max_per_batch is not None:
            reader = reader.option("maxOffsetsPerTrigger", self.max_per_batch)
        return self._load(reader)

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select("key", "value").write.format("kafka").mode("append")
        writer.options(**self._client_options(), topic=self.name).save()

    def _client_options(self) -> dict[str, str]:
        return {f"kafka.{name}": value for name, value in self.client.items()}

    def _load(self, reader) -> DataFrame:
        records = reader.format("kafka").load(
            **self._client_options(),
            # By default, Spark would decode each Kafka partition in a single task.
            minPartitions=self.spark.sparkContext.defaultParallelism,
            subscribe=self.name,
            startingOffsets="earliest",
            failOnDataLoss="false",
        )
        return records.select("partition", "offset", "timestamp", "key", "value").toDF(
            *MESSAGE_TYPES
        )


@dataclass(frozen=True)
class ArchivedTopic:
    """A read-only topic of Parquet files of any size and order, streamed without a rate limit."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return self.spark.read.schema(ddl(MESSAGE_TYPES)).parquet(self.path)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(ddl(MESSAGE_TYPES)).parquet(self.path)


@dataclass(frozen=True)
class FolderTopic:
    """A brokerless topic backed by Parquet files in a shared folder, with one writer at a time.

    Each file holds at most `messages_per_file` messages, so a stream enforces `max_per_batch` by
    limiting the files per trigger, reading the oldest first.
    """

    spark: SparkSession
    path: str
    max_per_batch: int | None = None
    messages_per_file: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            self.max_per_batch is not None
            and self.max_per_batch < self.messages_per_file
        ):
            raise ValueError("max_per_batch must be at least messages_per_file.")
        files.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream
        if self.max_per_batch is not None:
            n_files = self.max_per_batch // self.messages_per_file
            reader = reader.option("maxFilesPerTrigger", n_files)
        return self._load(reader)

    def publish(self, messages: DataFrame) -> None:
        # Each task acts as a topic partition. The low 33 bits of a row's id are its index within
        # the task, and each delivery reserves the next block of 2^33 offsets.
        block_size = 1 << 33
        offset = f"{self._n_deliveries() * block_size}L + (monotonically_increasing_id() & {block_size - 1})"
        self.deliver(
            messages.selectExpr(
                "spark_partition_id() AS msg_partition",
                f"{offset} AS msg_offset",
                "current_timestamp() AS arrived_at",
                "binary(key) AS msg_key",
                "binary(value) AS msg_value",
            )
        )

    def deliver(self, messages: DataFrame) -> None:
        """Append messages that already have the `MESSAGE_TYPES` schema.

        Files are written to a hidden staging folder, which is renamed to expose them all at once.
        """
        staging_dir = f"{self.path}/_incoming-{uuid.uuid4().hex}"
        writer = messages.select(*MESSAGE_TYPES).write
        writer.option("maxRecordsPerFile", self.messages_per_file).parquet(staging_dir)
        files.rename(
            self.spark, staging_dir, f"{self.path}/delivery-{self._n_deliveries():09d}"
        )

    def _n_deliveries(self) -> int:
        paths = files.glob(self.spark, f"{self.path}/delivery-*")
        return max((int(path.rpartition("-")[2]) + 1 for path in paths), default=0)

    def _load(self, reader) -> DataFrame:
        return reader.schema(ddl(MESSAGE_TYPES)).parquet(
            self.path, recursiveFileLookup=True
        )
