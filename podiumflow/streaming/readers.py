"""Pass-through topic consumers: console output, rate-limited replay and archival to the lake."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import FEATURE_TYPES
from podiumflow.functions.times import utc_date
from podiumflow.session import shuffle_partitions
from podiumflow.sources.dataset import (
    FEATURE_MESSAGES,
    RESULT_MESSAGES,
    archived_topic,
    read_table,
)
from podiumflow.sources.payloads import decode_features
from podiumflow.sources.replay import (
    DEFAULT_BREAK,
    create_backlog_topic,
    limit_batch_size,
    create_scratch_lake,
    create_scratch_topic,
    split_at,
)
from podiumflow.sources.schemas import ddl
from podiumflow.sources.topics import (
    ARRIVAL_ORDER,
    MESSAGE_ID,
    MESSAGE_ID_TYPES,
    MESSAGE_TYPES,
    ReadableTopic,
)
from podiumflow.sources.versioned import BatchLog
from podiumflow.streaming.job import StreamJob
from podiumflow.workspace import scratch_folder


def print_features(topic: ReadableTopic, keep_in: BatchLog | None = None) -> None:
    """Read the feature topic from the earliest to the latest offset, printing 20 rows per batch.

    Avoids Spark's console sink, which collects each full batch to the driver to print a few rows.
    """

    def show_batch(batch: DataFrame, batch_no: int) -> None:
        if keep_in is not None:
            keep_in.append_once(batch, batch_no)
        print(f"Batch {batch_no}")
        batch.show(20, truncate=False)

    features = decode_features(topic.stream()).select(*FEATURE_TYPES)
    StreamJob.for_each_batch(
        features, show_batch, scratch_folder(features.sparkSession, "checkpoint")
    ).drain()


def archive_by_day(topic: ReadableTopic, path: str, checkpoint: str) -> StreamJob:
    """Append every raw message exactly once to a Parquet table partitioned by UTC arrival date.

    Topics are read in time order, so each task writes few partitions and no shuffle is needed.
    """
    messages = topic.stream().withColumn("arrival_day", utc_date("arrived_at"))
    return StreamJob.to_parquet(
        messages, path, checkpoint, partition_by=["arrival_day"]
    )


def read_feature_topic(
    spark: SparkSession, data_dir: str, max_per_batch: int | None = None
) -> DataFrame:
    """Drain the feature topic into typed rows, print them and stop."""
    topic = limit_batch_size(
        archived_topic(spark, data_dir, FEATURE_MESSAGES), max_per_batch
    )
    feature_log = BatchLog(spark, scratch_folder(spark, "features"), FEATURE_TYPES)
    print_features(topic, keep_in=feature_log)
    return feature_log.read()


def topic_replay_throttled(
    spark: SparkSession, data_dir: str, max_per_batch: int | None = None
) -> DataFrame:
    """Replay the result topic with a batch size limit, defaulting to one fifth of its messages.

    Returns the number of the batch that delivered each message.
    """
    messages = read_table(spark, data_dir, RESULT_MESSAGES)
    max_per_batch = max_per_batch or max(math.ceil(messages.count() / 5), 1)
    topic = create_backlog_topic(
        messages, max_per_batch, order=["msg_offset", "msg_partition"]
    )
    types = MESSAGE_ID_TYPES | {"batch_no": "bigint"}
    offset_log = BatchLog(spark, scratch_folder(spark, "receipts"), types)

    def record_offsets(batch: DataFrame, batch_no: int) -> None:
        offset_log.append_once(
            batch.selectExpr("*", f"{batch_no}L AS batch_no"), batch_no
        )

    offsets = topic.stream().select(*MESSAGE_ID)
    StreamJob.for_each_batch(
        offsets, record_offsets, scratch_folder(spark, "checkpoint")
    ).drain()
    return offset_log.read()


def topic_to_bronze(
    spark: SparkSession, data_dir: str, stop_at: dt.datetime = DEFAULT_BREAK
) -> DataFrame:
    """Archive the result topic by day across a restart, and summarise the archive."""
    topic = create_scratch_topic(spark)
    path = create_scratch_lake(spark).path("bronze", RESULT_MESSAGES)
    job = archive_by_day(topic, path, scratch_folder(spark, "checkpoint"))
    for messages in split_at(read_table(spark, data_dir, RESULT_MESSAGES), stop_at):
        topic.deliver(
            messages.repartitionByRange(shuffle_partitions(spark), *ARRIVAL_ORDER)
        )
        job.drain()
    archive = spark.read.schema(ddl(MESSAGE_TYPES | {"arrival_day": "date"})).parquet(
        path
    )
    return archive.groupBy("arrival_day", "msg_partition").agg(
        expr("count(*) AS n_messages"),
        expr("min(msg_offset) AS min_offset"),
        expr("max(msg_offset) AS max_offset"),
        expr("sum(nvl(length(msg_value), 0)) AS value_bytes"),
    )
