"""Replay a dataset's exports into landing folders, topics and tables so jobs can run on them.

Everything created here is stored in the run's scratch storage.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.functions.times import utc_date, utc_period_start
from podiumflow.operators.ordered import with_exclusive_running_sum
from podiumflow.session import (
    java_class,
    is_local_mode,
    shuffle_partitions,
    run_concurrently,
)
from podiumflow.sources.database import JdbcTable
from podiumflow.sources.dataset import CSV_LINES, read_table
from podiumflow.sources.lake import Lake
from podiumflow.sources.topics import (
    ARRIVAL_ORDER,
    MESSAGE_ID,
    FolderTopic,
    ReadableTopic,
)
from podiumflow.workspace import scratch_folder, shared_folder

# Spark config key for the JDBC URL of a database in which replays may create tables.
DATABASE_SETTING = "spark.podiumflow.scratchDatabase.url"
# Default split timestamp for replays that stop and restart a stream.
DEFAULT_BREAK = dt.datetime(2024, 7, 1, tzinfo=dt.UTC)

_embedded_urls: dict[str, str] = {}


def write_landing_files(
    lines: DataFrame, folder: str, lines_per_file: int | None = None
) -> None:
    """Write exported CSV lines to `folder/landed_on=/landed_us=/file_id=` as files with headers.

    Large files are split into chunks, each with the header, so no task processes a whole file.
    """
    if lines_per_file is None:
        target_lines = lines.count() // (4 * shuffle_partitions(lines.sparkSession))
        lines_per_file = min(max(target_lines, 5_000), 1_000_000)
    chunks = lines.select(
        utc_date("landed_at").alias("landed_on"),
        expr("unix_micros(landed_at) AS landed_us"),
        "file_id",
        expr(f"(line_no - 1) DIV {lines_per_file} AS piece"),
        "line_no",
        "line_text",
    )
    partition_cols = ["landed_on", "landed_us", "file_id", "piece"]
    headerless_chunks = chunks.filter("piece > 0").select("file_id", "piece").distinct()
    headers = (
        chunks.filter("line_no = 1").drop("piece").join(headerless_chunks, "file_id")
    )
    (
        chunks.unionByName(headers)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(folder)
    )


def restore_landing(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """Restore the CSV files of `tables` to a new landing folder, with one subfolder per table."""
    landing = scratch_folder(spark, "landing")
    lines = {table: read_table(spark, data_dir, CSV_LINES[table]) for table in tables}
    run_concurrently(
        spark,
        lambda table: write_landing_files(lines[table], f"{landing}/{table}"),
        tables,
    )
    return landing


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in scratch storage."""
    return Lake(spark, scratch_folder(spark, "lake"))


def create_scratch_topic(
    spark: SparkSession, batch_size: float = math.inf
) -> FolderTopic:
    """Create an empty topic sized so that `batch_size` messages produce one file per core."""
    per_core = max(batch_size / spark.sparkContext.defaultParallelism, 1)
    per_file = int(min(per_core, FolderTopic.messages_per_file))
    return FolderTopic(
        spark, scratch_folder(spark, "topic"), messages_per_file=per_file
    )


def limit_batch_size(topic: ReadableTopic, max_per_batch: int | None) -> ReadableTopic:
    """Return a rate-limited snapshot of `topic`, or `topic` itself if `max_per_batch` is None.

    The snapshot is written as small files and does not preserve message order.
    """
    if max_per_batch is None:
        return topic
    messages = topic.read()
    snapshot = create_scratch_topic(messages.sparkSession, max_per_batch)
    snapshot.deliver(messages)
    return dataclasses.replace(snapshot, max_per_batch=max_per_batch)


def create_backlog_topic(
    messages: DataFrame, max_per_batch: int, order: Sequence[str] = ARRIVAL_ORDER
) -> FolderTopic:
    """Create a topic that streams `messages` in `order`, at most `max_per_batch` per batch.

    Only the sort keys are sorted. They are split into ranges that are appended sequentially,
    each as exactly the files for one micro-batch.
    """
    topic = create_scratch_topic(messages.sparkSession, max_per_batch)
    n_files = max_per_batch // topic.messages_per_file
    sort_cols = list(dict.fromkeys([*order, *MESSAGE_ID]))
    sort_exprs = [
        f"unix_micros({name})" if name == "arrived_at" else name for name in sort_cols
    ]
    position = f"array({', '.join(sort_exprs)}) AS position"
    with_position = messages.selectExpr("*", position)
    sort_keys = messages.selectExpr("0 AS topic", *sort_cols, "1 AS one")
    numbered = with_exclusive_running_sum(
        sort_keys, ["topic"], sort_cols, "one", "number"
    )
    file_starts = numbered.filter(f"number % {topic.messages_per_file} = 0").selectExpr(
        position
    )
    bounds = sorted(bound for (bound,) in file_starts.collect())
    for start in range(0, len(bounds), n_files):
        batch_bounds = bounds[start : start + n_files]
        upper_bounds = bounds[start + n_files :][:1]
        in_range = with_position.filter(
            _boundary_predicate_sql(batch_bounds[0], ">=", order[0])
        )
        for end in upper_bounds:
            in_range = in_range.filter(_boundary_predicate_sql(end, "<", order[0]))
        lower_bounds = f"filter(array({', '.join(map(_array_sql, batch_bounds))}), cut -> cut <= position)"
        topic.deliver(
            in_range.repartitionById(
                len(batch_bounds), expr(f"size({lower_bounds}) - 1")
            )
        )
    return dataclasses.replace(topic, max_per_batch=max_per_batch)


def _array_sql(position: Sequence[int]) -> str:
    return f"array({', '.join(f'{number}L' for number in position)})"


def _boundary_predicate_sql(boundary: Sequence[int], op: str, leading_col: str) -> str:
    """Compare `position` with `boundary`, also bounding `leading_col` to enable file skipping."""
    leading_bound = (
        f"timestamp_micros({boundary[0]})"
        if leading_col == "arrived_at"
        else boundary[0]
    )
    return f"position {op} {_array_sql(boundary)} AND {leading_col} {op[0]}= {leading_bound}"


def create_batched_topic(messages: DataFrame, n_batches: int) -> FolderTopic:
    """Create a backlog topic that streams `messages` by arrival in up to `n_batches` even batches."""
    n_cores = messages.sparkSession.sparkContext.defaultParallelism
    per_core = max(math.ceil(messages.count() / (n_batches * n_cores)), 1)
    return create_backlog_topic(messages, per_core * n_cores)


def split_by_quarter(messages: DataFrame) -> Iterator[tuple[dt.datetime, DataFrame]]:
    """Yield (quarter start, messages) for each UTC arrival quarter, in chronological order."""
    quarters = (
        messages.select(utc_period_start("arrived_at", "quarter")).distinct().collect()
    )
    starts = sorted(dt.datetime.combine(day, dt.time(), dt.UTC) for (day,) in quarters)
    for start, end in zip(starts, [*starts[1:], None]):
        _, since_start = split_at(messages, start)
        yield start, split_at(since_start, end)[0] if end else since_start


def split_at(
    df: DataFrame, cutoff: dt.datetime, time_col: str = "arrived_at"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows before `cutoff` and rows at or after it. `time_col` must be non-null."""
    before_cutoff = f"{time_col} < TIMESTAMP '{cutoff.isoformat()}'"
    return df.filter(before_cutoff), df.filter(f"NOT {before_cutoff}")


def split_at_midpoint(
    df: DataFrame, time_col: str = "arrived_at"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` at the midpoint of its time range. `time_col` must be non-null."""
    midpoint = f"(min(unix_seconds({time_col})) + max(unix_seconds({time_col}))) DIV 2"
    (seconds,) = df.agg(expr(f"nvl({midpoint}, 0)")).first()
    return split_at(df, dt.datetime.fromtimestamp(seconds, dt.UTC), time_col)


def scratch_database_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL in `DATABASE_SETTING`, falling back to embedded Derby where possible.

    Spark ships with Derby, which needs no server but is only visible inside its own process.
    """
    url = spark.conf.get(DATABASE_SETTING, None)
    shared_dir = shared_folder(spark)
    if (
        url
        or not is_local_mode(spark)
        or urlparse(shared_dir).scheme not in ("", "file")
    ):
        return url
    if shared_dir not in _embedded_urls:
        folder = urlparse(scratch_folder(spark, "database")).path
        _embedded_urls[shared_dir] = _create_temp_derby(spark, folder)
    return _embedded_urls[shared_dir]


def _create_temp_derby(spark: SparkSession, folder: str) -> str:
    """Create a Derby database in `folder` and return its JDBC URL.

    Derby is configured through JVM system properties, which are restored after it starts.
    """
    url = f"jdbc:derby:{folder};create=true"
    settings = {
        "derby.stream.error.file": f"{folder}.log",
        "derby.system.durability": "test",
        "derby.storage.pageCacheSize": "4000",
    }
    properties = java_class(spark, "java.lang.System").getProperties()
    added = [
        name
        for name in settings
        if properties.putIfAbsent(name, settings[name]) is None
    ]
    try:
        java_class(spark, "java.sql.DriverManager").getConnection(url).close()
    finally:
        for name in added:
            properties.remove(name)
    return url


def scratch_table(spark: SparkSession, prefix: str) -> JdbcTable:
    """Return a handle to a uniquely named table in the scratch database, without creating it."""
    url = scratch_database_url(spark)
    if url is None:
        raise RuntimeError(
            f"Set {DATABASE_SETTING} to a database that all executors can reach."
        )
    # Spark stores text in Derby as CLOB, which Derby cannot compare.
    options = {"pushDownPredicate": "false"} if url.startswith("jdbc:derby:") else {}
    return JdbcTable(spark, url, f"{prefix}_{uuid.uuid4().hex[:12]}", options)
