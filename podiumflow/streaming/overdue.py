"""Detecting late or missing results by comparing start lists with the result topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_micros

from podiumflow.sources.dataset import (
    RESULT_MESSAGES,
    START_LISTS,
    archived_topic,
    stream_table,
)
from podiumflow.sources.topics import ReadableTopic
from podiumflow.sources.versioned import KeyedTable, VersionedTable, id_ranges
from podiumflow.streaming.job import StreamJob, cached
from podiumflow.streaming.lookups import read_result_stream
from podiumflow.workspace import scratch_folder

_STARTER_KEY = ["contest_id", "athlete_id"]
_STARTER_TYPES = dict.fromkeys(_STARTER_KEY, "bigint") | {
    "entry": "struct<entry_id: bigint, scratched: boolean, starts_at: timestamp>",
    "first_arrived_at": "timestamp",
}


class OverdueResults:
    """Tracks starters whose first result did not arrive within `grace_period` after their start.

    The current time is the topic's latest message timestamp, so consumer lag makes no result
    overdue. Each starter's latest entry and first result are retained indefinitely, since either
    stream may lag by any amount. A batch reads only the state partitions for its own contests.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grace_period: dt.timedelta = dt.timedelta(days=1),
    ):
        self._grace = grace_period // dt.timedelta(microseconds=1)
        self._starters = KeyedTable(
            spark,
            f"{path}/starters",
            _STARTER_TYPES,
            _STARTER_KEY,
            partition=id_ranges("contest_id"),
        )
        self._clock = VersionedTable(spark, f"{path}/clock", {"now": "bigint"})
        self._checkpoint = f"{path}/checkpoint"

    def follow(self, entries: DataFrame, results: ReadableTopic) -> StreamJob:
        """Update starter state from each micro-batch of the `entries` stream and the result topic."""
        merge_aggs = [
            expr("max(entry) AS entry"),
            expr("min(first_arrived_at) first_arrived_at"),
        ]

        def update_state(batch: DataFrame, batch_no: int) -> None:
            latest_arrival = expr("max(unix_micros(first_arrived_at)) AS now")
            with cached(
                batch.groupBy(*_STARTER_KEY).agg(*merge_aggs, latest_arrival)
            ) as updates:
                keyed_updates = updates.dropna(subset=_STARTER_KEY).drop("now")
                combined_df = keyed_updates.unionByName(
                    self._starters.read(before=batch_no, only=keyed_updates)
                )
                self._starters.upsert(
                    combined_df.groupBy(*_STARTER_KEY).agg(*merge_aggs), batch_no
                )
                timestamps = updates.select("now").union(
                    self._clock.read(before=batch_no)
                )
                self._clock.replace(timestamps.selectExpr("max(now) AS now"), batch_no)

        entry_events = entries.selectExpr(
            *_STARTER_KEY, "struct(entry_id, scratched, starts_at) AS entry"
        )
        result_events = read_result_stream(results, _STARTER_KEY).selectExpr(
            *_STARTER_KEY, "arrived_at AS first_arrived_at"
        )
        events = entry_events.unionByName(result_events, allowMissingColumns=True)
        return StreamJob.for_each_batch(events, update_state, self._checkpoint)

    def read(self) -> DataFrame:
        """Return overdue starters with their result's due time and arrival time, if any."""
        (now_us,) = self._clock.read().selectExpr("max(now)").first()
        due_us = expr(f"unix_micros(entry.starts_at) + {self._grace}")
        return (
            self._starters.read()
            .filter(~col("entry.scratched") & (due_us < lit(now_us).cast("bigint")))
            .select(
                *_STARTER_KEY,
                timestamp_micros(due_us).alias("due_at"),
                "first_arrived_at",
            )
            .filter("first_arrived_at IS NULL OR first_arrived_at > due_at")
        )


def stream_overdue_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the starters whose result has not reached the topic a day after the start."""
    overdue = OverdueResults(spark, scratch_folder(spark, "overdue"))
    results = archived_topic(spark, data_dir, RESULT_MESSAGES)
    overdue.follow(stream_table(spark, data_dir, START_LISTS), results).drain()
    return overdue.read()
