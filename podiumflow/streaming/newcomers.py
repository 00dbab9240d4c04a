"""Matching results of unregistered athletes to their late-arriving registrations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from podiumflow.domain import BIO_TABLE, PROFILE_COLUMNS
from podiumflow.operators.joins import find_new_rows, salted_join
from podiumflow.sources.dataset import (
    CHANGE_TYPES,
    CHANGES,
    RESULT_MESSAGES,
    archived_topic,
    read_table,
    stream_table,
)
from podiumflow.sources.payloads import ENTRY_TYPES
from podiumflow.sources.topics import MESSAGE_ID_TYPES, ReadableTopic
from podiumflow.sources.versioned import BatchLog
from podiumflow.streaming.job import StreamJob, cached
from podiumflow.streaming.lookups import join_athletes, read_result_stream
from podiumflow.workspace import scratch_folder

_PROFILE_TYPES = dict.fromkeys(PROFILE_COLUMNS, "string")
_PENDING_RESULT_TYPES = MESSAGE_ID_TYPES | ENTRY_TYPES | {"arrived_at": "timestamp"}
_REGISTRATION_TYPES = {
    name: CHANGE_TYPES[name]
    for name in ("change_id", "athlete_id", "changed_at", *PROFILE_COLUMNS)
}
MATCH_TYPES = MESSAGE_ID_TYPES | {"change_id": "bigint"} | ENTRY_TYPES | _PROFILE_TYPES


class LateMatches:
    """Joins each unknown athlete's result to all their upserts up to `max_delay` after its arrival.

    A change can arrive arbitrarily late, so state is never evicted on either side. Both sides are
    partitioned into periods of length `max_delay`, and a batch is joined only to its own and
    adjacent periods. `max_delay` must therefore stay the same for a given `path`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_delay: dt.timedelta = dt.timedelta(days=30),
    ):
        partition_types = {"period": "bigint"}
        self._micros = max_delay // dt.timedelta(microseconds=1)
        self._waiting = BatchLog(
            spark, f"{path}/waiting", _PENDING_RESULT_TYPES | partition_types, "period"
        )
        self._registrations = BatchLog(
            spark,
            f"{path}/registrations",
            _REGISTRATION_TYPES | partition_types,
            "period",
        )
        self._matches = BatchLog(spark, f"{path}/matches", MATCH_TYPES)
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self, results: ReadableTopic, changes: DataFrame, bio: DataFrame
    ) -> StreamJob:
        """Join the result topic to the `changes` stream. Either stream may lag the other."""

        def match_batch(batch: DataFrame, batch_no: int) -> None:
            with cached(batch):
                unmatched_df = join_athletes(
                    batch, bio.select("athlete_id").distinct(), "anti"
                )
                self._store(unmatched_df, batch_no)
            self._matches.append_once(self._new_matches(batch_no), batch_no)

        upserts = changes.filter("change_kind = 'upsert'").select(*_REGISTRATION_TYPES)
        events = read_result_stream(results).unionByName(
            upserts, allowMissingColumns=True
        )
        return StreamJob.for_each_batch(
            events.dropna(subset="athlete_id"), match_batch, self._checkpoint
        )

    def read(self) -> DataFrame:
        """Return all matches found so far."""
        return self._matches.read()

    def _store(self, unmatched_df: DataFrame, batch_no: int) -> None:
        pending_results = unmatched_df.filter("change_id IS NULL").selectExpr(
            "*", self._period("arrived_at")
        )
        self._waiting.append_once(pending_results, batch_no)
        changes = unmatched_df.filter("change_id IS NOT NULL").selectExpr(
            "*", self._period("changed_at")
        )
        with cached(changes.distinct()) as deduped_df:
            existing_changes = self._registrations.read(
                before=batch_no, near=deduped_df
            )
            new_changes = find_new_rows(deduped_df, existing_changes, ["change_id"])
            self._registrations.append_once(new_changes, batch_no)

    def _period(self, timestamp_col: str) -> str:
        return f"unix_micros({timestamp_col}) DIV {self._micros} AS period"

    def _new_matches(self, batch_no: int) -> DataFrame:
        """Join the batch's results to all registrations, and its registrations to earlier results."""
        new_results = self._waiting.read_batch(batch_no)
        new_changes = self._registrations.read_batch(batch_no)
        changes = self._registrations.read(
            near=_replicate_to_period(new_results, "period + 1")
        )
        old_results = self._waiting.read(
            batch_no, near=_replicate_to_period(new_changes, "period - 1")
        )
        return self._within(new_results, changes).union(
            self._within(old_results, new_changes)
        )

    def _within(
        self, pending_results: DataFrame, registrations: DataFrame
    ) -> DataFrame:
        candidates = _replicate_to_period(registrations, "period - 1")
        delay_sql = "unix_micros(changed_at) - unix_micros(arrived_at)"
        return (
            salted_join(pending_results, candidates, ["athlete_id", "period"])
            .filter(f"{delay_sql} BETWEEN 0 AND {self._micros}")
            .select(*MATCH_TYPES)
        )


def _replicate_to_period(df: DataFrame, period_sql: str) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (period)", f"explode(array(period, {period_sql})) AS period"
    )


def stream_late_bio_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match results to athletes who register within 30 days after the result arrives."""
    matches = LateMatches(spark, scratch_folder(spark, "late-matches"))
    matches.follow(
        archived_topic(spark, data_dir, RESULT_MESSAGES),
        stream_table(spark, data_dir, CHANGES),
        read_table(spark, data_dir, BIO_TABLE),
    ).drain()
    return matches.read()
