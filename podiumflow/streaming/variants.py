"""Variants of the feature service's running means.

These variants warm-start from stored history, join to a changing athlete table, deduplicate
results or apply retractions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import (
    BIO_TABLE,
    BODY_MEANS,
    COUNTED_FEATURE_TYPES,
    GROUP_KEYS,
    GROUP_TYPES,
    MEAN_TYPES,
    RESULTS_TABLE,
)
from podiumflow.operators.cleaning import clean_text
from podiumflow.operators.joins import null_safe_join, find_new_rows
from podiumflow.plans.athlete_history import AthleteTable
from podiumflow.plans.measures import aggregate_stream_totals
from podiumflow.plans.silver import RESULT_GROUP, Silver, silver_profiles
from podiumflow.sources.dataset import (
    CHANGES,
    RESULT_MESSAGES,
    archived_topic,
    read_table,
)
from podiumflow.sources.payloads import ENTRY, ENTRY_TYPES, decode_results
from podiumflow.sources.replay import (
    split_by_quarter,
    split_at_midpoint,
    create_scratch_topic,
    split_at,
)
from podiumflow.sources.topics import ReadableTopic
from podiumflow.sources.versioned import (
    BatchLog,
    VersionedTable,
    id_ranges,
    create_totals_log,
)
from podiumflow.streaming.job import StreamJob, cached
from podiumflow.streaming.lookups import (
    build_totals,
    read_result_stream,
    prefilter_athletes,
)
from podiumflow.streaming.standing import KEYED_ARRIVAL_TYPES, LatestResults
from podiumflow.workspace import scratch_folder

_RESULT_TYPES = {
    "result_id": "bigint",
    "athlete_id": "bigint",
    **dict.fromkeys(RESULT_GROUP, "string"),
}


class RunningTotals:
    """Running means stored as totals. Version 0 holds the history; version n + 1 adds batch n."""

    def __init__(self, spark: SparkSession, path: str):
        types = GROUP_TYPES | BODY_MEANS.total_types | {"n_history": "bigint"}
        self._totals = VersionedTable(spark, f"{path}/totals", types)
        self._seen = BatchLog(
            spark, f"{path}/seen", _RESULT_TYPES, id_ranges("result_id")
        )
        self._checkpoint = f"{path}/checkpoint"

    def start_from(self, history_totals: DataFrame) -> None:
        """Initialize the state from historical group totals, unless a version already exists."""
        if not self._totals.versions():
            self._totals.replace(
                history_totals.selectExpr("*", "n_rows AS n_history"), version=0
            )

    def follow(
        self, results: ReadableTopic, get_current_bio: Callable[[], DataFrame]
    ) -> StreamJob:
        """Return a job that joins each micro-batch to `get_current_bio()` and updates the totals."""

        def process_batch(entries: DataFrame, batch_id: int) -> None:
            with build_totals(entries, get_current_bio()) as batch_totals:
                self._add(batch_totals.drop("last_arrived_at"), batch_id)

        return StreamJob.for_each_batch(
            read_result_stream(results), process_batch, self._checkpoint
        )

    def follow_by_lake_rules(
        self, results: ReadableTopic, silver_bio: DataFrame
    ) -> StreamJob:
        """Return a job that updates the totals using the lake's cleaning and deduplication rules.

        Duplicates must be dropped however late they arrive, so every distinct result is stored.
        Each batch is deduplicated map-side before any shuffle and reads only the ID ranges it touches.
        """
        fields = list(_RESULT_TYPES)
        entries = (
            read_result_stream(results, fields)
            .select(*fields)
            .dropna(subset="athlete_id")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df.distinct()) as deduplicated:
                seen = self._seen.read(before=batch_id, near=deduplicated)
                self._seen.append_once(
                    find_new_rows(deduplicated, seen, fields), batch_id
                )
            new_rows = self._seen.read_batch(batch_id)
            self._add(
                Silver(
                    new_rows, prefilter_athletes(silver_bio, new_rows)
                ).gold_totals(),
                batch_id,
            )

        return StreamJob.for_each_batch(
            clean_text(entries), process_batch, self._checkpoint
        )

    def read(self) -> DataFrame:
        """Return the features with total, historical and live row counts."""
        n_live = expr("n_rows - n_history AS n_live")
        return self._totals.read().select(
            *GROUP_KEYS, "n_rows", "n_history", n_live, *BODY_MEANS.means()
        )

    def _add(self, batch_totals: DataFrame, batch_id: int) -> None:
        totals = (
            batch_totals.selectExpr("*", "0L AS n_history")
            .unionByName(self._totals.read(before=batch_id + 1))
            .groupBy(*GROUP_KEYS)
            .agg(*BODY_MEANS.merged(), expr("sum(n_history) AS n_history"))
        )
        self._totals.replace(totals, batch_id + 1)


class CorrectedFeatures:
    """Running means over only the latest message per key.

    Retractions apply to entry counts, never to sums of measures. Integers cancel exactly, so a
    superseded message leaves no floating-point error or NaN in the state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._standing = LatestResults(spark, f"{path}/standing", ENTRY_TYPES)
        self._tallies = create_totals_log(
            spark,
            f"{path}/tallies",
            ENTRY_TYPES,
            {"n": "bigint"},
            "pmod(hash(sport, medal), 32)",
        )
        self._features = VersionedTable(
            spark, f"{path}/features", COUNTED_FEATURE_TYPES
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(self, results: ReadableTopic, bio: DataFrame) -> StreamJob:
        """Return a job that recomputes features for the (sport, medal) pairs each batch affects."""

        def process_batch(entries: DataFrame, batch_id: int) -> None:
            with cached(entries):
                changes = self._standing.take_in(entries, batch_id).dropna(
                    subset="athlete_id"
                )
                net_changes = (
                    changes.groupBy(*ENTRY).agg(expr("sum(n) AS n")).filter("n != 0")
                )
                self._tallies.append_once(net_changes, batch_id)
            self._features.replace(self._repaired(bio, batch_id), batch_id)

        entries = decode_results(results.stream()).select(*KEYED_ARRIVAL_TYPES, *ENTRY)
        return StreamJob.for_each_batch(entries, process_batch, self._checkpoint)

    def read(self) -> DataFrame:
        """Return the features with all corrections and withdrawals applied."""
        return self._features.read()

    def _repaired(self, bio: DataFrame, batch_id: int) -> DataFrame:
        join_keys = ["sport", "medal"]
        affected_keys = self._tallies.read_batch(batch_id).select(*join_keys).distinct()
        counts = null_safe_join(
            self._tallies.read(near=affected_keys), affected_keys, join_keys, "semi"
        )
        counts = counts.filter("n > 0")
        totals = aggregate_stream_totals(counts, prefilter_athletes(bio, counts), "n")
        unchanged = null_safe_join(
            self._features.read(before=batch_id), affected_keys, join_keys, "anti"
        )
        return unchanged.unionByName(
            totals.select(*GROUP_KEYS, "n_rows", *BODY_MEANS.means())
        )


def stream_features_lake_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming features from cleaned, deduplicated results, using each result's country."""
    totals = RunningTotals(spark, scratch_folder(spark, "features"))
    bio = silver_profiles(read_table(spark, data_dir, BIO_TABLE))
    totals.follow_by_lake_rules(
        archived_topic(spark, data_dir, RESULT_MESSAGES), bio
    ).drain()
    return totals.read().select(*COUNTED_FEATURE_TYPES)


def stream_features_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the running means from historical results, then update them from the stream."""
    bio = read_table(spark, data_dir, BIO_TABLE)
    totals = RunningTotals(spark, scratch_folder(spark, "features"))
    totals.start_from(
        aggregate_stream_totals(read_table(spark, data_dir, RESULTS_TABLE), bio)
    )
    totals.follow(archived_topic(spark, data_dir, RESULT_MESSAGES), lambda: bio).drain()
    return totals.read().select(*GROUP_KEYS, "n_history", "n_live", *MEAN_TYPES)


def stream_features_live_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running means while merging changes into the athlete table each quarter."""
    athletes = AthleteTable(spark, scratch_folder(spark, "athletes"))
    athletes.create(read_table(spark, data_dir, BIO_TABLE))
    results = create_scratch_topic(spark)
    totals = RunningTotals(spark, scratch_folder(spark, "features"))
    job = totals.follow(results, athletes.read)

    pending_changes = read_table(spark, data_dir, CHANGES)
    for quarter_start, messages in split_by_quarter(
        read_table(spark, data_dir, RESULT_MESSAGES)
    ):
        due_changes, pending_changes = split_at(
            pending_changes, quarter_start, "changed_at"
        )
        athletes.merge(due_changes)
        results.deliver(messages)
        job.drain()
    return totals.read().select(*COUNTED_FEATURE_TYPES)


def stream_features_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running means that account for corrected and withdrawn results."""
    results = create_scratch_topic(spark)
    features = CorrectedFeatures(spark, scratch_folder(spark, "features"))
    job = features.follow(results, read_table(spark, data_dir, BIO_TABLE))
    for messages in split_at_midpoint(read_table(spark, data_dir, RESULT_MESSAGES)):
        results.deliver(messages)
        job.drain()
    return features.read()
