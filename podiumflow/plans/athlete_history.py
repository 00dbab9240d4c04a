"""Change data capture (CDC) for the athlete table: merges, version history and as-of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import BIO_TABLE, MEASURES, PROFILE_COLUMNS
from podiumflow.operators.chains import resolve_chains
from podiumflow.operators.cleaning import cast_to_finite_double
from podiumflow.operators.joins import find_hot_keys, salted_join
from podiumflow.operators.ordered import as_of_join, latest_per_key, with_previous_value
from podiumflow.sources.dataset import (
    CHANGE_TYPES,
    CHANGES,
    RESULT_MESSAGES,
    read_table,
)
from podiumflow.sources.payloads import ENTRY, decode_results
from podiumflow.sources.replay import create_scratch_lake
from podiumflow.sources.schemas import empty_table
from podiumflow.sources.topics import ARRIVAL_ORDER, MESSAGE_ID
from podiumflow.sources.versioned import VersionedTable
from podiumflow.workspace import materialize, scratch_folder

RECORD_COLUMNS = ("athlete_id", *PROFILE_COLUMNS)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each athlete's latest change by `changed_at`, breaking ties by highest `change_id`."""
    valid_changes = changes.dropna(subset=["athlete_id"])
    return latest_per_key(valid_changes, ["athlete_id"], ["changed_at", "change_id"])


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Keep the change with the highest `change_id` for each athlete and timestamp."""
    valid_changes = changes.dropna(subset=["athlete_id"])
    return latest_per_key(valid_changes, ["athlete_id", "changed_at"], ["change_id"])


class AthleteTable:
    """A persisted athlete table that is updated by merging change records.

    It retains each athlete's latest change, including delete tombstones, so merges are idempotent
    and tolerate out-of-order changes. Each merge is atomic.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, CHANGE_TYPES | {"row_no": "bigint"})

    def create(self, bio: DataFrame) -> None:
        """Write the initial version if it does not already exist."""
        empty_changes = empty_table(bio.sparkSession, CHANGE_TYPES)
        # A persisted row id lets a merge spread even exact duplicates across salt buckets.
        rows = bio.selectExpr(
            *RECORD_COLUMNS, "monotonically_increasing_id() AS row_no"
        )
        self._table.replace(
            rows.unionByName(empty_changes, allowMissingColumns=True), version=0
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply each athlete's latest change: an upsert leaves one active row, a delete none."""
        existing = self._table.read()
        applied_changes = existing.filter("change_id IS NOT NULL").drop("row_no")
        changed = get_latest_changes(applied_changes.unionByName(changes)).selectExpr(
            "*", "NULL AS row_no"
        )
        changed_ids = changes.select("athlete_id").distinct()
        initial_rows = existing.filter("change_id IS NULL")
        unchanged = salted_join(initial_rows, changed_ids, ["athlete_id"], "anti")
        self._table.replace(unchanged.unionByName(changed))

    def read(self) -> DataFrame:
        """Return the current records, each with the `change_id` that produced it, if any."""
        active_rows = self._table.read().filter("change_kind IS DISTINCT FROM 'delete'")
        return active_rows.select(*RECORD_COLUMNS, "change_id")


def build_version_history(bio: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid over [`valid_from`, `valid_to`).

    `valid_from` is null for the initial rows, and `valid_to` is null for current versions.
    """
    first_changes = changes.groupBy("athlete_id").agg(
        expr("min(changed_at) AS valid_to")
    )
    initial_versions = salted_join(
        bio.select(*RECORD_COLUMNS).dropna(subset=["athlete_id"]).distinct(),
        first_changes,
        ["athlete_id"],
        "left",
        hot=find_hot_keys(bio, ["athlete_id"]),
    ).selectExpr(*RECORD_COLUMNS, "timestamp(NULL) AS valid_from", "valid_to")
    # In reverse chronological order, the change that closes a version is the previous row.
    changes_with_age = deduplicate_changes(changes).selectExpr(
        "*", "-unix_micros(changed_at) AS age"
    )
    upserts = (
        with_previous_value(
            changes_with_age, ["athlete_id"], ["age"], "changed_at", "valid_to"
        )
        .filter("change_kind = 'upsert'")
        .selectExpr(*RECORD_COLUMNS, "changed_at AS valid_from", "valid_to")
    )
    return initial_versions.unionByName(upserts)


def join_bio_as_of_arrival(
    messages: DataFrame, bio: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each result message to the athlete's record as of the message's arrival time."""
    entries = materialize(
        decode_results(messages).select(*ARRIVAL_ORDER, *ENTRY), "entries"
    )
    versioned_entries = as_of_join(
        entries,
        deduplicate_changes(changes),
        "athlete_id",
        "arrived_at",
        "changed_at",
        MESSAGE_ID,
    )
    changed = versioned_entries.filter("version.change_kind = 'upsert'").select(
        *MESSAGE_ID,
        *ENTRY,
        *(f"version.{name}" for name in (*PROFILE_COLUMNS, "change_id")),
    )
    unchanged = salted_join(
        versioned_entries.filter("version IS NULL").select(*MESSAGE_ID, *ENTRY),
        bio.select(*RECORD_COLUMNS),
        ["athlete_id"],
        hot=find_hot_keys(entries, ["athlete_id"]),
        hot_right=find_hot_keys(bio, ["athlete_id"]),
    )
    return cast_to_finite_double(
        changed.unionByName(unchanged, allowMissingColumns=True), MEASURES
    )


def resolve_surviving_ids(changes: DataFrame) -> DataFrame:
    """Map each merged athlete to the surviving id at the end of its merge chain."""
    merge_edges = (
        get_latest_changes(changes.drop(*PROFILE_COLUMNS))
        .filter("change_kind = 'delete' AND merged_into IS NOT NULL")
        .selectExpr("athlete_id AS source", "merged_into AS target")
    )
    return resolve_chains(merge_edges).selectExpr(
        "source AS athlete_id",
        "`end` AS surviving_id",
        "int(n_links) AS n_links",
        "`end` IS NULL AS reaches_loop",
    )


def bio_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the athlete table, merge the change log into it and return the current records."""
    table = AthleteTable(spark, scratch_folder(spark, "athletes"))
    table.create(read_table(spark, data_dir, BIO_TABLE))
    table.merge(read_table(spark, data_dir, CHANGES))
    return table.read()


def bio_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each athlete's record, so past features can be reproduced."""
    history = build_version_history(
        *(read_table(spark, data_dir, name) for name in (BIO_TABLE, CHANGES))
    )
    return create_scratch_lake(spark).replace("history", BIO_TABLE, history)


def enrich_results_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the result topic, enriching each message with the point-in-time athlete record."""
    tables = (
        read_table(spark, data_dir, name)
        for name in (RESULT_MESSAGES, BIO_TABLE, CHANGES)
    )
    return join_bio_as_of_arrival(*tables)


def resolve_merged_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merged athlete records to their surviving ids, flagging chains that reach a cycle."""
    return resolve_surviving_ids(read_table(spark, data_dir, CHANGES))
