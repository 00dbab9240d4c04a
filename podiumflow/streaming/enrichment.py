"""Decode streaming results, enrich them with athlete data and capture rejects as dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import BIO_TABLE, MEASURES, PROFILE_COLUMNS
from podiumflow.operators.cleaning import cast_to_double
from podiumflow.operators.joins import (
    collapse_duplicates,
    hot_keys_for_join,
    expand_duplicates,
    salted_join,
)
from podiumflow.plans.athlete_history import bio_merge_changes
from podiumflow.plans.measures import filter_measured_athletes
from podiumflow.session import fits_broadcast
from podiumflow.sources.dataset import RESULT_MESSAGES, archived_topic, read_table
from podiumflow.sources.payloads import ENTRY, ENTRY_TYPES, decode_results
from podiumflow.sources.topics import (
    MESSAGE_ID,
    MESSAGE_ID_TYPES,
    MESSAGE_TYPES,
    ReadableTopic,
)
from podiumflow.sources.versioned import BatchLog
from podiumflow.streaming.job import (
    StreamJob,
    materialize_stream,
    materialize_stream_batches,
)
from podiumflow.streaming.lookups import (
    join_athletes,
    read_result_stream,
    prefilter_athletes,
)
from podiumflow.workspace import scratch_folder

ENRICHED_TYPES = {
    **MESSAGE_ID_TYPES,
    **ENTRY_TYPES,
    **{name: "double" if name in MEASURES else "string" for name in PROFILE_COLUMNS},
}
DEAD_LETTER_TYPES = MESSAGE_TYPES | {"athlete_id": "bigint", "reason": "string"}


def enrich_with_bio(entries: DataFrame, bio: DataFrame) -> DataFrame:
    """Join each result to every bio row for its athlete that has both height and weight.

    `entries` should be cached or materialized.
    """
    join_keys = ["athlete_id"]
    athletes = collapse_duplicates(
        filter_measured_athletes(prefilter_athletes(bio, entries))
    )
    if fits_broadcast(athletes):
        return expand_duplicates(entries.join(athletes, join_keys))
    hot_bio_keys = hot_keys_for_join(bio, entries, join_keys)
    return expand_duplicates(
        salted_join(entries, athletes, join_keys, hot_right=hot_bio_keys)
    )


def write_dead_letters(
    results: ReadableTopic, bio: DataFrame, dead_letters: BatchLog, checkpoint: str
) -> StreamJob:
    """Build a job that appends raw messages excluded from all feature groups to `dead_letters`.

    The `reason` column records the first check that each message failed.
    """
    athletes = (
        cast_to_double(bio, MEASURES)
        .groupBy("athlete_id")
        .agg(expr("bool_or(height IS NOT NULL AND weight IS NOT NULL) AS is_measured"))
    )
    reason = """CASE
        WHEN nvl(length(msg_value), 0) = 0 THEN 'empty'
        WHEN NOT well_formed THEN 'malformed'
        WHEN athlete_id IS NULL THEN 'no_athlete_id'
        WHEN is_measured IS NULL THEN 'unknown_athlete'
        WHEN NOT is_measured THEN 'bad_measures'
    END AS reason"""

    def select_rejected(batch: DataFrame) -> DataFrame:
        classified = join_athletes(batch, athletes, "left").selectExpr("*", reason)
        return classified.filter("reason IS NOT NULL")

    messages = decode_results(results.stream(), ["athlete_id"])
    return StreamJob.to_log(messages, select_rejected, dead_letters, checkpoint)


def retry_dead_letters(dead_letters: DataFrame, bio: DataFrame) -> DataFrame:
    """Enrich the stored dead letters that now match `bio`, keeping their original `reason`."""
    retryable = dead_letters.dropna(subset="athlete_id")
    entries = decode_results(retryable, ["sport", "medal"]).select(
        *MESSAGE_ID, "reason", *ENTRY
    )
    return enrich_with_bio(entries, bio).select(*entries.columns, *PROFILE_COLUMNS)


def decode_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw result topic into typed columns, tolerating malformed messages."""
    fields = [*ENTRY, "timestamp"]
    decoded = decode_results(
        archived_topic(spark, data_dir, RESULT_MESSAGES).stream(), fields
    )
    return materialize_stream(
        decoded.selectExpr(*MESSAGE_ID, "string(msg_key) AS result_key", *fields)
    )


def enrich_result_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streaming result with its athlete's sex, country, height and weight."""
    entries = read_result_stream(archived_topic(spark, data_dir, RESULT_MESSAGES))
    bio = read_table(spark, data_dir, BIO_TABLE)
    return materialize_stream_batches(
        entries, lambda batch: enrich_with_bio(batch, bio), ENRICHED_TYPES
    )


def _capture_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    results = archived_topic(spark, data_dir, RESULT_MESSAGES)
    dead_letters = BatchLog(
        spark, scratch_folder(spark, "dead-letters"), DEAD_LETTER_TYPES
    )
    bio = read_table(spark, data_dir, BIO_TABLE)
    write_dead_letters(
        results, bio, dead_letters, scratch_folder(spark, "checkpoint")
    ).drain()
    return dead_letters.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture every result message that the feature service silently drops, with the reason."""
    return _capture_dead_letters(spark, data_dir).select(
        *MESSAGE_ID, "athlete_id", "reason"
    )


def dead_letter_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the dropped results that can be enriched once the change log has been merged."""
    return retry_dead_letters(
        _capture_dead_letters(spark, data_dir), bio_merge_changes(spark, data_dir)
    )
