"""Readers for a dataset: a directory with a `<name>.parquet` export of every input.

A dataset contains the two database tables, the athlete change log, the raw lines of the landing
CSV files, the messages of both topics, the start lists and the bets, so any job can run on it
without the live systems.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podiumflow.domain import (
    BIO_TABLE,
    BIO_TYPES,
    PROFILE_COLUMNS,
    RESULT_TYPES,
    RESULTS_TABLE,
)
from podiumflow.sources.schemas import ddl
from podiumflow.sources.topics import MESSAGE_TYPES, ArchivedTopic

CHANGES = "athlete_bio_changes"
RESULT_MESSAGES = "result_messages"
FEATURE_MESSAGES = "feature_messages"
START_LISTS = "start_lists"
BETS = "bets"
CSV_LINES = {BIO_TABLE: "bio_csv_lines", RESULTS_TABLE: "results_csv_lines"}

CHANGE_TYPES = {
    "change_id": "bigint",
    "athlete_id": "bigint",
    "change_kind": "string",
    "changed_at": "timestamp",
    **dict.fromkeys(PROFILE_COLUMNS, "string"),
    "merged_into": "bigint",
}
LINE_TYPES = {
    "file_id": "bigint",
    "line_no": "bigint",
    "landed_at": "timestamp",
    "line_text": "string",
}
START_LIST_TYPES = {
    **dict.fromkeys(("entry_id", "contest_id", "athlete_id"), "bigint"),
    "sport": "string",
    "entered_at": "timestamp",
    "starts_at": "timestamp",
    "scratched": "boolean",
}
BET_TYPES = {
    **dict.fromkeys(("bet_id", "account_id", "contest_id", "athlete_id"), "bigint"),
    "sport": "string",
    "placed_at": "timestamp",
    "stake": "double",
    "odds": "double",
}
TABLE_TYPES = {
    BIO_TABLE: BIO_TYPES,
    RESULTS_TABLE: RESULT_TYPES,
    CHANGES: CHANGE_TYPES,
    CSV_LINES[BIO_TABLE]: LINE_TYPES,
    CSV_LINES[RESULTS_TABLE]: LINE_TYPES,
    RESULT_MESSAGES: MESSAGE_TYPES,
    FEATURE_MESSAGES: MESSAGE_TYPES,
    START_LISTS: START_LIST_TYPES,
    BETS: BET_TYPES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(ddl(TABLE_TYPES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table as a streaming DataFrame."""
    return spark.readStream.schema(ddl(TABLE_TYPES[name])).parquet(
        _as_glob(data_dir, name)
    )


def archived_topic(spark: SparkSession, data_dir: str, name: str) -> ArchivedTopic:
    """Return a topic that reads one of the dataset's message tables in place."""
    return ArchivedTopic(spark, _as_glob(data_dir, name))


def _as_glob(data_dir: str, name: str) -> str:
    # The streaming file source rejects a single-file path but accepts a glob that matches one.
    return f"{data_dir}/{{{name}.parquet}}"
