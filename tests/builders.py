"""Builders for small test tables and messages. All data is synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from podiumflow.domain import BIO_TYPES, RESULT_TYPES
from podiumflow.sources.dataset import CHANGE_TYPES
from podiumflow.sources.schemas import Types
from podiumflow.sources.topics import MESSAGE_TYPES, FolderTopic

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> dt.datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def arrow_table(types: Types, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in types.items()])
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession, types: Types | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or mappings. `types` also accepts "name type, name type"."""
    if isinstance(types, str):
        types = dict(column.split() for column in types.split(","))
    return spark.createDataFrame(arrow_table(types, rows))


def bio(spark: SparkSession, *rows: tuple) -> DataFrame:
    """An athlete table from (athlete_id, sex, country_noc, height, weight)."""
    columns = ("athlete_id", "sex", "country_noc", "height", "weight")
    return table(spark, BIO_TYPES, [dict(zip(columns, row)) for row in rows])


def results(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    """Build a results table with only the space-separated `columns` populated."""
    return table(spark, RESULT_TYPES, [dict(zip(columns.split(), row)) for row in rows])


def changes(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build an athlete change log.

    Rows are (change_id, athlete_id, kind, time, sex, country, height, weight, merged_into).
    """
    return table(
        spark, CHANGE_TYPES, [(*row[:3], parse_utc(row[3]), *row[4:]) for row in rows]
    )


def messages(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build one partition's messages from (time, key, value) rows, serializing mappings as JSON."""
    records = [
        (
            0,
            offset,
            parse_utc(time),
            key,
            json.dumps(value) if isinstance(value, Mapping) else value,
        )
        for offset, (time, key, value) in enumerate(rows)
    ]
    return table(spark, MESSAGE_TYPES, records)


def entry(athlete_id: int | None, sport: str = "Judo", **more) -> dict:
    """Build the payload of a result message."""
    return {"athlete_id": athlete_id, "sport": sport, **more}


@contextmanager
def crash_after_next(owner: type, method: str):
    """Inject a crash after the next write, before the checkpoint commit, and expect the query to fail."""
    original_write = getattr(owner, method)

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise ConnectionError("crash for the test")

    with mock.patch.object(owner, method, write_and_crash):
        with pytest.raises(StreamingQueryException, match="crash for the test"):
            yield


class TopicProducer:
    """Publishes test messages to a folder-backed topic, one batch at a time."""

    def __init__(self, spark: SparkSession, path):
        self.topic = FolderTopic(spark, str(path))
        self._offset = 0

    def send(
        self,
        *values: Mapping | str | None,
        time: str = "2024-03-01",
        key: str | None = None,
    ):
        """Publish JSON objects, raw text or nulls, all with the same key and arrival time."""
        rows = []
        for value in values:
            payload = json.dumps(value) if isinstance(value, Mapping) else value
            rows.append((0, self._offset, parse_utc(time), key, payload))
            self._offset += 1
        self.topic.deliver(table(self.topic.spark, MESSAGE_TYPES, rows))
