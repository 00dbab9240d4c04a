"""Event-time aggregations over the result stream.

No watermark is used, because it would drop valid messages whenever one partition lags another by
more than the watermark delay. Instead, each batch's totals are added to a persisted table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from podiumflow.domain import BIO_TABLE, BODY_MEANS, WON_MEDAL_SQL
from podiumflow.functions.parsing import as_timestamp, evaluate_once
from podiumflow.functions.times import utc_date, utc_period_start
from podiumflow.operators.cleaning import clean_text
from podiumflow.sources.dataset import RESULT_MESSAGES, archived_topic, read_table
from podiumflow.sources.payloads import ENTRY
from podiumflow.sources.topics import ReadableTopic
from podiumflow.sources.versioned import KeyedTable, create_totals_log
from podiumflow.streaming.job import StreamJob
from podiumflow.streaming.lookups import build_totals, read_result_stream
from podiumflow.workspace import scratch_folder

ONE_DAY = dt.timedelta(days=1)


def _with_event_time(results: ReadableTopic, fields: Sequence[str]) -> DataFrame:
    return (
        read_result_stream(results, [*fields, "timestamp"])
        .withColumn("event_time", evaluate_once(as_timestamp("timestamp")))
        .withColumn("lag", expr("unix_micros(arrived_at) - unix_micros(event_time)"))
        .drop("timestamp")
        .filter("lag IS NOT NULL")
    )


def read_on_time_results(
    results: ReadableTopic, fields: Sequence[str], max_lag: dt.timedelta = ONE_DAY
) -> DataFrame:
    """Stream the results whose `event_time` is within `max_lag` of their arrival time.

    Comparing each message with its own arrival time keeps the output independent of batch
    boundaries and of all other messages.
    """
    max_lag_micros = max_lag // dt.timedelta(microseconds=1)
    return _with_event_time(results, fields).filter(f"abs(lag) <= {max_lag_micros}")


class DailyMeans:
    """Mean height and weight per UTC event day, sport, medal and sex."""

    _KEYS = {"event_day": "date", "sport": "string", "medal": "string", "sex": "string"}

    def __init__(self, spark: SparkSession, path: str):
        self._totals = create_totals_log(
            spark, f"{path}/totals", self._KEYS, BODY_MEANS.total_types
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(self, results: ReadableTopic, bio: DataFrame) -> StreamJob:
        """Build a job that adds each micro-batch's on-time results to the daily totals."""

        def append_totals(entries: DataFrame, batch_no: int) -> None:
            with build_totals(
                entries, bio, ["event_day", "sport", "medal"], ["sex"]
            ) as totals:
                self._totals.append_once(totals, batch_no)

        entries = read_on_time_results(results, ENTRY).withColumn(
            "event_day", utc_date("event_time")
        )
        return StreamJob.for_each_batch(entries, append_totals, self._checkpoint)

    def read(self) -> DataFrame:
        """Return the current means and row counts."""
        return self._totals.read().select(*self._KEYS, "n_rows", *BODY_MEANS.means())


class RollingMedalRates:
    """Medal rates per sport and country over four-week windows that slide by one week."""

    _KEYS = {"period_start": "date", "sport": "string", "country_noc": "string"}

    def __init__(self, spark: SparkSession, path: str):
        count_types = {"n_starts": "bigint", "n_medals": "bigint"}
        self._counts = create_totals_log(
            spark, f"{path}/counts", self._KEYS, count_types
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(self, results: ReadableTopic) -> StreamJob:
        """Build a job that counts each on-time result in the four windows that contain it."""

        def append_counts(entries: DataFrame, batch_no: int) -> None:
            counts = (
                entries.groupBy(
                    window("event_time", "28 days", "7 days"), "sport", "country_noc"
                )
                .agg(
                    expr("count(*) AS n_starts"),
                    expr(f"count_if({WON_MEDAL_SQL}) AS n_medals"),
                )
                .withColumn("period_start", utc_date("window.start"))
            )
            self._counts.append_once(counts, batch_no)

        entries = clean_text(
            read_on_time_results(results, ["sport", "country_noc", "medal"])
        )
        return StreamJob.for_each_batch(entries, append_counts, self._checkpoint)

    def read(self) -> DataFrame:
        """Return the current medal rates, including those of windows that are still open."""
        return self._counts.read().selectExpr("*", "n_medals / n_starts AS medal_rate")


def aggregate_monthly_lags(results: ReadableTopic) -> DataFrame:
    """Aggregate the stream into maximum, median and p99 lag per UTC arrival month."""
    quantiles = "percentile_approx(lag DIV 1000, array(0.5, 0.99), 10000)"
    return (
        _with_event_time(results, [])
        .groupBy(utc_period_start("arrived_at", "month").alias("arrival_month"))
        .agg(
            expr("count(*) AS n_messages"),
            expr("max(lag DIV 1000) AS max_lag_ms"),
            expr(f"{quantiles}[0] AS p50_ms"),
            expr(f"{quantiles}[1] AS p99_ms"),
        )
    )


def build_aggregate_upsert_job(
    aggregate: DataFrame, keys: Sequence[str], path: str
) -> tuple[StreamJob, KeyedTable]:
    """Return a job that upserts a streaming aggregate's updated groups, and its table at `path`."""
    table = KeyedTable(aggregate.sparkSession, path, dict(aggregate.dtypes), keys)
    return (
        StreamJob.for_each_batch(
            aggregate, table.upsert, f"{path}/checkpoint", "update"
        ),
        table,
    )


def stream_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean height and weight per event day, accepting results up to a day late."""
    means = DailyMeans(spark, scratch_folder(spark, "daily-means"))
    results = archived_topic(spark, data_dir, RESULT_MESSAGES)
    means.follow(results, read_table(spark, data_dir, BIO_TABLE)).drain()
    return means.read()


def stream_rolling_medal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each country's medal rate per sport over sliding four-week windows."""
    rates = RollingMedalRates(spark, scratch_folder(spark, "medal-rates"))
    rates.follow(archived_topic(spark, data_dir, RESULT_MESSAGES)).drain()
    return rates.read()


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly arrival lag statistics for the result topic."""
    lags = aggregate_monthly_lags(archived_topic(spark, data_dir, RESULT_MESSAGES))
    job, table = build_aggregate_upsert_job(
        lags, ["arrival_month"], scratch_folder(spark, "lags")
    )
    job.drain()
    return table.read()
