"""Detect when contests close and settle their published odds against the results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import MEDALS, WON_MEDAL_SQL
from podiumflow.operators.cleaning import clean_text
from podiumflow.operators.joins import null_safe_join
from podiumflow.plans.result_quality import compact_results
from podiumflow.sources.dataset import RESULT_MESSAGES, archived_topic, read_table
from podiumflow.sources.topics import ReadableTopic
from podiumflow.sources.versioned import BatchLog
from podiumflow.streaming.job import StreamJob, Transform
from podiumflow.streaming.lookups import read_result_stream
from podiumflow.streaming.odds import ENTRANT_KEY, PricingTerms, stream_odds_adjustment
from podiumflow.workspace import scratch_folder

_COUNT_COLUMNS = ["n_messages", *(f"n_{medal}" for medal in MEDALS)]


class ContestSessions:
    """Groups each contest's results into sessions that close after `session_gap` of inactivity.

    A late result opens a new session, signalling that the contest's settlement needs review.
    Messages are pre-aggregated per contest into time slots as long as the gap. A slot cannot span
    two sessions, so the sessions are exact regardless of the order in which messages are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        session_gap: dt.timedelta = dt.timedelta(hours=12),
    ):
        self._silence = session_gap // dt.timedelta(microseconds=1)
        types = dict.fromkeys(
            ["contest_id", "slot", "first", "last", *_COUNT_COLUMNS], "bigint"
        )
        self._slots = BatchLog(
            spark, f"{path}/slots", types, combine=_aggregate_by_span("slot")
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(self, results: ReadableTopic) -> StreamJob:
        """Return a job that aggregates each micro-batch by contest and time slot."""
        messages = (
            clean_text(read_result_stream(results, ["contest_id", "medal"]))
            .dropna(subset="contest_id")
            .selectExpr(
                "contest_id",
                f"unix_micros(arrived_at) DIV {self._silence} AS slot",
                *(f"unix_micros(arrived_at) AS {bound}" for bound in ("first", "last")),
                "1 AS n_messages",
                *(f"int(medal <=> '{medal}') AS n_{medal}" for medal in MEDALS),
            )
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._slots.append_once(_aggregate_by_span("slot")(batch_df), batch_id)

        return StreamJob.for_each_batch(messages, process_batch, self._checkpoint)

    def read(self) -> DataFrame:
        """Return all sessions. `is_open` is true until any contest has a result after `closed_at`."""
        slots = self._slots.read()
        (latest_arrival,) = slots.selectExpr("nvl(max(last), 0)").first()
        window_sql = "OVER (PARTITION BY contest_id ORDER BY slot)"
        sessionized = slots.selectExpr(
            "*", f"first - lag(last) {window_sql} > {self._silence} AS breaks_silence"
        ).selectExpr("*", f"count_if(breaks_silence) {window_sql} AS run_no")
        return _aggregate_by_span("run_no")(sessionized).selectExpr(
            "contest_id",
            "timestamp_micros(first) AS opened_at",
            f"timestamp_micros(last + {self._silence}) AS closed_at",
            *_COUNT_COLUMNS,
            f"last + {self._silence} >= {latest_arrival} AS is_open",
        )


def _aggregate_by_span(span_col: str) -> Transform:
    """Return a transform that rolls up messages or partial aggregates by contest and `span_col`."""
    bound_exprs = ["min(first) AS first", "max(last) AS last"]
    sum_exprs = [f"sum({name}) AS {name}" for name in _COUNT_COLUMNS]
    return lambda df: df.groupBy("contest_id", span_col).agg(
        *map(expr, bound_exprs + sum_exprs)
    )


def settle_prices(prices: DataFrame, silver_results: DataFrame) -> DataFrame:
    """Compute the bookmaker's margin per sport, assuming a unit stake on each row of `prices`.

    A bet is void if it has no current result. Margins are the retained share of non-void stakes:
    `expected_margin` uses the published probabilities, `realised_margin` the actual outcomes, and
    `uncapped_margin` the actual outcomes with the cap removed from the `n_capped` prices.
    """
    outcomes = silver_results.groupBy(*ENTRANT_KEY).agg(
        expr(f"bool_or({WON_MEDAL_SQL}) AS won")
    )
    expected_payout = "avg(medal_chance * decimal_odds) FILTER (WHERE won IS NOT NULL)"
    return (
        null_safe_join(prices, outcomes, ENTRANT_KEY, "left")
        .groupBy("sport")
        .agg(
            expr("count(won) AS n_settled"),
            expr("count_if(won IS NULL) AS n_void"),
            expr("count_if(won) AS n_won"),
            expr(f"1 - {expected_payout} AS expected_margin"),
            expr("1 - avg(int(won) * decimal_odds) AS realised_margin"),
            expr("count_if(is_capped) AS n_capped"),
            expr("1 - avg(int(won) * uncapped_odds) AS uncapped_margin"),
        )
    )


def stream_contest_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each contest after twelve hours without a result, even if its podium is incomplete."""
    sessions = ContestSessions(spark, scratch_folder(spark, "runs"))
    sessions.follow(archived_topic(spark, data_dir, RESULT_MESSAGES)).drain()
    return sessions.read()


def odds_settlement(
    spark: SparkSession, data_dir: str, terms: PricingTerms = PricingTerms()
) -> DataFrame:
    """Settle the published odds against the latest results and return each sport's margin."""
    latest_results = compact_results(
        read_table(spark, data_dir, RESULT_MESSAGES), [*ENTRANT_KEY, "medal"]
    )
    return settle_prices(stream_odds_adjustment(spark, data_dir, terms), latest_results)
