"""Streaming bet aggregation: liability if each entrant wins a medal, and stake-implied odds."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import MEDALS
from podiumflow.operators.cleaning import cast_to_finite_double
from podiumflow.operators.joins import (
    HotKeys,
    hot_keys_for_join,
    find_new_rows,
    salted_join,
)
from podiumflow.sources.dataset import BETS, stream_table
from podiumflow.sources.versioned import BatchLog, KeyedTable, id_ranges
from podiumflow.streaming.job import StreamJob, cached
from podiumflow.workspace import scratch_folder

_SELECTION_KEY = ["contest_id", "athlete_id"]
_SUM_TYPES = {"n_bets": "bigint", "staked": "double", "liability": "double"}
_BOOK_TYPES = {
    **dict.fromkeys(_SELECTION_KEY, "bigint"),
    **_SUM_TYPES,
    "last_bet": "struct<placed_at: timestamp, bet_id: bigint, odds: double>",
    **dict.fromkeys(("contest_staked", "podium_payout", "money_odds"), "double"),
}


class BetBook:
    """Stakes and liability for each entrant with a valid bet, along with the contest totals.

    `podium_payout` is the worst case, where the three highest-liability entrants win the medals.
    `money_odds` assumes medal probabilities proportional to the stakes, adjusted for `margin`.
    """

    def __init__(self, spark: SparkSession, path: str, margin: float = 0.05):
        self._margin = margin
        self._counted = BatchLog(
            spark,
            f"{path}/counted",
            {"bet_id": "bigint"},
            id_ranges("bet_id", width=1 << 24),
        )
        self._book = KeyedTable(
            spark,
            f"{path}/book",
            _BOOK_TYPES,
            _SELECTION_KEY,
            partition=id_ranges("contest_id"),
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(self, bets: DataFrame) -> StreamJob:
        """Build a streaming job that deduplicates bets by id and updates the affected contests."""

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            with cached(batch.distinct()) as distinct_bets:
                processed_ids = self._counted.read(before=batch_no, near=distinct_bets)
                unprocessed = find_new_rows(distinct_bets, processed_ids, ["bet_id"])
                # With no processed ids to exclude, these rows are already cached.
                with (
                    cached(unprocessed)
                    if processed_ids.inputFiles()
                    else nullcontext(unprocessed)
                ) as new_bets:
                    self._add(new_bets, batch_no)
                    self._counted.append_once(new_bets, batch_no)

        valid_bets = (
            cast_to_finite_double(bets, ["stake", "odds"])
            .select("bet_id", *_SELECTION_KEY, "placed_at", "stake", "odds")
            .filter("stake > 0 AND odds >= 1")
            .dropna(subset=_SELECTION_KEY)
        )
        return StreamJob.for_each_batch(valid_bets, process_batch, self._checkpoint)

    def read(self) -> DataFrame:
        """Return the current state of the book."""
        return self._book.read().selectExpr(
            *(
                "last_bet.odds AS last_odds" if name == "last_bet" else name
                for name in _BOOK_TYPES
            )
        )

    def _add(self, bets: DataFrame, batch_no: int) -> None:
        increments = bets.selectExpr(
            *_SELECTION_KEY,
            "1L AS n_bets",
            "stake AS staked",
            "stake * odds AS liability",
            "struct(placed_at, bet_id, odds) AS last_bet",
        )
        existing = self._book.read(before=batch_no, only=bets.select("contest_id"))
        sums = (expr(f"sum({name}) AS {name}") for name in _SUM_TYPES)
        by_selection = increments.union(existing.select(*increments.columns)).groupBy(
            *_SELECTION_KEY
        )
        with cached(
            by_selection.agg(*sums, expr("max(last_bet) AS last_bet"))
        ) as totals:
            self._book.upsert(self._with_contest_totals(totals), batch_no)

    def _with_contest_totals(self, selections: DataFrame) -> DataFrame:
        hot = hot_keys_for_join(selections, selections, ["contest_id"])
        ranked = _rank_selections(
            _preaggregate_selections(selections, hot) if hot.pieces else selections,
            "contest_id",
        )
        contest_totals = ranked.groupBy("contest_id").agg(
            expr("sum(staked) AS contest_staked"),
            expr(
                f"sum(liability) FILTER (WHERE rank <= {len(MEDALS)}) AS podium_payout"
            ),
        )
        implied_odds = (
            f"contest_staked / ({len(MEDALS)} * {1 + self._margin}D * staked)"
        )
        return salted_join(
            selections, contest_totals, ["contest_id"], hot=hot
        ).selectExpr("*", f"greatest(1D, {implied_odds}) AS money_odds")


def _rank_selections(selections: DataFrame, partition_by: str) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY liability DESC) AS rank"
    return selections.selectExpr("*", rank)


def _preaggregate_selections(selections: DataFrame, hot: HotKeys) -> DataFrame:
    """Reduce each salt bucket of a contest to its highest-liability selections.

    The remaining stakes are added to the last retained row. This preserves the contest totals
    and avoids ranking an entire skewed contest in one task.
    """
    salted = selections.selectExpr("*", f"{hot.salt_sql(['athlete_id'])} AS salt")
    return (
        _rank_selections(salted, "contest_id, salt")
        .groupBy("contest_id", "salt", expr(f"least(rank, {len(MEDALS)}) AS medal_no"))
        .agg(expr("sum(staked) AS staked"), expr("max(liability) AS liability"))
    )


def stream_bet_liability(
    spark: SparkSession, data_dir: str, margin: float = 0.05
) -> DataFrame:
    """Compute each entrant's liability and stake-implied odds from the bet stream."""
    book = BetBook(spark, scratch_folder(spark, "bets"), margin)
    book.follow(stream_table(spark, data_dir, BETS)).drain()
    return book.read()
