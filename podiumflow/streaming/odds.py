"""Medal odds per contest, repriced as its entries arrive, change or are withdrawn.

Pricing starts from the model's probability and adjusts it for live form: the actual versus expected
performance of the entrant's country in the sport. Probabilities within a contest are then
normalised to sum to the three available medals, and the bookmaker's margin is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, when

from podiumflow.domain import MEDALS
from podiumflow.functions.times import utc_date
from podiumflow.models.examples import example_counts
from podiumflow.models.medal_chances import predict
from podiumflow.operators.joins import salted_join
from podiumflow.operators.messages import encode_messages
from podiumflow.operators.ordered import latest_per_key
from podiumflow.plans.silver import Silver
from podiumflow.session import run_concurrently
from podiumflow.sources.dataset import RESULT_MESSAGES, read_table
from podiumflow.sources.replay import create_batched_topic, create_scratch_topic
from podiumflow.sources.topics import ARRIVAL_ORDER, MESSAGE_ID, ReadableTopic, Topic
from podiumflow.sources.versioned import BatchLog, KeyedTable, id_ranges
from podiumflow.streaming.form import TEAM_KEY, FormLedger
from podiumflow.streaming.job import StreamJob, cached
from podiumflow.streaming.scoring import (
    build_athlete_profiles,
    read_entry_stream,
    create_trained_model_store,
    with_profiles,
)
from podiumflow.streaming.standing import KEY_RANGE_PARTITION, KEYED_ARRIVAL_TYPES
from podiumflow.workspace import scratch_folder

# Never price an outcome as impossible or certain, and never pay out less than the stake.
PROBABILITY_BOUNDS = (0.001, 0.99)
MIN_ODDS = 1.01

# The placeholder id for unidentified athletes can appear several times in a contest, once per result.
ENTRANT_KEY = ["contest_id", "athlete_id", "result_id"]
PRICE_TYPES = {
    **dict.fromkeys(ENTRANT_KEY, "bigint"),
    **dict.fromkeys(TEAM_KEY, "string"),
    "model_chance": "double",
    "form": "double",
    "n_entrants": "bigint",
    "medal_chance": "double",
    "decimal_odds": "double",
    "uncapped_odds": "double",
    "is_capped": "boolean",
    "batch_no": "bigint",
}

# Messages that share a key are versions of one result. Each unkeyed message is a separate result.
_RESULT_KEY = ["msg_key", "unkeyed_as"]
_MESSAGE_TYPES = {
    **KEYED_ARRIVAL_TYPES,
    "unkeyed_as": "string",
    "day": "date",
    **{name: PRICE_TYPES[name] for name in (*ENTRANT_KEY, *TEAM_KEY, "model_chance")},
    "won": "boolean",
}
_ENTRY_TYPES = _MESSAGE_TYPES | {"entered_on": "date", "stands": "boolean"}
_CALENDAR_KEY = [*TEAM_KEY, "entered_on", "contest_id"]
_PRICING_COLUMNS = [*ENTRANT_KEY, *TEAM_KEY, "model_chance", "entered_on", "stands"]


@dataclass(frozen=True)
class PricingTerms:
    """Pricing parameters: the bookmaker's `margin` and an optional `longest_odds` cap."""

    margin: float = 0.05
    longest_odds: float | None = None


def price_contests(entrants: DataFrame, terms: PricingTerms) -> DataFrame:
    """Add `n_entrants`, `medal_chance` and odds columns. `entrants` must contain complete contests."""
    prob_sql = _within("model_chance", 1e-6, 1 - 1e-6)
    adjusted_df = entrants.selectExpr(
        "*", f"ln(form * {prob_sql} / (1 - {prob_sql})) AS log_odds"
    )
    odds_sql = f"round(1 / (medal_chance * {1 + terms.margin}D), 2)"
    return salted_join(
        adjusted_df, _solve_log_odds_shifts(adjusted_df), ["contest_id"]
    ).selectExpr(
        "* EXCEPT (log_odds, shift)",
        f"{_within('1 / (1 + exp(-log_odds - shift))', *PROBABILITY_BOUNDS)} AS medal_chance",
        f"greatest({odds_sql}, {MIN_ODDS}D) AS uncapped_odds",
        f"least(uncapped_odds, double({terms.longest_odds or 'NULL'})) AS decimal_odds",
        "decimal_odds < uncapped_odds AS is_capped",
    )


def _within(value_sql: str, lower: float, upper: float) -> str:
    return f"least(greatest({value_sql}, {lower}D), {upper}D)"


def _solve_log_odds_shifts(entrants: DataFrame) -> DataFrame:
    """Find the `shift` in `log_odds` that makes each contest's probabilities sum to its medal count.

    Uses bisection on a histogram of the log odds, which has at most a few hundred bins regardless
    of the number of entrants.
    """
    n_medals_sql = f"least({len(MEDALS)}, {PROBABILITY_BOUNDS[1]}D * n_entrants)"
    n_expected_sql = "aggregate(bands, 0D, (total, b) -> total + b.n / (1 + exp(-b.log_odds - shift)))"
    bisection_step_sql = (
        f"IF({n_expected_sql} < {n_medals_sql}, 32, -32) / pow(2, step)"
    )
    return (
        entrants.groupBy("contest_id", expr("floor(log_odds * 10) AS band"))
        .agg(expr("count(*) AS n"), expr("avg(log_odds) AS log_odds"))
        .groupBy("contest_id")
        .agg(
            expr("sum(n) AS n_entrants"),
            expr("collect_list(struct(n, log_odds)) AS bands"),
        )
        .selectExpr(
            "contest_id",
            "n_entrants",
            f"aggregate(sequence(0, 40), 0D, (shift, step) -> shift + {bisection_step_sql}) AS shift",
        )
    )


class OddsBook:
    """Maintains the current price of every active entrant and the state needed for repricing.

    The latest message per key wins, so a correction or withdrawal reprices the contest. Entrants
    use their team's form as of the day their result first arrived, which excludes that result.
    Prices depend only on the messages, not on batch boundaries or read order. Each batch reads only
    the stored partitions for its own keys and the contests it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        terms: PricingTerms = PricingTerms(),
        form_prior: float = 10.0,
    ):
        self._terms = terms
        self._form = FormLedger(spark, f"{path}/form", form_prior)
        contest_partition = id_ranges("contest_id")
        # Keep only the latest message per key and day, since earlier ones cannot affect form.
        self._messages = KeyedTable(
            spark,
            f"{path}/messages",
            _MESSAGE_TYPES,
            [*_RESULT_KEY, "day"],
            ARRIVAL_ORDER,
            KEY_RANGE_PARTITION,
        )
        self._entries = KeyedTable(
            spark,
            f"{path}/entries",
            _ENTRY_TYPES,
            [*ENTRANT_KEY, *_RESULT_KEY],
            partition=contest_partition,
        )
        calendar_types = {name: _ENTRY_TYPES[name] for name in _CALENDAR_KEY}
        self._calendar = BatchLog(spark, f"{path}/calendar", calendar_types)
        price_types = PRICE_TYPES | {"stands": "boolean"}
        self._prices = KeyedTable(
            spark,
            f"{path}/prices",
            price_types,
            ENTRANT_KEY,
            partition=contest_partition,
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self,
        results: ReadableTopic,
        profiles: DataFrame,
        models: DataFrame,
        topic: Topic,
    ) -> StreamJob:
        """Reprice the contests affected by each micro-batch and publish the prices to `topic`.

        Entrants without a profile are priced too, since they can still win a medal. Inactive
        entrants (`stands` is false) are published without a price.
        """

        def reprice_batch(batch: DataFrame, batch_no: int) -> None:
            with cached(batch):
                self._keep(
                    predict(with_profiles(batch, profiles, "left"), models), batch_no
                )
            with cached(self._spells_before_and_after(batch_no)) as intervals:
                changed_teams = self._form.record(intervals, batch_no)
                self._enter(intervals, batch_no)
            with cached(self._touched_contests(changed_teams, batch_no)) as contests:
                self._price(contests, batch_no)
            topic.publish(
                encode_messages(self._prices.read_batch(batch_no), key="contest_id")
            )

        return StreamJob.for_each_batch(
            read_entry_stream(results), reprice_batch, self._checkpoint
        )

    def read(self) -> DataFrame:
        """Return the current prices, each with the number of the batch that last set it."""
        return self._prices.read().filter("stands").drop("stands")

    def _keep(self, scored_df: DataFrame, batch_no: int) -> None:
        messages = scored_df.withColumns(
            {
                "unkeyed_as": when(isnull("msg_key"), concat_ws(":", *MESSAGE_ID)),
                "day": utc_date("arrived_at"),
                "model_chance": col("probability"),
            }
        ).select(*_MESSAGE_TYPES)
        self._messages.upsert(
            latest_per_key(messages, [*_RESULT_KEY, "day"], ARRIVAL_ORDER), batch_no
        )

    def _spells_before_and_after(self, batch_no: int) -> DataFrame:
        """Return validity intervals for each version of the batch's results.

        Rows with `n` = -1 describe the state before the batch, and rows with `n` = 1 the state after.
        """
        new_messages = self._messages.read_batch(batch_no)
        previous_messages = self._messages.read(
            before=batch_no, only=new_messages.select(*_RESULT_KEY)
        )
        versions = previous_messages.selectExpr(
            "*", "explode(array(-1, 1)) AS n"
        ).unionByName(new_messages.selectExpr("*", "1 AS n"))
        window_sql = f"OVER (PARTITION BY {', '.join(_RESULT_KEY)}, n ORDER BY day)"
        # Each result has at most a few rows per day. `_enter` reuses this partitioning.
        partitioned_df = versions.repartition(*_RESULT_KEY)
        return latest_per_key(
            partitioned_df, [*_RESULT_KEY, "n", "day"], ARRIVAL_ORDER
        ).selectExpr(
            "*",
            f"min(day) {window_sql} AS entered_on",
            f"lead(day) {window_sql} AS replaced_on",
        )

    def _enter(self, intervals: DataFrame, batch_no: int) -> None:
        """Upsert the entrants from every version of the batch's results, flagging the active ones."""
        entries = intervals.dropna(subset=["contest_id", "sport"]).selectExpr(
            *_MESSAGE_TYPES, "entered_on", "n = 1 AND replaced_on IS NULL AS stands"
        )
        self._entries.upsert(
            latest_per_key(entries, [*ENTRANT_KEY, *_RESULT_KEY], ["stands"]), batch_no
        )
        active_entries = self._entries.read_batch(batch_no).filter("stands")
        self._calendar.append_once(
            active_entries.select(*_CALENDAR_KEY).distinct(), batch_no
        )

    def _touched_contests(self, changed_teams: DataFrame, batch_no: int) -> DataFrame:
        """Return the batch's contests, plus those a team entered after its earliest changed day.

        The latter occur only with out-of-order messages; Parquet statistics let the scan skip the rest.
        """
        (first_day,) = changed_teams.selectExpr("min(day)").first()
        later_entries = self._calendar.read(before=batch_no).filter(
            col("entered_on") > lit(first_day)
        )
        stale_contests = (
            later_entries.join(changed_teams, TEAM_KEY)
            .filter("entered_on > day")
            .select("contest_id")
        )
        return (
            self._entries.read_batch(batch_no)
            .select("contest_id")
            .union(stale_contests)
            .distinct()
        )

    def _price(self, contests: DataFrame, batch_no: int) -> None:
        entries = self._entries.read(only=contests).select(
            *_PRICING_COLUMNS, *ARRIVAL_ORDER
        )
        latest_entries = latest_per_key(
            entries, ENTRANT_KEY, ["stands", *ARRIVAL_ORDER]
        )
        with (
            cached(latest_entries.select(*_PRICING_COLUMNS)) as entrants,
            cached(self._form.with_form(entrants.filter("stands"))) as active_entrants,
        ):
            prices = price_contests(active_entrants, self._terms).unionByName(
                entrants.filter("NOT stands").select(*ENTRANT_KEY, "stands"),
                allowMissingColumns=True,
            )
            self._prices.upsert(
                prices.selectExpr("*", f"{batch_no}L AS batch_no"), batch_no
            )


def stream_odds_adjustment(
    spark: SparkSession,
    data_dir: str,
    terms: PricingTerms = PricingTerms(),
    n_batches: int = 2,
) -> DataFrame:
    """Compute and publish betting odds per contest from medal probabilities and live form.

    Returns each active entrant's latest price: the `model_chance` and `form` inputs, the
    `medal_chance` normalised within the contest, and the offered `decimal_odds`.
    """
    silver = Silver.from_dataset(spark, data_dir).with_stored_bio()
    input_builders = {
        "models": lambda: create_trained_model_store(
            spark, example_counts(silver, by_year=False)
        ).read(),
        "results": lambda: create_batched_topic(
            read_table(spark, data_dir, RESULT_MESSAGES), n_batches
        ),
        "profiles": lambda: build_athlete_profiles(silver),
    }
    inputs = run_concurrently(
        spark, lambda name: input_builders[name](), list(input_builders)
    )
    book = OddsBook(spark, scratch_folder(spark, "odds"), terms)
    book.follow(**inputs, topic=create_scratch_topic(spark)).drain()
    return book.read()
