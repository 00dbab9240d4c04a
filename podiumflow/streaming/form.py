"""Live form: a country's medals won in a sport relative to the medals the models expected.

Form for a given day uses the results that were active at the start of that UTC day. A correction or
withdrawal takes effect the day after it arrives, so it affects only later entrants. Form therefore
depends only on arrival times, never on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.operators.joins import salted_join
from podiumflow.sources.versioned import create_totals_log

TEAM_KEY = ["sport", "country_noc"]
# Store expected medals as fixed-point integers so that retracting a result cancels it exactly.
_FIXED_POINT_SCALE = 1_000_000


class FormLedger:
    """A log of daily deltas in each team's won and expected medals.

    Form is (won + prior) / (expected + prior), where `prior` smooths the ratio for small samples.
    """

    def __init__(self, spark: SparkSession, path: str, prior: float):
        self._prior = prior
        key_types = dict.fromkeys(TEAM_KEY, "string") | {"day": "date"}
        self._ledger = create_totals_log(
            spark, path, key_types, {"won": "bigint", "expected": "bigint"}
        )

    def record(self, intervals: DataFrame, batch_no: int) -> DataFrame:
        """Add each result with weight `n` on its `day`, and retract it on `replaced_on`.

        Returns each team whose totals changed, with the earliest affected `day`.
        """
        adjustments_sql = "array(struct(day, n), struct(replaced_on AS day, -n AS n))"
        deltas = (
            intervals.selectExpr(
                *TEAM_KEY, "won", "model_chance", f"inline({adjustments_sql})"
            )
            .dropna()
            .groupBy(*TEAM_KEY, "day")
            .agg(
                expr("sum(n * int(won)) AS won"),
                expr(
                    f"sum(n * bigint(rint(model_chance * {_FIXED_POINT_SCALE}))) AS expected"
                ),
            )
        )
        self._ledger.append_once(deltas.filter("won != 0 OR expected != 0"), batch_no)
        return (
            self._ledger.read_batch(batch_no)
            .groupBy(*TEAM_KEY)
            .agg(expr("min(day) AS day"))
        )

    def with_form(self, entrants: DataFrame) -> DataFrame:
        """Add each entrant's team `form` as of `entered_on`. `entrants` should be cached."""
        lookup_keys = (
            entrants.selectExpr(*TEAM_KEY, "entered_on AS day", "true AS asked")
            .dropna()
            .distinct()
        )
        window_sql = (
            f"OVER (PARTITION BY {', '.join(TEAM_KEY)} ORDER BY unix_date(day) "
            "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        won_sql = f"sum(won) {window_sql}"
        expected_sql = f"sum(expected) {window_sql} / {_FIXED_POINT_SCALE}"
        form_sql = (
            f"({won_sql} + {self._prior}D) / ({expected_sql} + {self._prior}D) AS form"
        )
        team_form = (
            self._ledger.read()
            .unionByName(lookup_keys, allowMissingColumns=True)
            .selectExpr(*TEAM_KEY, "day AS entered_on", "asked", form_sql)
            .filter("asked")
            .drop("asked")
        )
        return salted_join(
            entrants, team_form, [*TEAM_KEY, "entered_on"], "left"
        ).fillna(1.0, ["form"])
