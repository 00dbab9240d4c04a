"""Feature ablation: the lift from form and field (opponent) features over body measurements alone.

Every feature served online has to be kept fresh, so its lift should justify that cost. Features
are computed point-in-time, as of just before each contest. Each sport's model is then trained with
and without them and evaluated on held-out years.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, year

from podiumflow.domain import MEASURES, WON_MEDAL_SQL
from podiumflow.functions.times import utc_date
from podiumflow.models.examples import to_example_counts
from podiumflow.models.logistic import fit_logistic, probability_sql
from podiumflow.models.metrics import log_loss_sql, roc_auc
from podiumflow.operators.joins import salted_join
from podiumflow.plans.athlete_features import compare_to_rival_means, compute_prior_form
from podiumflow.plans.silver import Silver
from podiumflow.workspace import materialize

_ENTRY_KEYS = ("contest_id", "athlete_id")
_OPPONENT_COLUMNS = ("n_rivals", "rivals_height", "rivals_weight")
_FORM_COLUMNS = ("career_starts", "recent_starts", "recent_medals", "days_since_last")


def _scale_and_clip_sql(difference: str) -> str:
    """Return SQL for `difference` / 10, clipped to [-4, 4] so outliers cannot distort a model."""
    return f"least(greatest(nvl({difference}, 0) / 10, -4), 4)"


FEATURE_GROUPS = {
    "build": [
        "1D",
        _scale_and_clip_sql("height - 175"),
        _scale_and_clip_sql("weight - 70"),
    ],
    "field": [
        "ln((n_rivals + 1) / 15)",
        _scale_and_clip_sql("height - rivals_height"),
        _scale_and_clip_sql("weight - rivals_weight"),
    ],
    "form": [
        # Log-odds of the recent medal rate, smoothed with a prior of one medal in five starts.
        "ln((recent_medals + 1) / (recent_starts - recent_medals + 4))",
        "ln(least(career_starts, 100) + 1)",
    ],
}
FEATURE_SETS = {
    "build": ["build"],
    "build_field": ["build", "field"],
    "build_form": ["build", "form"],
    "build_field_form": ["build", "field", "form"],
}


def build_pre_contest_features(silver: Silver) -> DataFrame:
    """Return body, opponent and form features and the label per contest and measured entrant.

    If an athlete has several results in a contest, the date and sport come from the earliest, and
    `won` is true if any has a medal. Form uses only earlier dates to prevent target leakage.
    """
    results = materialize(
        silver.results.select(*_ENTRY_KEYS, "sport", "medal", "held_at"), "results"
    )
    earliest_result = F.min(struct(utc_date("held_at").alias("held_on"), "sport"))
    entries = (
        results.dropna(subset=[*_ENTRY_KEYS, "sport", "held_at"])
        .groupBy(*_ENTRY_KEYS)
        .agg(earliest_result.alias("first"), expr(f"bool_or({WON_MEDAL_SQL}) AS won"))
        .select(*_ENTRY_KEYS, "first.*", "won")
    )
    form = compute_prior_form(results)
    # Join the opponent means last: their floating-point rounding can vary on recomputation, which
    # would make the salt non-deterministic.
    return (
        salted_join(entries, form, ["athlete_id", "held_on"], hot=silver.hot_athletes)
        .join(compare_to_rival_means(silver), list(_ENTRY_KEYS))
        .select(
            *_ENTRY_KEYS,
            "sport",
            "held_on",
            *MEASURES,
            *_OPPONENT_COLUMNS,
            *_FORM_COLUMNS,
            "won",
        )
    )


def compare_feature_sets(
    entries: DataFrame,
    first_test_year: int,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Train and test a model per sport and set of `FEATURE_GROUPS`, split at `first_test_year`."""
    entries = to_example_counts(materialize(entries, "entries"))
    keys = ["sport", "feature_set"]
    groups, features = zip(
        *((group, sql) for group, exprs in FEATURE_GROUPS.items() for sql in exprs)
    )
    n_features = len(features)
    feature_indices = {
        name: [i for i, group in enumerate(groups) if group in selected_groups]
        for name, selected_groups in feature_sets.items()
    }
    cells = entries.selectExpr(
        "*",
        f"array({', '.join(features)}) AS features",
        "0D AS offset",
        "1D AS penalty",
    )
    is_train = year("held_on") < first_test_year
    models = fit_logistic(
        cells.filter(is_train), ["sport"], n_features, feature_sets=feature_indices
    )
    predictions = materialize(
        salted_join(
            cells.filter(~is_train), models.drop("n_won"), ["sport"]
        ).selectExpr(
            *keys,
            "n_examples",
            "n",
            "n_won",
            f"{probability_sql(n_features)} AS probability",
        ),
        "predicted",
    )
    return (
        predictions.groupBy(*keys, col("n_examples").alias("n_train"))
        .agg(
            F.sum("n").alias("n_test"),
            expr(log_loss_sql("probability")).alias("log_loss"),
        )
        .join(roc_auc(predictions, keys), keys)
    )


def entry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entrant's pre-contest body, opponent and form features with their outcome."""
    return build_pre_contest_features(Silver.from_dataset(spark, data_dir))


def medal_model_feature_lift(
    spark: SparkSession, data_dir: str, first_test_year: int = 2022
) -> DataFrame:
    """Measure how much form and opponent features improve each sport's model on held-out years.

    Returns one row per sport and feature set with the training and test set sizes, and the
    `log_loss` and `roc_auc` on the test set.
    """
    return compare_feature_sets(entry_features(spark, data_dir), first_test_year)
