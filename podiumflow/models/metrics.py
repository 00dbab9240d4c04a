"""Probabilistic classification metrics over aggregated rows of `n` examples and `n_won` wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from podiumflow.models.examples import sum_example_counts
from podiumflow.operators.ordered import with_exclusive_running_sum


def brier_score_sql(probability: str) -> str:
    """Return a SQL aggregate for the Brier score (mean squared error) of `probability`."""
    return f"sum(n_won * pow(1 - {probability}, 2) + (n - n_won) * pow({probability}, 2)) / sum(n)"


def log_loss_sql(probability: str) -> str:
    """Return a SQL aggregate for the mean log loss. `probability` must not be exactly 0 or 1."""
    return f"-sum(n_won * ln({probability}) + (n - n_won) * ln(1 - {probability})) / sum(n)"


def roc_auc(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact `roc_auc` of `probability` for each key.

    Ties count as half, and the result is null unless both classes are present. A running sum
    counts the negatives below each probability, which avoids a pairwise join.
    """
    counts_by_score = sum_example_counts(counts, *keys, "probability").withColumn(
        "n_lost", expr("n - n_won")
    )
    ranked = with_exclusive_running_sum(
        counts_by_score, keys, ["probability"], "n_lost", "n_lost_below"
    )
    concordant_pairs_sql = "sum(n_won * (n_lost_below + n_lost / 2))"
    return ranked.groupBy(*keys).agg(
        expr(
            f"try_divide({concordant_pairs_sql}, double(sum(n_won)) * sum(n_lost)) AS roc_auc"
        )
    )
