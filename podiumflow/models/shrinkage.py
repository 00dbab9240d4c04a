"""Shrinkage estimates of group means using credibility weighting.

Most gold groups contain only a few athletes, so their raw means are noisy. Each mean is shrunk
towards the mean for its sport and sex by an amount estimated from the data (Buhlmann and Straub,
1970): slightly when between-group variance is high, and fully when the differences are only noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    try_divide,
    var_pop,
    when,
)

from podiumflow.domain import GROUP_KEYS, MEASURES, PLAUSIBLE_HEIGHT, PLAUSIBLE_WEIGHT
from podiumflow.operators.joins import salted_join
from podiumflow.plans.silver import RESULT_GROUP, Silver
from podiumflow.workspace import materialize

_PEER_GROUP_KEYS = ("sport", "sex", "measure")
# Measures are mostly rounded to whole units, which puts a floor on the within-group variance.
_ROUNDING_VARIANCE = 1 / 12


def group_moments(silver: Silver) -> DataFrame:
    """Compute the count, mean and variance of plausible athlete values per group and `measure`."""
    athlete_measures = (
        silver.finite_bio()
        .groupBy("athlete_id", "sex")
        .agg(
            expr(f"avg(height) FILTER (WHERE {PLAUSIBLE_HEIGHT}) AS height"),
            expr(f"avg(weight) FILTER (WHERE {PLAUSIBLE_WEIGHT}) AS weight"),
        )
    )
    return (
        silver.distinct_results("athlete_id", *RESULT_GROUP)
        .join(athlete_measures, "athlete_id")
        .unpivot(list(GROUP_KEYS), list(MEASURES), "measure", "value")
        .dropna(subset="value")
        .groupBy(*GROUP_KEYS, "measure")
        .agg(
            count("*").alias("n_athletes"),
            avg("value").alias("own_mean"),
            var_pop("value").alias("variance"),
        )
    )


def shrink_means(moments: DataFrame) -> DataFrame:
    """Shrink each `own_mean` towards `peer_mean`, with `credibility` as the `own_mean` weight."""
    moments = materialize(moments, "moments")
    n = col("n_athletes").cast("double")
    mean = col("own_mean")
    n_groups = count("*")
    n_total = F.sum(n)
    peer_mean = F.sum(n * mean) / F.sum(n)
    within_var = (
        try_divide(F.sum(n * col("variance")), n_total - n_groups) + _ROUNDING_VARIANCE
    )
    # Between-group sum of squares, minus the amount expected from sampling noise.
    excess_sum_squares = (
        F.sum(n * mean * mean)
        - n_total * peer_mean * peer_mean
        - (n_groups - 1) * within_var
    )
    between_var = when(
        n_groups > 1, excess_sum_squares / (n_total - F.sum(n * n) / n_total)
    )
    peer_stats = moments.groupBy(*_PEER_GROUP_KEYS).agg(
        peer_mean.alias("peer_mean"),
        greatest(between_var / within_var, lit(0.0)).alias("signal"),
    )
    return salted_join(
        moments, peer_stats, _PEER_GROUP_KEYS, nulls_match=True
    ).selectExpr(
        *GROUP_KEYS,
        "measure",
        "n_athletes",
        "own_mean",
        "peer_mean",
        "n_athletes * signal / (n_athletes * signal + 1) AS credibility",
        "peer_mean + credibility * (own_mean - peer_mean) AS shrunk_mean",
    )


def gold_shrunk_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink group means towards the mean for their sport and sex. Smaller groups shrink more."""
    return shrink_means(group_moments(Silver.from_dataset(spark, data_dir)))
