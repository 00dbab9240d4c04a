"""Statistics over histograms: tables with one row per group and `value`, and its count in `n`.

Pre-aggregating reduces a table of any size to its distinct values, which stay distributed across
the cluster instead of being collected per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from podiumflow.operators.joins import find_hot_keys, salted_join
from podiumflow.operators.ordered import with_exclusive_running_sum
from podiumflow.operators.reshaping import union_all
from podiumflow.workspace import materialize

# Tolerance so that floating-point error does not drop a value exactly on a clipping bound.
CLIPPING_SLACK = 1e-6


def percentiles(
    histogram: DataFrame, keys: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Compute `n_values` and the nearest-rank percentiles named in `percents` for each group."""
    ranked = with_exclusive_running_sum(histogram, keys, ["value"], "n", "n_below")
    group_sizes = ranked.groupBy(*keys).agg(expr("sum(n) AS n_values"))
    percentile_exprs = [
        expr(
            f"min(value) FILTER (WHERE 100 * (n_below + n) >= {percent} * n_values) AS {name}"
        )
        for name, percent in percents.items()
    ]
    return (
        salted_join(ranked, group_sizes, keys, nulls_match=True)
        .groupBy(*keys, "n_values")
        .agg(*percentile_exprs)
    )


def sigma_clipped_means(
    histogram: DataFrame, keys: Sequence[str], sigmas: float = 3.0
) -> DataFrame:
    """Compute each group's mean after iteratively removing outliers until none remain.

    An outlier lies more than `sigmas` sample standard deviations from the mean of the remaining
    values. Returns `n_values`, `n_kept`, `clipped_mean` and `n_rounds`, the number of iterations
    that removed a value. The remaining values always form an interval, so each iteration only
    needs two bounds per group. Converged groups are excluded from later iterations.
    """
    histogram = materialize(histogram, "histogram")
    hot_keys = find_hot_keys(histogram, keys)
    state = histogram.groupBy(*keys).agg(
        expr("sum(n) AS n_values"),
        # Center the sums of squares on a value from the group for numerical stability.
        expr("min_by(value, abs(value)) AS origin"),
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("-1 AS n_rounds"),
    )
    converged = []
    while True:
        values_with_bounds = salted_join(
            histogram, state, keys, hot=hot_keys, nulls_match=True
        )
        next_state = materialize(
            _clip_once(values_with_bounds, keys, sigmas), "clipping"
        )
        converged.append(next_state.filter("settled"))
        state = next_state.filter("NOT settled")
        if state.isEmpty():
            return union_all(converged).select(
                *keys, "n_values", "n_kept", "clipped_mean", "n_rounds"
            )


def _clip_once(
    values_with_bounds: DataFrame, keys: Sequence[str], sigmas: float
) -> DataFrame:
    """Tighten each group's bounds using the mean and standard deviation of its in-bounds values."""
    moments_sql = """struct(
        sum(n) AS n_kept, min(value) AS least, max(value) AS greatest,
        sum(n * (value - origin)) AS s1, sum(n * pow(value - origin, 2)) AS s2) AS kept"""
    stddev_sql = "sqrt(greatest(s2 - s1 * s1 / n_kept, 0) / greatest(n_kept - 1, 1))"
    return (
        values_with_bounds.filter("value BETWEEN low AND high")
        .groupBy(*keys, "n_values", "origin", "n_rounds")
        .agg(expr(moments_sql))
        .selectExpr("* EXCEPT (kept)", "kept.*")
        .selectExpr(
            "*",
            "origin + s1 / n_kept AS clipped_mean",
            f"{sigmas}D * {stddev_sql} + {CLIPPING_SLACK}D AS reach",
        )
        .selectExpr(
            "* EXCEPT (n_rounds, least, greatest, s1, s2, reach)",
            "n_rounds + 1 AS n_rounds",
            "greatest(least, clipped_mean - reach) AS low",
            "least(greatest, clipped_mean + reach) AS high",
            "least = greatest OR isnan(reach) OR (low = least AND high = greatest) AS settled",
        )
    )
