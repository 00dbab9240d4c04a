"""Grouped ridge logistic regression: one model per key, each fitted to its exact optimum.

MLlib fits one model per call, and a grouped pandas function would load a whole sport into one
task. Here a model with few distinct examples is solved in a single task. A larger model is
warm-started from a single-task fit on a subsample, then refined with Newton steps. Spark aggregates
their gradients and Hessians over all examples, for all such models in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from podiumflow.operators.joins import hot_keys_for_join, salted_join
from podiumflow.operators.reshaping import union_all
from podiumflow.sources.schemas import ddl
from podiumflow.workspace import materialize

MAX_ITERATIONS = 200
# Newton's method converges quadratically, so the error after a step this small is negligible.
STEP_TOLERANCE = 1e-7
# A loss within this relative tolerance of the best so far differs only by floating-point error.
LOSS_TOLERANCE = 1e-12


def log_odds_sql(n_features: int) -> str:
    """Return SQL for the log-odds of a row with `offset`, `features` and `coefficients`."""
    terms = (f"features[{i}] * coefficients[{i}]" for i in range(n_features))
    return " + ".join(["offset", *terms])


def probability_sql(n_features: int) -> str:
    """Return SQL for the probability of a row with `offset`, `features` and `coefficients`."""
    return f"1 / (1 + exp(-({log_odds_sql(n_features)})))"


def fit_logistic(
    cells: DataFrame,
    keys: Sequence[str],
    n_features: int,
    cells_per_task: int = 100_000,
    feature_sets: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Fit `coefficients` per non-null key, minimising log loss + `penalty` / 2 * squared L2 norm.

    Each row of `cells` aggregates `n` identical examples, `n_won` of them positive, with an array
    of `features` and a fixed log-odds `offset`. `penalty` must be positive and constant within a
    key. The result also includes each model's `n_examples` and `n_won`.

    `feature_sets` maps names to indices in `features`. If given, one model is fitted per key and
    `feature_set`, without duplicating the cells. Excluded features get a coefficient of zero.
    """
    indices_by_set = (
        {"all": range(n_features)} if feature_sets is None else feature_sets
    )
    masks = {
        name: [float(i in indices) for i in range(n_features)]
        for name, indices in indices_by_set.items()
    }
    # Every iteration rescans the cells, which is far cheaper for scalar columns than for an array.
    feature_columns = [f"_x{i}" for i in range(n_features)]
    feature_exprs = (
        f"double(features[{i}]) AS {name}" for i, name in enumerate(feature_columns)
    )
    cells = materialize(
        cells.selectExpr(*keys, *feature_exprs, "offset", "n", "n_won", "penalty"),
        "cells",
    )
    # There are fewer models than cells, so the models are broadcast whenever the cells could be.
    hot_keys = hot_keys_for_join(cells, cells, keys)
    totals = cells.groupBy(*keys).agg(
        expr("sum(n) AS n_examples"),
        expr("sum(n_won) AS n_won"),
        expr("max(penalty) AS penalty"),
        expr(f"ceil(count(*) / {cells_per_task}) AS n_shares"),
    )
    # Once Spark knows this table is small, it selects each subsample without shuffling the rest.
    group_stats = materialize(totals, "sizes")
    subsamples = salted_join(
        cells, group_stats.select(*keys, "n_shares"), keys, hot=hot_keys
    ).where(
        f"pmod(xxhash64({', '.join(feature_columns)}, offset, n, n_won), n_shares) = 0"
    )

    def fit_feature_sets(key: tuple, subsample: pd.DataFrame) -> pd.DataFrame:
        features = subsample[feature_columns].to_numpy()
        fits = (
            (name, _fit_subsample(subsample, features * mask))
            for name, mask in masks.items()
        )
        return pd.DataFrame([(*key, *fit) for fit in fits])

    key_types = {name: dict(cells.dtypes)[name] for name in keys} | {"_set": "string"}
    warm_starts = subsamples.groupBy(*keys).applyInPandas(
        fit_feature_sets, ddl(key_types | {"start": "array<double>"})
    )
    mask_structs = (struct(lit(name), lit(mask)) for name, mask in masks.items())
    model_specs = group_stats.select(
        "*", inline(array(*mask_structs)).alias("_set", "_used")
    )
    model_keys = list(key_types)
    models = model_specs.join(warm_starts, model_keys, "left").selectExpr(
        "* EXCEPT (n_shares, start)",
        f"nvl(start, array_repeat(0D, {n_features})) AS coefficients",
        "coefficients AS best",
        "double('inf') AS best_loss",
        "n_shares = 1 AS converged",
    )

    converged_models = []
    output_keys = keys if feature_sets is None else [*keys, "_set AS feature_set"]
    for _ in range(MAX_ITERATIONS):
        models = materialize(models, "models")
        converged_models.append(models.where("converged"))
        models = models.where("NOT converged")
        if models.isEmpty():
            return union_all(converged_models).selectExpr(
                *output_keys, "n_examples", "n_won", "coefficients"
            )
        model_cells = salted_join(
            cells, models.select(*model_keys, "coefficients"), keys, hot=hot_keys
        )
        derivatives = _compute_derivatives(model_cells, model_keys, feature_columns)
        models = models.join(derivatives, model_keys).mapInPandas(
            _apply_newton_steps, models.schema
        )
    raise ArithmeticError(
        f"A logistic regression did not converge in {MAX_ITERATIONS} steps."
    )


def _newton_step(
    model: dict, log_loss: float, gradient: np.ndarray, hessian: np.ndarray
) -> dict:
    """Return the model after a Newton step, or backtrack halfway if the loss has increased."""
    coefficients = model["coefficients"]
    penalty = model["penalty"]
    loss = log_loss + penalty / 2 * coefficients @ coefficients
    if loss > model["best_loss"] * (1 + LOSS_TOLERANCE):
        return model | {"coefficients": (coefficients + model["best"]) / 2}
    step = np.linalg.solve(
        hessian + penalty * np.eye(len(coefficients)), gradient + penalty * coefficients
    )
    return model | {
        "coefficients": coefficients - step,
        "best": coefficients,
        "best_loss": loss,
        "converged": np.abs(step).max() < STEP_TOLERANCE,
    }


def _fit_subsample(cells: pd.DataFrame, x: np.ndarray) -> np.ndarray:
    """Fit one model on a subsample with feature matrix `x`, reweighted to represent all cells."""
    offset = cells["offset"].to_numpy()
    n, n_won = (
        (cells[column] * cells["n_shares"]).to_numpy(float) for column in ("n", "n_won")
    )
    penalty = cells["penalty"].iloc[0]
    model = dict(coefficients=np.zeros(x.shape[1]), penalty=penalty, best_loss=np.inf)
    for _ in range(MAX_ITERATIONS):
        log_odds = offset + x @ model["coefficients"]
        p = np.exp(-np.logaddexp(0, -log_odds))
        model = _newton_step(
            model | {"converged": False},
            log_loss=n @ np.logaddexp(0, log_odds) - n_won @ log_odds,
            gradient=x.T @ (n * p - n_won),
            hessian=(x.T * (n * p * (1 - p))) @ x,
        )
        # Even a tiny step can shift the log-odds of an example with an extreme feature value.
        max_log_odds_change = np.abs(x @ (model["coefficients"] - model["best"])).max()
        if model["converged"] and max_log_odds_change < STEP_TOLERANCE:
            break
    return model["coefficients"]


def _apply_newton_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply `_newton_step` to each model row joined with its `_compute_derivatives` output."""
    for models in batches:
        masks = models["_used"]
        gradients = map(np.multiply, models.pop("gradient"), masks)
        hessians = (
            np.stack(h) * np.outer(mask, mask)
            for h, mask in zip(models.pop("hessian"), masks)
        )
        step_inputs = models.pop("log_loss"), gradients, hessians
        yield pd.DataFrame(map(_newton_step, models.to_dict("records"), *step_inputs))


def _compute_derivatives(
    model_cells: DataFrame, keys: Sequence[str], feature_columns: Sequence[str]
) -> DataFrame:
    """Compute each model's unpenalised `log_loss`, `gradient` and `hessian` at its coefficients."""
    log_odds = " + ".join(
        [
            "offset",
            *(f"{name} * coefficients[{i}]" for i, name in enumerate(feature_columns)),
        ]
    )

    def array_sql(items) -> str:
        return f"array({', '.join(items)})"

    # Order the factors consistently so Spark computes each symmetric pair of entries only once.
    hessian = array_sql(
        array_sql(
            f"sum(curvature * {min(a, b)} * {max(a, b)})" for b in feature_columns
        )
        for a in feature_columns
    )
    return (
        model_cells.selectExpr("*", f"{log_odds} AS z", "1 / (1 + exp(-z)) AS p")
        .selectExpr("*", "n * p - n_won AS residual", "n * p * (1 - p) AS curvature")
        .groupBy(*keys)
        .agg(
            expr(
                "sum(n * (greatest(z, 0) + log1p(exp(-abs(z)))) - n_won * z) AS log_loss"
            ),
            expr(
                f"{array_sql(f'sum(residual * {a})' for a in feature_columns)} AS gradient"
            ),
            expr(f"{hessian} AS hessian"),
        )
    )
