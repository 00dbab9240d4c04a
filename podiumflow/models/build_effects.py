"""Effects of height, weight and sex alone on medal odds, with a walk-forward backtest.

This is the simple, interpretable model; see `medal_chances` for the one used to price entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from podiumflow.models.examples import example_counts, sum_example_counts
from podiumflow.models.logistic import fit_logistic, probability_sql
from podiumflow.models.metrics import brier_score_sql
from podiumflow.operators.joins import salted_join
from podiumflow.plans.silver import Silver
from podiumflow.workspace import materialize

# Height and weight are centred on a typical athlete and scaled to units of 10 cm and 10 kg.
FEATURES = {
    "base": "1D",
    "height": "(height - 175) / 10",
    "weight": "(weight - 70) / 10",
    "female": "IF(sex = 'female', 1D, 0D)",
}


def _build_training_cells(counts: DataFrame, *keys: str) -> DataFrame:
    feature_columns = [expr(sql).alias(name) for name, sql in FEATURES.items()]
    return sum_example_counts(counts, *keys, *feature_columns).selectExpr(
        "*",
        f"array({', '.join(FEATURES)}) AS features",
        "0D AS offset",
        "1D AS penalty",
    )


def compute_odds_ratios(counts: DataFrame) -> DataFrame:
    """Return each sport's baseline odds (a typical male athlete) and per-feature odds ratios."""
    models = fit_logistic(
        _build_training_cells(counts, "sport"), ["sport"], len(FEATURES)
    )
    odds_exprs = [
        f"exp(coefficients[{i}]) AS {name}_odds" for i, name in enumerate(FEATURES)
    ]
    return models.selectExpr("sport", "n_examples", "n_won", *odds_exprs)


def evaluate_walk_forward(counts: DataFrame) -> DataFrame:
    """Compute the Brier score per sport and year, using a model trained on the earlier years.

    The baseline predicts the training medal rate. All sport and year models are fitted together.
    """
    counts = materialize(
        sum_example_counts(counts, "sport", "held_year", "sex", "height", "weight"),
        "example-counts",
    )
    years = sorted(year for (year,) in counts.select("held_year").distinct().collect())
    later_years = F.filter(
        lit(years).cast("array<int>"), lambda year: year > col("held_year")
    )
    keys = ["sport", "held_year"]
    training_cells = _build_training_cells(
        counts.withColumn("held_year", explode(later_years)), *keys
    )
    models = fit_logistic(training_cells, keys, len(FEATURES)).selectExpr(
        *keys,
        "coefficients",
        "n_examples AS n_train",
        "n_won / n_examples AS share_won",
    )
    return (
        salted_join(_build_training_cells(counts, *keys), models, keys)
        .groupBy(*keys, "n_train")
        .agg(
            expr("sum(n) AS n_test"),
            expr(f"{brier_score_sql(probability_sql(len(FEATURES)))} AS brier"),
            expr(f"{brier_score_sql('share_won')} AS baseline_brier"),
        )
    )


def medal_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how height, weight and sex affect the odds of a medal in each sport.

    A `height_odds` of 1.2 means that an extra 10 cm raises the odds by 20%.
    """
    return compute_odds_ratios(example_counts(Silver.from_dataset(spark, data_dir)))


def medal_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the per-sport models year by year, each trained only on earlier years.

    A model outperforms the baseline when its `brier` score is below `baseline_brier`.
    """
    return evaluate_walk_forward(example_counts(Silver.from_dataset(spark, data_dir)))
