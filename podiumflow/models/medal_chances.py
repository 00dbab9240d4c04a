"""Per-sport models that predict each entry's medal probability.

The baseline is the medal rate of the entrant's country in the sport, shrunk towards the sport's
overall rate when the country has few starts. A logistic regression on height, weight and sex then
adjusts those log-odds. Each model is one row, so models can be stored and joined as a table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import PLAUSIBLE_HEIGHT, PLAUSIBLE_WEIGHT, PROFILE_COLUMNS
from podiumflow.models.examples import (
    to_example_counts,
    example_counts,
    examples,
    sum_example_counts,
)
from podiumflow.models.logistic import fit_logistic, probability_sql
from podiumflow.models.metrics import brier_score_sql, log_loss_sql
from podiumflow.operators.joins import salted_join
from podiumflow.plans.silver import Silver
from podiumflow.sources.versioned import VersionedTable
from podiumflow.workspace import materialize, scratch_folder

# The prior assumes three medals among fifteen entrants and has a pseudocount of five starts.
PRIOR_PROBABILITY = 0.2
_PRIOR_PSEUDOCOUNT = 5

# Impute missing or implausible measurements (e.g. a height of 1780) with a typical value and clip
# extreme ones, so that neither can distort a sport's model or predict a certain win.
_SCALED_HEIGHT_SQL = (
    f"IF({PLAUSIBLE_HEIGHT}, least(greatest((height - 175) / 10, -4), 4), 0)"
)
_SCALED_WEIGHT_SQL = (
    f"IF({PLAUSIBLE_WEIGHT}, least(greatest((weight - 70) / 10, -4), 4), 0)"
)
FEATURES = {
    "base": "1D",
    "female": "IF(sex = 'female', 1D, 0D)",
    "male": "IF(sex = 'male', 1D, 0D)",
    "height": _SCALED_HEIGHT_SQL,
    "weight": _SCALED_WEIGHT_SQL,
    "height_squared": f"pow({_SCALED_HEIGHT_SQL} / 2, 2)",
    "weight_squared": f"pow({_SCALED_WEIGHT_SQL} / 2, 2)",
}
_LINEAR_FEATURES = ("base", "female", "male", "height", "weight")
_OFFSET_SQL = "nvl(country_log_odds[nvl(country_noc, '')], sport_log_odds) AS offset"

MODEL_TYPES = {
    "sport": "string",
    "candidate": "string",
    "n_examples": "bigint",
    "sport_log_odds": "double",
    "country_log_odds": "map<string, double>",
    "coefficients": "array<double>",
}


@dataclass(frozen=True)
class ModelCandidate:
    """A candidate model configuration. With no `features`, it is just a lookup of medal rates.

    `smoothing` is the pseudocount of starts, at the sport's medal rate, added to every country.
    """

    name: str
    features: tuple[str, ...] = _LINEAR_FEATURES
    penalty: float = 1.0
    smoothing: float = 20.0

    def sql(self) -> str:
        """Return the candidate as a SQL struct expression."""
        feature_mask = ", ".join(
            "1D" if name in self.features else "0D" for name in FEATURES
        )
        family = "logistic" if self.features else "share"
        return f"""struct(
            '{self.name}' AS candidate, '{family}' AS family,
            '{" ".join(self.features)}' AS feature_names, array({feature_mask}) AS used,
            {self.penalty}D AS penalty, {self.smoothing}D AS smoothing)"""


DEFAULT_CANDIDATE = ModelCandidate("linear")
CANDIDATES = (
    DEFAULT_CANDIDATE,
    ModelCandidate("linear_cautious", penalty=20.0, smoothing=100.0),
    ModelCandidate("linear_without_country", smoothing=1e15),
    ModelCandidate("quadratic", features=tuple(FEATURES)),
    ModelCandidate("country_share", features=()),
    ModelCandidate("sport_share", features=(), smoothing=1e15),
)


def _explode_candidates(
    df: DataFrame, candidates: Sequence[ModelCandidate]
) -> DataFrame:
    return df.selectExpr(
        "*", f"inline(array({', '.join(c.sql() for c in candidates)}))"
    )


def _baseline_log_odds(
    counts: DataFrame, candidates: Sequence[ModelCandidate]
) -> DataFrame:
    """Compute the smoothed sport log-odds and a map of country log-odds per sport and candidate."""
    medal_rate_sql = f"(sum(n_won) + {PRIOR_PROBABILITY * _PRIOR_PSEUDOCOUNT}D) / (sum(n) + {_PRIOR_PSEUDOCOUNT})"
    sport_stats = (
        sum_example_counts(counts, "sport", expr("nvl(country_noc, '') AS country"))
        .groupBy("sport")
        .agg(
            expr(f"{medal_rate_sql} AS share"),
            expr(
                "map_from_entries(collect_list(struct(country, struct(n, n_won)))) AS records"
            ),
        )
    )
    return _explode_candidates(sport_stats, candidates).selectExpr(
        "sport",
        "candidate",
        "used",
        "penalty",
        "ln(share / (1 - share)) AS sport_log_odds",
        """transform_values(records, (country, record) -> ln(
            (record.n_won + smoothing * share)
            / (record.n - record.n_won + smoothing * (1 - share)))) AS country_log_odds""",
    )


def train(
    counts: DataFrame, candidates: Sequence[ModelCandidate] = (DEFAULT_CANDIDATE,)
) -> DataFrame:
    """Train one model per sport and candidate from example counts."""
    counts = materialize(
        sum_example_counts(counts, "sport", *PROFILE_COLUMNS), "example-counts"
    )
    baselines = _baseline_log_odds(counts, candidates)
    # Mask a candidate's unused features to zero, which also makes their coefficients zero.
    features_sql = ", ".join(
        f"used[{i}] * {sql}" for i, sql in enumerate(FEATURES.values())
    )
    keys = ["sport", "candidate"]
    cells = sum_example_counts(
        salted_join(counts, baselines, ["sport"]),
        *keys,
        "penalty",
        expr(f"array({features_sql}) AS features"),
        expr(_OFFSET_SQL),
    )
    return baselines.join(fit_logistic(cells, keys, len(FEATURES)), keys).select(
        *MODEL_TYPES
    )


def predict(entries: DataFrame, models: DataFrame) -> DataFrame:
    """Add each model's `candidate` and `probability` to entries with a cleaned sport and profile.

    Entries whose sport has no model fall back to `PRIOR_PROBABILITY`.
    """
    return (
        salted_join(entries, models, ["sport"], "left")
        .selectExpr(
            "*", f"array({', '.join(FEATURES.values())}) AS features", _OFFSET_SQL
        )
        .selectExpr(
            *entries.columns,
            "candidate",
            f"nvl({probability_sql(len(FEATURES))}, {PRIOR_PROBABILITY}D) AS probability",
        )
    )


def model_store(spark: SparkSession, path: str) -> VersionedTable:
    """Return the model table. Saving replaces all models atomically and keeps earlier versions."""
    return VersionedTable(spark, path, MODEL_TYPES, keep=None)


def _split_by_year(counts: DataFrame, validation_fraction: float) -> DataFrame:
    """Flag training rows as `is_earlier`, holding out each sport's latest years for validation.

    Whole years are held out until they cover `validation_fraction` of the sport's examples. Its
    first year is always used for training.
    """
    sport_window = "OVER (PARTITION BY sport)"
    n_later_sql = "sum(n) OVER (PARTITION BY sport ORDER BY held_year DESC) - n"
    year_splits = sum_example_counts(counts, "sport", "held_year").selectExpr(
        "sport",
        "held_year",
        f"""{n_later_sql} >= {validation_fraction}D * sum(n) {sport_window}
            OR held_year = min(held_year) {sport_window} AS is_earlier""",
    )
    return salted_join(counts, year_splits, ["sport", "held_year"])


def compare_candidates(
    counts: DataFrame,
    candidates: Sequence[ModelCandidate] = CANDIDATES,
    validation_fraction: float = 0.2,
) -> DataFrame:
    """Train all candidates on each sport's earlier years and validate them on its latest years.

    The candidate with the lowest log loss is marked `chosen`, with ties broken by candidate order.
    A sport with a single year falls back to the first candidate, marked `by_default`. Model
    selection is independent for each sport.
    """
    counts = materialize(_split_by_year(counts, validation_fraction), "split-counts")
    models = materialize(train(counts.filter("is_earlier"), candidates), "candidates")
    log_loss = log_loss_sql("probability")
    brier = brier_score_sql("probability")
    scores = (
        predict(counts.filter("NOT is_earlier"), models)
        .groupBy("sport", "candidate")
        .agg(expr(f"{log_loss} AS log_loss"), expr(f"{brier} AS brier"))
    )
    split_sizes = counts.groupBy("sport").agg(
        expr("sum(IF(is_earlier, n, 0)) AS n_train"),
        expr("sum(IF(is_earlier, 0, n)) AS n_validation"),
    )
    candidate_names = ", ".join(f"'{candidate.name}'" for candidate in candidates)
    rank_order = f"round(log_loss, 9) NULLS LAST, array_position(array({candidate_names}), candidate)"
    return (
        _explode_candidates(split_sizes, candidates)
        .drop("used")
        .join(scores, ["sport", "candidate"], "left")
        .selectExpr(
            "*", f"rank() OVER (PARTITION BY sport ORDER BY {rank_order}) = 1 AS chosen"
        )
        .selectExpr("*", "chosen AND log_loss IS NULL AS by_default")
    )


def tune(
    counts: DataFrame,
    store: VersionedTable,
    candidates: Sequence[ModelCandidate] = CANDIDATES,
) -> DataFrame:
    """Save each sport's best candidate, refitted on all of `counts`, and return the comparison."""
    counts = materialize(counts, "example-counts")
    comparison = materialize(compare_candidates(counts, candidates), "comparison")
    best_candidates = comparison.filter("chosen")
    store.replace(
        train(counts, candidates).join(best_candidates, ["sport", "candidate"], "semi")
    )
    return comparison


def compute_calibration(predicted_counts: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean prediction and the observed medal rate per sport and `probability` bin."""
    bin_sql = (
        f"least(floor(probability * {n_bins}), {n_bins - 1}) / {n_bins} AS band_start"
    )
    return predicted_counts.groupBy("sport", expr(bin_sql)).agg(
        expr("sum(n) AS n_examples"),
        expr("sum(n * probability) / sum(n) AS mean_probability"),
        expr("sum(n_won) / sum(n) AS share_won"),
    )


def medal_model_per_sport(
    spark: SparkSession, data_dir: str, first_test_year: int = 2022
) -> DataFrame:
    """Train and save one medal model per sport, and return predictions for the test years."""
    examples_df = materialize(
        examples(Silver.from_dataset(spark, data_dir)), "examples"
    )
    train_df = examples_df.filter(f"held_year < {first_test_year}")
    test_df = examples_df.filter(f"held_year >= {first_test_year}")
    store = model_store(spark, scratch_folder(spark, "medal-models"))
    store.replace(train(to_example_counts(train_df)))
    predictions = predict(test_df, store.read())
    return predictions.select("result_id", "athlete_id", "sport", "won", "probability")


def medal_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each sport's model family, features and hyperparameters by validating on later years.

    Returns one row per sport and candidate with its hyperparameters, the training and validation
    set sizes, its validation `log_loss` and `brier` score, and whether it was `chosen` and saved.
    """
    store = model_store(spark, scratch_folder(spark, "medal-models"))
    return tune(example_counts(Silver.from_dataset(spark, data_dir)), store)


def medal_model_calibration(
    spark: SparkSession, data_dir: str, first_test_year: int = 2022
) -> DataFrame:
    """Report how well each sport's medal probabilities are calibrated on the test years."""
    counts = materialize(
        example_counts(Silver.from_dataset(spark, data_dir)), "example-counts"
    )
    models = train(counts.filter(f"held_year < {first_test_year}"))
    return compute_calibration(
        predict(counts.filter(f"held_year >= {first_test_year}"), models)
    )
