"""Weight prediction from height and sex, for imputing missing or unparseable athlete weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import BIO_TABLE, MEASURES, PLAUSIBLE_HEIGHT
from podiumflow.operators.cleaning import cast_to_finite_double
from podiumflow.operators.joins import collapse_duplicates, salted_join
from podiumflow.plans.silver import silver_profiles
from podiumflow.sources.dataset import read_table
from podiumflow.workspace import materialize

# Fallback prediction, in kilograms, when there are no weights to train on.
TYPICAL_WEIGHT = 70.0
# Residual size, in kilograms, beyond which an observation's influence is capped.
_HUBER_DELTA = 15.0
_IRLS_ITERATIONS = 5
_CENTERED_HEIGHT_SQL = "(height - 175)"
_PREDICTION_SQL = f"level + slope * {_CENTERED_HEIGHT_SQL}"
# Terms whose weighted sums are the sufficient statistics for the regression.
_REGRESSION_TERMS = {
    "s": "1",
    "sx": _CENTERED_HEIGHT_SQL,
    "sy": "weight",
    "sxx": f"{_CENTERED_HEIGHT_SQL} * {_CENTERED_HEIGHT_SQL}",
    "sxy": f"weight * {_CENTERED_HEIGHT_SQL}",
}


def predict_weights(
    silver_bio: DataFrame, prior_sample_size: float = 10.0
) -> DataFrame:
    """Add `predicted_weight` to the rows with a plausible height, using a linear model per sex.

    Huber regression trains on every weight while limiting the influence of outliers. Each fit also
    includes the pooled data for all athletes, scaled to `prior_sample_size` rows, which shrinks a
    sex with few rows smoothly towards the pooled fit.
    """
    typed_bio = cast_to_finite_double(
        silver_bio.select("athlete_id", "sex", *MEASURES), MEASURES
    )
    athletes = materialize(typed_bio.filter(PLAUSIBLE_HEIGHT), "athletes")
    samples = materialize(collapse_duplicates(athletes.drop("athlete_id")), "builds")
    coefficients = samples.selectExpr(
        "sex", f"{TYPICAL_WEIGHT}D AS level", "0D AS slope"
    ).distinct()
    for _ in range(_IRLS_ITERATIONS):
        coefficients = _refit_weighted_lines(
            salted_join(samples, coefficients, ["sex"], nulls_match=True),
            prior_sample_size,
        )
    return salted_join(athletes, coefficients, ["sex"], nulls_match=True).selectExpr(
        *athletes.columns, f"{_PREDICTION_SQL} AS predicted_weight"
    )


def _refit_weighted_lines(samples: DataFrame, prior_sample_size: float) -> DataFrame:
    """Refit each sex's line by weighted least squares, downweighting large current residuals."""
    sample_weight_sql = f"n_copies * {_HUBER_DELTA}D / greatest(abs(weight - ({_PREDICTION_SQL})), {_HUBER_DELTA}D)"
    sum_exprs = (
        expr(
            f"nvl(sum({sample_weight_sql} * {term}) FILTER (WHERE weight IS NOT NULL), 0) AS {name}"
        )
        for name, term in _REGRESSION_TERMS.items()
    )
    sums = materialize(samples.groupBy("sex").agg(*sum_exprs), "sums")
    pooled = sums.selectExpr(
        *(f"nvl(sum({name}), 0) AS {name}" for name in _REGRESSION_TERMS)
    ).first()
    prior_scale = prior_sample_size / pooled.s if pooled.s else 0.0
    shrunk_sum_exprs = (
        f"{name} + {prior_scale * pooled[name]}D AS {name}"
        for name in _REGRESSION_TERMS
    )
    # The ridge term of 1 keeps the slope at zero when all heights are equal.
    return sums.selectExpr("sex", *shrunk_sum_exprs).selectExpr(
        "sex",
        "IF(s > 0, (sxy - sx * sy / s) / (sxx - sx * sx / s + 1), 0) AS slope",
        f"IF(s > 0, (sy - slope * sx) / s, {TYPICAL_WEIGHT}D) AS level",
    )


def weight_from_height_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weight from height and sex, so athletes with an invalid weight can be retained."""
    return predict_weights(silver_profiles(read_table(spark, data_dir, BIO_TABLE)))
