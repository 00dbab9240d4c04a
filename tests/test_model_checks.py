"""Tests for feature and model evaluation jobs: shrinkage, feature lift and population drift."""

import datetime as dt
import math

import numpy as np

from podiumflow.models.feature_lift import (
    FEATURE_SETS,
    compare_feature_sets,
    entry_features,
    medal_model_feature_lift,
)
from podiumflow.models.metrics import roc_auc
from podiumflow.models.monitoring import population_stability_index
from podiumflow.models.shrinkage import shrink_means
from tests import brute_force
from tests.builders import table
from tests.compare import assert_rows, collect_tuples

ENTRIES_SCHEMA = (
    "sport string, held_on date, height double, weight double, n_rivals bigint, "
    "rivals_height double, rivals_weight double, career_starts bigint, recent_starts bigint, "
    "recent_medals bigint, won boolean"
)
MOMENTS_SCHEMA = (
    "sport string, medal string, sex string, country_noc string, measure string, "
    "n_athletes bigint, own_mean double, variance double"
)


def test_auc_from_counts_matches_row_level_auc(spark, unfriendly):
    rng = np.random.default_rng(4)
    probability = rng.random(500).round(2)
    won = rng.random(500) < probability
    rows = [(None, p, 1, int(w)) for p, w in zip(probability, won)]
    rows += [("all tied", 0.5, 10, 3), ("no winner", 0.1, 5, 0)]
    counts_df = table(
        spark, "key string, probability double, n bigint, n_won bigint", rows
    )
    expected = float(brute_force.roc_auc(won, probability))
    auc_df = roc_auc(counts_df, ["key"])
    assert_rows(auc_df, [(None, expected), ("all tied", 0.5), ("no winner", None)])


def test_build_feature_set_log_loss_matches_reference_regression(spark, data_dir):
    expected = []
    for sport, entries in entry_features(spark, data_dir).toPandas().groupby("sport"):
        scaled = ((entries[["height", "weight"]].to_numpy() - [175, 70]) / 10).clip(
            -4, 4
        )
        x = np.insert(scaled, 0, 1, axis=1)
        won = entries["won"].to_numpy()
        is_test = (entries["held_on"] >= dt.date(2022, 1, 1)).to_numpy()
        if is_test.any() and not is_test.all():
            p = brute_force.predict_probabilities(
                x[is_test], brute_force.fit_ridge_logistic(x[~is_test], won[~is_test])
            )
            loss = -np.log(np.where(won[is_test], p, 1 - p)).mean()
            expected.append(
                (sport, int((~is_test).sum()), int(is_test.sum()), float(loss))
            )

    lift_df = medal_model_feature_lift(spark, data_dir)
    scores_df = lift_df.select("feature_set", "sport", "n_train", "n_test", "log_loss")
    scores_by_set = {
        name: rows
        for (name,), rows in brute_force.group_rows(
            collect_tuples(scores_df), 1
        ).items()
    }
    assert_rows(scores_by_set["build"], expected, tolerance=1e-8)
    assert scores_by_set.keys() == FEATURE_SETS.keys()
    assert all(len(rows) == len(expected) for rows in scores_by_set.values())


def test_only_predictive_features_improve_auc(spark):
    rows = []
    for held_on in (dt.date(2021, 12, 31), dt.date(2022, 1, 1)):
        for in_form, is_tallest in [
            (a, b) for a in (False, True) for b in (False, True)
        ] * 10:
            features = (
                175.0,
                70.0,
                14,
                165.0 if is_tallest else 185.0,
                None,
                9,
                9,
                9 * in_form,
            )
            rows.append(("by form", held_on, *features, in_form))
            rows.append(("by height", held_on, *features, is_tallest))
    comparison_df = compare_feature_sets(
        table(spark, ENTRIES_SCHEMA, rows), first_test_year=2022
    )
    assert_rows(
        comparison_df.select("sport", "feature_set", "roc_auc"),
        [
            (sport, name, 1.0 if predictive_group in groups else 0.5)
            for sport, predictive_group in (("by form", "form"), ("by height", "field"))
            for name, groups in FEATURE_SETS.items()
        ],
    )


def test_shrinkage_reduces_mean_squared_error(spark):
    rng = np.random.default_rng(6)
    true_means = {f"country {i}": rng.normal(178, 2) for i in range(200)}
    samples = {
        name: rng.normal(mean, 8, rng.integers(1, 12))
        for name, mean in true_means.items()
    }
    rows = [
        (
            "judo",
            None,
            None,
            name,
            "height",
            len(heights),
            heights.mean(),
            heights.var(),
        )
        for name, heights in samples.items()
    ]
    means_pdf = (
        shrink_means(table(spark, MOMENTS_SCHEMA, rows))
        .toPandas()
        .sort_values("n_athletes")
    )
    errors = means_pdf[["shrunk_mean", "own_mean"]].sub(
        means_pdf["country_noc"].map(true_means), axis=0
    )
    shrunk_mse, raw_mse = (errors**2).mean()
    assert shrunk_mse < raw_mse / 3
    assert means_pdf["credibility"].is_monotonic_increasing


def test_shrinkage_preserves_mean_of_group_without_peers(spark):
    moments_df = table(
        spark, MOMENTS_SCHEMA, [("polo", None, None, None, "weight", 3, 71.0, 4.0)]
    )
    assert_rows(shrink_means(moments_df).select("shrunk_mean"), [(71.0,)])


def test_psi_compares_proportions_not_counts(spark):
    rows = [
        ("same", "sex", None, 1, 4),
        ("same", "sex", "male", 4, 13),
        ("swapped", "sex", "female", 0, 4),
        ("swapped", "sex", "male", 4, 0),
        ("not live", "sex", "male", 9, 0),
    ]
    schema = "sport string, feature string, band string, n_stored bigint, n_live bigint"
    psi_df = population_stability_index(table(spark, schema, rows)).select(
        "sport", "psi"
    )
    assert_rows(psi_df, [("same", 0.0), ("swapped", 2 * 0.8 * math.log(9))])
