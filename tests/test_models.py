"""Tests that models match brute-force reference implementations or are accurate on unseen data."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from podiumflow.domain import BIO_TABLE, RESULTS_TABLE
from podiumflow.models.body_types import body_type_clusters, cluster_body_types
from podiumflow.models.build_effects import (
    medal_model_backtest,
    medal_model_coefficients,
)
from podiumflow.models.examples import example_counts, examples
from podiumflow.models.logistic import fit_logistic
from podiumflow.models.medal_chances import (
    PRIOR_PROBABILITY,
    compare_candidates,
    medal_model_calibration,
    medal_model_per_sport,
    medal_model_tuning,
    model_store,
    predict,
    train,
    tune,
)
from podiumflow.models.ratings import athlete_ratings, compute_yearly_ratings
from podiumflow.models.strength import country_strength, fit_country_strengths
from podiumflow.models.weights import (
    TYPICAL_WEIGHT,
    predict_weights,
    weight_from_height_model,
)
from podiumflow.plans.silver import Silver
from podiumflow.sources.dataset import read_table
from tests import brute_force
from tests.brute_force import group_rows, roc_auc
from tests.builders import bio, results, table
from tests.compare import assert_rows, sql_rows, collect_tuples

JOBS = [
    athlete_ratings,
    country_strength,
    medal_model_coefficients,
    medal_model_backtest,
    medal_model_per_sport,
    medal_model_calibration,
    medal_model_tuning,
    body_type_clusters,
    weight_from_height_model,
]
PLACEMENTS_SQL = """
SELECT min(min(year(held_at))) OVER (PARTITION BY contest_id), contest_id, athlete_id, min(place)
FROM athlete_event_results
WHERE COLUMNS('contest_id|athlete_id|place|held_at') IS NOT NULL
GROUP BY contest_id, athlete_id
"""
DESIGN_MATRIX_SQL = """
SELECT sport, held_year, won::INT,
    1, (height - 175) / 10, (weight - 70) / 10, coalesce(sex = 'female', false)::INT
FROM examples
"""
COUNTS_SCHEMA = (
    "sport string, held_year int, sex string, country_noc string, "
    "height double, weight double, n bigint, n_won bigint"
)


def build_design_matrices(data_dir):
    """Yield (sport, years, labels, feature matrix) for each sport's examples."""
    for (sport,), rows in group_rows(sql_rows(data_dir, DESIGN_MATRIX_SQL), 1).items():
        matrix = np.array(rows, dtype=float)
        yield sport, matrix[:, 0], matrix[:, 1], matrix[:, 2:]


def test_ratings_match_pairwise_elo(result_of, data_dir):
    assert_rows(
        result_of(athlete_ratings, data_dir),
        brute_force.compute_elo_ratings(sql_rows(data_dir, PLACEMENTS_SQL)),
    )


def test_rating_interpolation_preserves_precision(spark, awkward_dir, unfriendly):
    ratings_df = compute_yearly_ratings(read_table(spark, awkward_dir, RESULTS_TABLE))
    assert_rows(
        ratings_df,
        brute_force.compute_elo_ratings(sql_rows(awkward_dir, PLACEMENTS_SQL)),
        tolerance=1e-13,
    )


def test_unbeaten_country_has_finite_strength(spark):
    entries = [
        (n, country, place) for n in range(500) for place, country in enumerate("abc")
    ]
    results_df = results(
        spark, "sport contest_id country_noc place", *(("judo", *e) for e in entries)
    )
    expected = brute_force.fit_bradley_terry(*brute_force.count_games_and_wins(entries))
    assert_rows(
        fit_country_strengths(results_df).select("country_noc", "strength"),
        expected.items(),
        1e-8,
    )


def test_distributed_logistic_fit_matches_reference(spark, unfriendly):
    rng = np.random.default_rng(3)
    x = np.column_stack([np.ones(400), rng.normal(size=(400, 2))])
    x[:3, 1] = [160, -17, 40]
    labels = {
        "mixed": rng.random(400)
        < brute_force.predict_probabilities(x, np.array([-1, 1, 0.5]))
    }
    labels["mixed"][0] = False
    labels["never"] = np.zeros(400, bool)
    rows = [
        (key, *row[1:], int(w)) for key, won in labels.items() for row, w in zip(x, won)
    ]
    cells_df = table(
        spark, "key string, a double, b double, n_won bigint", rows
    ).selectExpr(
        "*", "array(1D, a, b) AS features", "0D AS offset", "1L AS n", "1D AS penalty"
    )
    models_df = fit_logistic(cells_df, ["key"], 3, cells_per_task=100)
    for key, coefficients in collect_tuples(models_df.select("key", "coefficients")):
        expected = brute_force.fit_ridge_logistic(x, labels.pop(key))
        assert coefficients == pytest.approx(expected, abs=1e-8)
    assert not labels


def test_medal_model_generalizes_to_holdout_years_without_label_leakage(
    spark, result_of, sample_dir, tmp_path
):
    predictions_df = result_of(medal_model_per_sport, sample_dir)
    won, probability = zip(*collect_tuples(predictions_df.select("won", "probability")))
    assert roc_auc(won, probability) >= 0.7
    assert abs(np.mean(probability) - np.mean(won)) <= 0.05

    revoked_medal = expr("IF(year(held_at) >= 2022, 'revoked:' || trim(medal), medal)")
    relabeled_df = read_table(spark, sample_dir, RESULTS_TABLE).withColumn(
        "medal", revoked_medal
    )
    relabeled_df.write.parquet(f"{tmp_path}/{RESULTS_TABLE}.parquet")
    read_table(spark, sample_dir, BIO_TABLE).write.parquet(
        f"{tmp_path}/{BIO_TABLE}.parquet"
    )
    rerun_df = medal_model_per_sport(spark, str(tmp_path))
    assert_rows(rerun_df.drop("won"), collect_tuples(predictions_df.drop("won")))


def test_calibration_matches_binned_predictions(result_of, awkward_dir):
    predictions_df = result_of(medal_model_per_sport, awkward_dir).select(
        "sport", "probability", "won"
    )
    bins = group_rows(
        (
            (sport, int(p * 10) / 10, p, won)
            for sport, p, won in collect_tuples(predictions_df)
        ),
        2,
    )
    expected = [
        (*key, len(rows), *map(float, np.mean(rows, 0))) for key, rows in bins.items()
    ]
    assert_rows(result_of(medal_model_calibration, awkward_dir), expected)


def test_predict_falls_back_for_unknown_sports_and_countries(spark):
    counts_df = table(
        spark, COUNTS_SCHEMA, [("judo", 2020, "male", "xaa", 175.0, 70.0, 1000, 600)]
    )
    entries_df = table(
        spark,
        "sport string, sex string, country_noc string, height double, weight double",
        [("judo", "male", None, 175.0, 70.0), ("polo", "male", "xaa", 175.0, 70.0)],
    )
    probabilities = dict(
        collect_tuples(
            predict(entries_df, train(counts_df)).select("sport", "probability")
        )
    )
    assert probabilities == {
        "judo": pytest.approx(0.6, abs=0.01),
        "polo": PRIOR_PROBABILITY,
    }


def test_tuning_selects_and_saves_best_candidate_per_sport(spark, tmp_path):
    rows = []
    for year in (2019, 2020, 2021, 2022):
        for height, n_won in ((150.0, 5), (175.0, 60), (200.0, 5)):
            rows.append(
                ("middling wins", year, "male", "xaa", height, 70.0, 100, n_won)
            )
        for country, early_wins, late_wins in (("xaa", 90, 10), ("xbb", 10, 90)):
            n_won = early_wins if year <= 2020 else late_wins
            rows.append(
                ("fortunes turn", year, "male", country, 175.0, 70.0, 100, n_won)
            )
    counts_df = table(spark, COUNTS_SCHEMA, rows)
    store = model_store(spark, str(tmp_path))
    comparison_df = tune(counts_df, store)
    best_candidates = dict(
        collect_tuples(predict(counts_df, store.read()).select("sport", "candidate"))
    )
    assert best_candidates["middling wins"] == "quadratic"
    assert best_candidates["fortunes turn"] in ("sport_share", "linear_without_country")

    outlier_df = table(
        spark, COUNTS_SCHEMA, [("far future", 2032, "male", "xaa", 175.0, 70.0, 1, 1)]
    )
    with_outlier_df = compare_candidates(counts_df.union(outlier_df))
    assert_rows(
        with_outlier_df.where("sport != 'far future'"), collect_tuples(comparison_df)
    )
    assert_rows(with_outlier_df.where("by_default").select("sport"), [("far future",)])


def test_example_counts_match_row_level_totals(spark, awkward_dir):
    silver = Silver.from_dataset(spark, awkward_dir)
    totals_df = example_counts(silver).selectExpr("sum(n)", "sum(n_won)")
    assert_rows(
        totals_df,
        collect_tuples(examples(silver).selectExpr("count(*)", "count_if(won)")),
    )


def test_body_type_centroids_converge_beyond_grid_resolution(spark):
    measurements = np.random.default_rng(5).uniform(100, 101.4, size=(60, 2))
    rows = [("judo", *point) for point in measurements]
    athletes_df = table(spark, "sport string, height double, weight double", rows)
    centroid_shifts_df = (
        cluster_body_types(athletes_df, k=2, tolerance=1e-9)
        .groupBy("cluster_no")
        .agg(expr("avg(height - center_height)"), expr("avg(weight - center_weight)"))
    )
    assert_rows(centroid_shifts_df, [(0, 0.0, 0.0), (1, 0.0, 0.0)])


def test_weights_are_predicted_for_every_plausible_height(result_of, data_dir):
    predictions = collect_tuples(result_of(weight_from_height_model, data_dir))
    query = "SELECT athlete_id, sex, height, weight FROM finite_bio WHERE height BETWEEN 100 AND 250"
    assert_rows([row[:4] for row in predictions], sql_rows(data_dir, query))
    assert all(np.isfinite(row[4]) for row in predictions)
    by_input = group_rows(
        ((sex, height, pred) for _, sex, height, _, pred in predictions), 2
    )
    assert all(len(set(preds)) == 1 for preds in by_input.values())


def test_weight_model_outperforms_mean_by_sex_baseline(result_of, sample_dir):
    labeled_pdf = (
        result_of(weight_from_height_model, sample_dir)
        .dropna(subset="weight")
        .toPandas()
    )
    baseline = labeled_pdf.groupby("sex", dropna=False)["weight"].transform("mean")
    mae = (labeled_pdf["weight"] - labeled_pdf["predicted_weight"]).abs().mean()
    assert mae <= 0.9 * (labeled_pdf["weight"] - baseline).abs().mean()


def test_weight_model_uses_default_without_training_data(spark):
    predictions_df = predict_weights(bio(spark, (1, None, "xaa", "180", "heavy")))
    assert_rows(predictions_df, [(1, None, 180.0, None, TYPICAL_WEIGHT)])


def test_weight_model_is_robust_to_outliers_and_falls_back_for_sparse_groups(spark):
    male_rows = [(n, "male", "", str(160 + n), str(60 + n)) for n in range(40)]
    rows = [
        *male_rows * 5,
        (50, "male", "", "180", "1e300"),
        (51, None, "", "190", None),
    ]
    predictions_df = predict_weights(bio(spark, *rows)).where("athlete_id >= 50")
    assert_rows(
        predictions_df.select("athlete_id", "predicted_weight"),
        [(50, 80.0), (51, 90.0)],
        0.01,
    )


@pytest.mark.parametrize("cells_per_task", [100, 1000])
def test_fits_multiple_feature_sets_from_shared_input(spark, cells_per_task):
    rng = np.random.default_rng(5)
    x = np.column_stack([np.ones(300), rng.normal(size=(300, 2))])
    won = rng.random(300) < brute_force.predict_probabilities(x, np.array([-1, 1, 0.5]))
    rows = [("judo", *row[1:], int(w)) for row, w in zip(x, won)]
    cells_df = table(
        spark, "key string, a double, b double, n_won bigint", rows
    ).selectExpr(
        "*", "array(1D, a, b) AS features", "0D AS offset", "1L AS n", "1D AS penalty"
    )
    feature_sets = {"without a": [0, 2], "all": [0, 1, 2]}
    models_df = fit_logistic(
        cells_df, ["key"], 3, cells_per_task, feature_sets=feature_sets
    )
    for _, name, n_examples, n_won, coefficients in collect_tuples(models_df):
        feature_indices = feature_sets.pop(name)
        expected = np.zeros(3)
        expected[feature_indices] = brute_force.fit_ridge_logistic(
            x[:, feature_indices], won
        )
        assert coefficients == pytest.approx(expected, abs=1e-8)
        assert list(np.flatnonzero(coefficients)) == feature_indices
        assert (n_examples, n_won) == (300, won.sum())
    assert not feature_sets
