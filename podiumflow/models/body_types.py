"""Body type clustering: k-means on height and weight, for all sports at once.

Centroids are initialised on a half-unit grid. The plausible height and weight ranges bound the
grid to under 140,000 cells per sport, regardless of the number of athletes. Lloyd iterations over
the individual athletes then refine the centroids against the exact measurements.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from podiumflow.domain import MEASURES, PLAUSIBLE_HEIGHT, PLAUSIBLE_WEIGHT
from podiumflow.operators.joins import find_hot_keys, salted_join
from podiumflow.plans.silver import Silver
from podiumflow.workspace import materialize

_RESTARTS = 5
_MAX_ITERATIONS = 100


def cluster_body_types(
    athletes: DataFrame, k: int = 4, tolerance: float = 0.25
) -> DataFrame:
    """Assign each athlete to the nearest of up to `k` centroids for their sport.

    Athletes without a `sport` or a plausible height and weight are dropped. Every centroid is
    within `tolerance` of its cluster's mean height and weight.
    """
    athletes = materialize(
        athletes.where(f"{PLAUSIBLE_HEIGHT} AND {PLAUSIBLE_WEIGHT}"), "athletes"
    )
    hot_keys = find_hot_keys(athletes, ["sport"])

    def fit_sport_centers(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["height_cell", "weight_cell"])
        sport_centers = _weighted_k_means(
            cells[list(MEASURES)].to_numpy(), cells["n"].to_numpy(), k
        )
        return pd.DataFrame([(*key, *center) for center in sport_centers])

    centers = materialize(
        athletes.groupBy(
            "sport", *(expr(f"int({m} * 2) AS {m}_cell") for m in MEASURES)
        )
        .agg(expr("count(*) AS n"), *(avg(m).alias(m) for m in MEASURES))
        .groupBy("sport")
        .applyInPandas(fit_sport_centers, "sport string, height double, weight double"),
        "centers",
    )
    while True:
        assignments = _assign_clusters(
            salted_join(
                athletes, _group_centers_by_sport(centers), ["sport"], hot=hot_keys
            )
        )
        shift_sql = "greatest(abs(avg(height - center_height)), abs(avg(weight - center_weight)))"
        centers = materialize(
            assignments.groupBy("sport", "cluster_no").agg(
                expr(f"{shift_sql} AS shift"), *(avg(m).alias(m) for m in MEASURES)
            ),
            "centers",
        )
        if centers.where(f"shift > {tolerance}D").isEmpty():
            return assignments


def _group_centers_by_sport(centers: DataFrame) -> DataFrame:
    sorted_centers_sql = "sort_array(collect_list(struct(height, weight))) AS centers"
    return centers.groupBy("sport").agg(expr(sorted_centers_sql))


def _assign_clusters(athletes: DataFrame) -> DataFrame:
    distances_sql = (
        "transform(centers, c -> hypot(c.height - height, c.weight - weight))"
    )
    return athletes.selectExpr("*", f"{distances_sql} AS distances").selectExpr(
        "* EXCEPT (centers, distances)",
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_no",
        *(f"centers[cluster_no].{measure} AS center_{measure}" for measure in MEASURES),
    )


def _weighted_k_means(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several Lloyd runs with k-means++ initialisation."""

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)

    def run_k_means(rng: np.random.Generator) -> np.ndarray:
        centers = np.empty((0, 2))
        sampling_weights = weights.astype(float)
        while len(centers) < k and sampling_weights.any():
            centers = np.vstack(
                [
                    centers,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centers).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            membership = (
                np.eye(len(centers))[squared_distances(centers).argmin(axis=1)].T
                * weights
            )
            membership = membership[membership.any(axis=1)]
            previous = centers
            centers = membership @ points / membership.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centers):
                break
        return centers

    runs = [run_k_means(np.random.default_rng(seed)) for seed in range(_RESTARTS)]
    return min(
        runs, key=lambda centers: weights @ squared_distances(centers).min(axis=1)
    )


def body_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each sport's athletes into up to four body types, numbered by ascending height."""
    silver = Silver.from_dataset(spark, data_dir)
    entrants = silver.distinct_results("sport", "athlete_id").dropna()
    athletes = entrants.join(silver.athlete_builds(), "athlete_id")
    return cluster_body_types(athletes.select("sport", "athlete_id", *MEASURES))
