"""Athlete Elo ratings, updated yearly from contest placings.

Each contest is treated as a round robin. The update only needs each entrant's total actual and
expected scores, so pairwise rows are never generated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from podiumflow.domain import RESULTS_TABLE
from podiumflow.functions.times import utc_year
from podiumflow.operators.joins import find_hot_keys, salted_join
from podiumflow.operators.ordered import with_exclusive_running_sum
from podiumflow.sources.dataset import read_table
from podiumflow.sources.schemas import empty_table
from podiumflow.workspace import IterationMaterializer, materialize

INITIAL_RATING = 1500.0
YEARLY_K_FACTOR = 200.0
RATING_TYPES = {
    "athlete_id": "bigint",
    "rating": "double",
    "n_pairings": "bigint",
    "last_year": "int",
}

# A lead of 400 points makes a win ten times as likely as a loss.
_EXPECTED_SCORE_SQL = f"1 / (1 + exp((rival.rating - rating) * {math.log(10) / 400}D))"
# The curve is smooth enough that polynomial interpolation over eight nodes, four rating points
# apart, is accurate to about 1e-15 (double precision) between the middle two.
_GRID_SPACING = 4
_GRID_OFFSETS = range(-3, 5)


def compute_yearly_ratings(results: DataFrame) -> DataFrame:
    """Return the final rating, pairing count and last year of each athlete who had an opponent."""
    entries = materialize(_entries(results), "entries", partition_by=["held_year"])
    hot_athletes = find_hot_keys(entries, ["athlete_id"])
    ratings = empty_table(results.sparkSession, RATING_TYPES)
    entry_materializer = IterationMaterializer("rated")
    rating_materializer = IterationMaterializer("ratings")
    for (year,) in sorted(entries.select("held_year").distinct().collect()):
        rated_entries = salted_join(
            entries.filter(f"held_year = {year}"),
            ratings.select("athlete_id", "rating"),
            ["athlete_id"],
            "left",
            hot=hot_athletes,
        ).fillna(INITIAL_RATING, ["rating"])
        ratings = rating_materializer.store(
            _update_ratings(
                ratings, _score_entries(entry_materializer.store(rated_entries)), year
            )
        )
    return ratings


def _entries(results: DataFrame) -> DataFrame:
    """Return each athlete's `points` per contest with an opponent, plus its size and year.

    Points are derived from the number of entrants ahead and include a draw against oneself.
    """
    valid_results = results.dropna(
        subset=["contest_id", "athlete_id", "place", "held_at"]
    )
    best_places = materialize(
        valid_results.groupBy("contest_id", "athlete_id").agg(
            expr("min(place) AS place"), F.min(utc_year("held_at")).alias("held_year")
        ),
        "places",
    )
    contests = best_places.groupBy("contest_id").agg(
        expr("count(*) AS n_entrants"), expr("min(held_year) AS held_year")
    )
    tie_counts = best_places.groupBy("contest_id", "place").agg(
        expr("count(*) AS n_tied")
    )
    standings = with_exclusive_running_sum(
        tie_counts, ["contest_id"], ["place"], "n_tied", "n_ahead"
    )
    ranked = salted_join(
        best_places.drop("held_year"), standings, ["contest_id", "place"]
    )
    eligible_contests = contests.filter("n_entrants > 1")
    hot_contests = find_hot_keys(best_places, ["contest_id"])
    return salted_join(
        ranked, eligible_contests, ["contest_id"], hot=hot_contests
    ).selectExpr(
        "* EXCEPT (place, n_ahead, n_tied)",
        "n_entrants - n_ahead - n_tied / 2 AS points",
    )


def _score_entries(rated_entries: DataFrame) -> DataFrame:
    """Compute each entry's `surplus`, actual minus expected points. The self-pairing adds 0.

    Opponents are approximated by at most a few hundred weighted points on a rating grid, so the
    cost is linear in the number of entrants.
    """
    expected_points_sql = f"aggregate(field, 0D, (total, rival) -> total + rival.weight * {_EXPECTED_SCORE_SQL})"
    return salted_join(
        rated_entries, _interpolate_to_grid(rated_entries), ["contest_id"]
    ).selectExpr(
        "athlete_id",
        "n_entrants - 1 AS n_rivals",
        f"points - {expected_points_sql} AS surplus",
    )


def _interpolate_to_grid(rated_entries: DataFrame) -> DataFrame:
    """Build each contest's `field` by summing its entrants' Lagrange weights per grid point."""

    def lagrange_weight_sql(offset: int) -> str:
        factors = (
            f"(fraction - {k}) / {offset - k}" for k in _GRID_OFFSETS if k != offset
        )
        return f"struct(cell + {offset} AS point, {' * '.join(factors)} AS weight)"

    return (
        rated_entries.selectExpr(
            "contest_id",
            f"floor(rating / {_GRID_SPACING}) AS cell",
            f"rating / {_GRID_SPACING} - cell AS fraction",
        )
        .selectExpr(
            "contest_id",
            f"inline(array({', '.join(map(lagrange_weight_sql, _GRID_OFFSETS))}))",
        )
        .groupBy("contest_id", expr(f"point * {_GRID_SPACING} AS rating"))
        .agg(expr("sum(weight) AS weight"))
        .groupBy("contest_id")
        .agg(expr("collect_list(struct(rating, weight)) AS field"))
    )


def _update_ratings(
    ratings: DataFrame, scored_entries: DataFrame, year: int
) -> DataFrame:
    delta_sql = f"{YEARLY_K_FACTOR}D * sum(surplus) / sum(n_rivals)"
    return (
        ratings.unionByName(scored_entries, allowMissingColumns=True)
        .groupBy("athlete_id")
        .agg(
            expr(
                f"nvl(max(rating), {INITIAL_RATING}D) + nvl({delta_sql}, 0) AS rating"
            ),
            expr("sum(nvl(n_pairings, n_rivals)) AS n_pairings"),
            expr(f"max(nvl(last_year, {year})) AS last_year"),
        )
    )


def athlete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute athlete Elo ratings with yearly updates, as a strength feature for the odds."""
    return compute_yearly_ratings(read_table(spark, data_dir, RESULTS_TABLE))
