"""Bradley-Terry strengths of countries, per sport.

Each pair of countries in a contest counts as one game, decided by their best places. The
likelihood depends only on wins per country and matchups per pair. Spark aggregates the results
to these sufficient statistics, whose size depends only on the number of countries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import RESULTS_TABLE
from podiumflow.operators.cleaning import clean_text
from podiumflow.sources.dataset import read_table
from podiumflow.workspace import materialize

_MAX_ITERATIONS = 500
_STEP_TOLERANCE = 1e-9


def fit_country_strengths(results: DataFrame) -> DataFrame:
    """Return games, wins and strength per country. Each sport's strengths have geometric mean 1."""
    standings = materialize(
        clean_text(
            results.select("sport", "contest_id", "country_noc", "place").dropna()
        )
        .groupBy("sport", "contest_id", "country_noc")
        .agg(expr("min(place) AS place"))
        .groupBy("sport", "contest_id")
        .agg(expr("sort_array(collect_list(struct(place, country_noc))) AS field"))
        .where("size(field) > 1")
        .selectExpr("sport", "field.country_noc AS countries", "field.place AS places")
        .sortWithinPartitions("sport"),
        "fields",
    )
    # Places are sorted, so the first match from each end gives a rank shared by tied countries.
    rank_sql, reverse_rank_sql = (
        f"array_position({array_sql}, places[pos])"
        for array_sql in ("places", "reverse(places)")
    )
    records = (
        standings.selectExpr(
            "sport", "places", "posexplode(countries) AS (pos, country_noc)"
        )
        .groupBy("sport", "country_noc")
        .agg(
            expr("sum(size(places) - 1) AS n_games"),
            expr(
                f"sum(size(places) - 1 + {reverse_rank_sql} - {rank_sql}) / 2 AS n_wins"
            ),
        )
    )
    meetings = (
        standings.select("sport", "countries")
        .mapInPandas(_count_matchups, "sport string, a string, b string, n bigint")
        .groupBy("sport", "a", "b")
        .agg(expr("sum(n) AS n"))
    )
    return (
        records.groupBy("sport")
        .cogroup(meetings.groupBy("sport"))
        .applyInPandas(
            _fit_sport_strengths,
            "sport string, country_noc string, n_games bigint, n_wins double, strength double",
        )
    )


def _count_matchups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count matchups per country pair in each batch, using one matrix product per sport."""
    for batch in batches:
        for sport, contests in batch.groupby("sport")["countries"]:
            codes, countries = pd.factorize(
                np.concatenate(contests.to_numpy()), sort=True
            )
            incidence = np.zeros((len(contests), len(countries)))
            incidence[np.repeat(np.arange(len(contests)), contests.map(len)), codes] = 1
            pair_counts = np.triu(incidence.T @ incidence, 1).astype(np.int64)
            a, b = np.nonzero(pair_counts)
            yield pd.DataFrame(
                dict(sport=sport, a=countries[a], b=countries[b], n=pair_counts[a, b])
            )


def _fit_sport_strengths(records: pd.DataFrame, meetings: pd.DataFrame) -> pd.DataFrame:
    """Maximise one sport's likelihood using Newton's method on the log strengths.

    One win and one loss against a dummy opponent of strength 1 regularise each country's
    estimate, so it stays finite even if the country is unbeaten.
    """
    countries = pd.Index(records["country_noc"])
    games = np.zeros((len(countries) + 1, len(countries) + 1))
    a, b = (countries.get_indexer(meetings[side]) for side in "ab")
    games[a, b] = meetings["n"]
    games[:-1, -1] = 2
    games += games.T
    wins = records["n_wins"].to_numpy() + 1

    log_strength = np.zeros(len(games))
    for _ in range(_MAX_ITERATIONS):
        win_prob = np.exp(
            -np.logaddexp(0, log_strength[None, :] - log_strength[:, None])
        )
        curvature = games * win_prob * win_prob.T
        hessian = np.diag(curvature.sum(axis=1)) - curvature
        step = np.linalg.solve(
            hessian[:-1, :-1], wins - (games * win_prob).sum(axis=1)[:-1]
        )
        step_range = np.ptp(np.append(step, 0))
        if step_range < _STEP_TOLERANCE:
            break
        # This damping guarantees that each step increases a logistic likelihood (Bach, 2010).
        log_strength[:-1] += step * np.log1p(step_range) / step_range
    return records.assign(strength=np.exp(log_strength[:-1] - log_strength[:-1].mean()))


def country_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's strength in each sport, adjusted for opponent strength."""
    return fit_country_strengths(read_table(spark, data_dir, RESULTS_TABLE))
