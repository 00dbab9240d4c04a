"""Brute-force reference implementations of the iterative jobs."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import permutations

import numpy as np
import pandas as pd


def group_rows(rows: Iterable[tuple], n_keys: int) -> dict[tuple, list]:
    """Group rows by their first `n_keys` columns, unwrapping a single value column to scalars."""
    groups = defaultdict(list)
    for row in rows:
        values = row[n_keys:]
        groups[row[:n_keys]].append(values[0] if len(values) == 1 else values)
    return groups


def clipped_mean(values: Sequence[float]) -> tuple[int, int, float, int]:
    """Sigma-clip `values`; return (input count, inlier count, mean, passes that removed outliers)."""
    inliers, n_passes = list(values), 0
    while len(inliers) > 1:
        mean, threshold = (
            statistics.fmean(inliers),
            3 * statistics.stdev(inliers) + 1e-6,
        )
        next_inliers = [value for value in inliers if abs(value - mean) <= threshold]
        if len(next_inliers) == len(inliers):
            break
        inliers, n_passes = next_inliers, n_passes + 1
    return len(values), len(inliers), statistics.fmean(inliers), n_passes


def compute_elo_ratings(entries: Iterable[tuple]) -> list[tuple]:
    """Compute Elo ratings from (year, contest, athlete, place) rows by pairwise comparison."""
    ratings = defaultdict(lambda: 1500.0)
    n_pairings = Counter()
    last_year = {}
    for (year,), year_entries in sorted(group_rows(entries, 1).items()):
        residuals = defaultdict(list)
        for entrants in group_rows(year_entries, 1).values():
            for (entrant, place), (opponent, opponent_place) in permutations(
                entrants, 2
            ):
                score = (
                    1
                    if place < opponent_place
                    else 0.5 if place == opponent_place else 0
                )
                expected = 1 / (
                    1 + 10 ** ((ratings[opponent] - ratings[entrant]) / 400)
                )
                residuals[entrant].append(score - expected)
        for athlete, values in residuals.items():
            ratings[athlete] += 200 * statistics.fmean(values)
            n_pairings[athlete] += len(values)
            last_year[athlete] = year
    return [
        (athlete, ratings[athlete], n, last_year[athlete])
        for athlete, n in n_pairings.items()
    ]


def count_games_and_wins(entries: Iterable[tuple]) -> tuple[Counter, Counter]:
    """Count games per ordered pair and wins per country from (contest, country, place) rows."""
    games, wins = Counter(), Counter()
    for entrants in group_rows(entries, 1).values():
        for (country, place), (opponent, opponent_place) in permutations(entrants, 2):
            games[country, opponent] += 1
            wins[country] += (
                1.0
                if place < opponent_place
                else 0.5 if place == opponent_place else 0.0
            )
    return games, wins


def fit_bradley_terry(games: Counter, wins: Counter) -> dict[str, float]:
    """Fit strengths by Zermelo's algorithm, giving each country a win and a loss against a dummy."""
    countries = list(wins)
    n_games = np.array([[games[a, b] for b in countries] for a in countries])
    n_games = np.pad(n_games, (0, 1), constant_values=2)
    n_games[-1, -1] = 0
    n_wins = np.array([*(wins[country] + 1 for country in countries), len(countries)])
    strength = np.ones(len(n_wins))
    previous = np.zeros(len(n_wins))
    while not np.allclose(strength, previous, rtol=1e-13, atol=0):
        previous = strength
        strength = n_wins / (n_games / np.add.outer(strength, strength)).sum(axis=1)
        strength /= math.exp(np.log(strength[:-1]).mean())
    return dict(zip(countries, map(float, strength)))


def predict_probabilities(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Apply the logistic function to each row's weighted sum."""
    return (1 + np.tanh(x @ coefficients / 2)) / 2


def fit_ridge_logistic(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression with damped Newton steps on unaggregated rows."""
    coefficients = np.zeros(x.shape[1])
    while True:
        p = predict_probabilities(x, coefficients)
        gradient = x.T @ (p - labels) + coefficients
        if np.abs(gradient).max() < 1e-9:
            return coefficients
        step = np.linalg.solve((x.T * p * (1 - p)) @ x + np.eye(x.shape[1]), gradient)
        coefficients -= step / max(1, np.abs(x @ step).max())


def roc_auc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Return the ROC AUC: the probability that a positive example outranks a negative one."""
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
