"""Feature drift monitoring between live entries and the medal models' training data.

Input drift reveals a stale model immediately, whereas outcomes arrive with a delay. Each feature
is binned, and the distributions are compared using the population stability index (PSI).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, ln

from podiumflow.domain import MEASURES
from podiumflow.operators.cleaning import clean_text
from podiumflow.operators.joins import collapse_duplicates
from podiumflow.operators.reshaping import union_labelled
from podiumflow.plans.silver import Silver
from podiumflow.sources.dataset import RESULT_MESSAGES, read_table
from podiumflow.sources.payloads import decode_results

_ENTRY_COLUMNS = ("athlete_id", "sport", "country_noc")
_MONITORED_FEATURES = ("country_noc", "sex", *MEASURES)
# Bins are five units wide, with an underflow bin below 0 and an overflow bin from 300 up.
_BIN_SQL = "string(floor(least(greatest({0}, -1), 300) / 5)) AS {0}"


def count_feature_bins(silver: Silver, messages: DataFrame) -> DataFrame:
    """Count stored and live results joined to athlete bios, per sport, `feature` and `band`."""
    live_entries = clean_text(
        decode_results(messages, _ENTRY_COLUMNS).select(*_ENTRY_COLUMNS)
    )
    entry_counts = (
        union_labelled(
            {False: silver.results.select(*_ENTRY_COLUMNS), True: live_entries},
            "is_live",
        )
        .dropna(subset="sport")
        .groupBy(*_ENTRY_COLUMNS)
        .agg(
            expr("count_if(NOT is_live) AS n_stored"),
            expr("count_if(is_live) AS n_live"),
        )
    )
    binned_bio = (
        silver.finite_bio()
        .dropna(subset=MEASURES)
        .selectExpr("athlete_id", "sex", *map(_BIN_SQL.format, MEASURES))
    )
    return (
        silver.join_counts(entry_counts, collapse_duplicates(binned_bio))
        .unpivot(
            ["sport", "n_stored", "n_live", "n_copies"],
            list(_MONITORED_FEATURES),
            "feature",
            "band",
        )
        .groupBy("sport", "feature", "band")
        .agg(
            *(
                expr(f"sum({name} * n_copies) AS {name}")
                for name in ("n_stored", "n_live")
            )
        )
    )


def population_stability_index(bin_counts: DataFrame) -> DataFrame:
    """Compute `psi` for each sport and feature that has both stored and live rows.

    By convention, up to 0.1 is stable and 0.25 or more warrants retraining. Small samples can reach
    that through sampling noise, so `psi_by_chance` gives the expected PSI when there is no drift.
    """
    # Additive smoothing keeps the PSI finite when a bin is empty on one side.
    stored = col("n_stored") + 0.5
    live = col("n_live") + 0.5
    # The totals cancel out of the log term, so a single aggregation is enough.
    log_ratio = ln(live / stored)
    psi = F.sum(live * log_ratio) / F.sum(live) - F.sum(stored * log_ratio) / F.sum(
        stored
    )
    return (
        bin_counts.groupBy("sport", "feature")
        .agg(
            count("*").alias("n_bands"),
            F.sum("n_stored").alias("n_stored"),
            F.sum("n_live").alias("n_live"),
            psi.alias("psi"),
        )
        .filter("n_stored > 0 AND n_live > 0")
        .selectExpr("*", "(n_bands - 1) * (1 / n_stored + 1 / n_live) AS psi_by_chance")
    )


def live_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-sport drift in height, weight, sex and country from stored to live entries."""
    messages = read_table(spark, data_dir, RESULT_MESSAGES)
    return population_stability_index(
        count_feature_bins(Silver.from_dataset(spark, data_dir), messages)
    )
