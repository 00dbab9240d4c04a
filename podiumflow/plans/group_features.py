"""Group-level entrant features that extend the base gold means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from podiumflow.domain import (
    BODY_MEANS,
    GROUP_KEYS,
    MEDALS,
    MEASURES,
    RESULTS_TABLE,
    WON_MEDAL_SQL,
)
from podiumflow.functions.text import normalize_text
from podiumflow.functions.times import utc_year
from podiumflow.plans.silver import RESULT_GROUP, Silver, to_silver
from podiumflow.sources.dataset import read_table
from podiumflow.workspace import materialize

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def subtotals(silver: Silver) -> DataFrame:
    """Compute means for every subset of the four keys; `left_out` is a bitmask of omitted keys.

    The cube runs over pre-aggregated totals to avoid expanding every input row sixteen times.
    """
    bio = silver.finite_bio()
    return (
        BODY_MEANS.over_join(silver.results, bio, "athlete_id", RESULT_GROUP, ["sex"])
        .cube(*GROUP_KEYS)
        .agg(expr("int(grouping_id()) AS left_out"), *BODY_MEANS.merged())
        .select("left_out", *GROUP_KEYS, "n_rows", *BODY_MEANS.means())
    )


def compute_athlete_weighted_means(silver: Silver) -> DataFrame:
    """Compute gold means that weight a group's athletes equally, regardless of start count."""
    memberships = silver.distinct_results("athlete_id", *RESULT_GROUP)
    athlete_means = silver.finite_bio().groupBy("athlete_id", "sex").avg(*MEASURES)
    return (
        memberships.join(
            athlete_means.toDF("athlete_id", "sex", *MEASURES), "athlete_id"
        )
        .groupBy(*GROUP_KEYS)
        .agg(*BODY_MEANS.totals())
        .select(*GROUP_KEYS, expr("n_rows AS n_athletes"), *BODY_MEANS.means())
    )


def pivot_measures_by_medal(silver: Silver) -> DataFrame:
    """Pivot row counts and mean body measures by medal (or `other`) for each sport and sex."""
    results = silver.results.selectExpr(
        "*", f"IF({WON_MEDAL_SQL}, medal, 'other') AS outcome"
    )
    bio = silver.finite_bio().dropna(subset=MEASURES)
    outcomes = [*MEDALS, "other"]
    return (
        BODY_MEANS.over_join(results, bio, "athlete_id", ["sport", "outcome"], ["sex"])
        .groupBy("sport", "sex")
        .pivot("outcome", outcomes)
        .agg(
            F.sum("n_rows").alias("rows"),
            *(expr(f"sum(sum_{m} / n_rows)").alias(m) for m in MEASURES),
        )
        .fillna(0, [f"{outcome}_rows" for outcome in outcomes])
    )


def rank_countries(silver_results: DataFrame) -> DataFrame:
    """Build the medal table per year and sport. The window only ranks per-country aggregates."""
    count_columns = [f"n_{medal}" for medal in MEDALS]
    order_by = ", ".join(f"{column} DESC" for column in count_columns)
    return (
        silver_results.dropna(subset=["held_at", "sport", "country_noc"])
        .groupBy(utc_year("held_at").alias("held_year"), "sport", "country_noc")
        .agg(
            expr("count(*) AS n_starts"),
            *(expr(f"count_if(medal = '{medal}') AS n_{medal}") for medal in MEDALS),
        )
        .selectExpr(
            "*",
            f"({' + '.join(count_columns)}) / n_starts AS medal_rate",
            f"rank() OVER (PARTITION BY held_year, sport ORDER BY {order_by}) AS standing",
        )
    )


def athlete_summaries(results: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of the athlete ids per sport and year."""
    return (
        results.dropna(subset=["athlete_id", "held_at"])
        .groupBy(
            normalize_text("sport").alias("sport"),
            utc_year("held_at").alias("held_year"),
        )
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"hll_sketch_agg(athlete_id, {_DISTINCT_SKETCH_BITS}) AS athletes"),
        )
    )


def estimate_distinct_athletes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct athletes per sport and year; a null year marks the all-years rollup."""
    all_years = sketches.groupBy("sport").agg(
        expr("sum(n_rows) AS n_rows"), expr("hll_union_agg(athletes) AS athletes")
    )
    return sketches.unionByName(all_years, allowMissingColumns=True).selectExpr(
        "sport", "held_year", "n_rows", "hll_sketch_estimate(athletes) AS n_athletes"
    )


def gold_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold means at every grouping level, as fallbacks for sparse groups."""
    return subtotals(Silver.from_dataset(spark, data_dir))


def gold_per_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold means with each athlete counted once per group."""
    return compute_athlete_weighted_means(Silver.from_dataset(spark, data_dir))


def build_by_medal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean build of gold, silver, bronze and other entrants per sport and sex."""
    return pivot_measures_by_medal(Silver.from_dataset(spark, data_dir))


def country_medal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by medals in each sport and year, with their medal rate."""
    return rank_countries(to_silver(read_table(spark, data_dir, RESULTS_TABLE)))


def approx_distinct_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sport's distinct athletes, per year and overall, from materialized sketches."""
    sketches = athlete_summaries(read_table(spark, data_dir, RESULTS_TABLE))
    return estimate_distinct_athletes(materialize(sketches, "athlete-summaries"))
