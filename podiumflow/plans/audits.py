"""Data quality audits that show how and why cleaning and joins affect the two source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from podiumflow.domain import BIO_TABLE, GROUP_KEYS, MEASURES, RESULTS_TABLE
from podiumflow.functions.text import normalize_text_strict, normalize_text, quoted
from podiumflow.operators.cleaning import clean_text, text_columns
from podiumflow.operators.joins import find_hot_keys
from podiumflow.operators.reshaping import union_all, union_labelled
from podiumflow.operators.sketches import find_heavy_hitters
from podiumflow.plans.measures import aggregate_stream_totals
from podiumflow.plans.silver import Silver
from podiumflow.session import get_task_count
from podiumflow.sources.dataset import read_table

KEY_COLUMNS = {
    RESULTS_TABLE: ("sport", "medal", "country_noc"),
    BIO_TABLE: ("sex", "country_noc"),
}
_VALUES_PER_TASK = 500_000


def _count_values(df: DataFrame, values_per_task: int = _VALUES_PER_TASK) -> DataFrame:
    """Return the value counts of every column, with `value` cast to a string.

    Each column is scanned separately, so `df` should be materialized. The counts are exact; the
    cardinality estimate for each column only determines the number of tasks.
    """
    # Local time is ambiguous when DST ends, so timestamps are grouped by epoch microseconds.
    key_templates = {"timestamp": "unix_micros({})", "bigint": "{}"}
    keys = {
        name: key_templates.get(dtype, "string({})").format(quoted(name))
        for name, dtype in df.dtypes
    }
    cardinalities = df.selectExpr(
        *(f"approx_count_distinct({key}, 0.15)" for key in keys.values())
    )
    counts = {
        name: _count_column(
            df.selectExpr(f"{key} AS value"), n_distinct, values_per_task
        )
        for (name, key), n_distinct in zip(keys.items(), cardinalities.first())
    }
    return union_labelled(counts, "column_name")


def _count_column(
    values: DataFrame, n_distinct: int, values_per_task: int
) -> DataFrame:
    """Count each value, using the `n_distinct` estimate to limit the distinct values per task."""
    parts = [values]
    if n_distinct > values_per_task:
        # Hot values are aggregated map-side; the rest are repartitioned first.
        is_hot = expr(find_hot_keys(values, ["value"]).pieces_sql()) > 1
        n_tasks = get_task_count(values.sparkSession, n_distinct, values_per_task)
        parts = [
            values.filter(is_hot),
            values.filter(~is_hot).repartition(n_tasks, "value"),
        ]
    counts = union_all(
        part.groupBy("value").agg(expr("count(*) AS n")) for part in parts
    )
    return counts.selectExpr("string(value) AS value", "n")


def profile_columns(
    df: DataFrame, values_per_task: int = _VALUES_PER_TASK
) -> DataFrame:
    """Compute null and exact distinct counts per column, plus the effect of cleaning on strings."""
    # Zero-count placeholder rows keep every column in the profile when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)), expr("string(NULL)"), expr("0L")
    )
    return (
        _count_values(df, values_per_task)
        .union(placeholders)
        .withColumn("cleaned", normalize_text("value"))
        .groupBy(
            "column_name", col("column_name").isin(text_columns(df)).alias("is_text")
        )
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
            expr("count(value) AS n_distinct"),
            expr("sum(IF(cleaned = '', n, 0)) AS n_blank"),
            expr("sum(IF(cleaned != value, n, 0)) AS n_changed"),
            expr("max(length(value)) AS max_length"),
        )
        .selectExpr(
            "column_name",
            "n_rows",
            "n_null",
            "n_distinct",
            *(
                f"IF(is_text, {c}, NULL) AS {c}"
                for c in ("n_blank", "n_changed", "max_length")
            ),
        )
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find distinct values within each of `columns` that normalize to the same `base_value`."""
    return (
        _count_values(df.select(*columns))
        .filter("value IS NOT NULL")
        .withColumns(
            {
                "base_value": normalize_text_strict("value"),
                "cleaned": normalize_text("value"),
            }
        )
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY column_name, base_value) AS n_spellings"
        )
        .filter("n_spellings > 1")
        .selectExpr(
            "column_name",
            "value AS raw_value",
            "base_value",
            "n AS n_rows",
            "cleaned = base_value AS fixed_by_silver",
        )
    )


def audit_join_keys(silver: Silver) -> DataFrame:
    """Report athlete ids without exactly one bio row and their effect on the join's row count."""
    result_counts = silver.results.groupBy("athlete_id").agg(
        expr("count(*) AS n_results")
    )
    bio_counts = silver.bio.groupBy("athlete_id").agg(expr("count(*) AS n_bio_rows"))
    problem_expr = """CASE
        WHEN athlete_id IS NULL THEN 'no_id' WHEN n_bio_rows = 0 THEN 'unmatched' ELSE 'multiplied'
    END AS problem"""
    return (
        result_counts.join(bio_counts, "athlete_id", "left")
        .fillna(0, ["n_bio_rows"])
        .filter("n_bio_rows != 1")
        .selectExpr(
            "athlete_id",
            problem_expr,
            "n_results",
            "n_bio_rows",
            "n_results * (n_bio_rows - 1) AS row_change",
        )
    )


def find_country_mismatches(silver: Silver) -> DataFrame:
    """Count joined rows and athletes for each mismatched pair of result country and bio country."""
    result_counts = silver.results.groupBy("athlete_id", "country_noc").count()
    bio_counts = silver.bio.groupBy("athlete_id", "country_noc").count()
    return (
        result_counts.toDF("athlete_id", "result_country", "n_results")
        .join(bio_counts.toDF("athlete_id", "bio_country", "n_records"), "athlete_id")
        .filter("result_country IS DISTINCT FROM bio_country")
        .groupBy("result_country", "bio_country")
        .agg(
            expr("sum(n_results * n_records) AS n_rows"), expr("count(*) AS n_athletes")
        )
    )


def reconcile_batch_and_stream(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Compare the features that the batch and streaming logic compute from the same bronze tables.

    The stream keeps duplicates, requires both measures and uses the bio country. Its keys are
    cleaned here only so that the groups of the two sides can be matched.
    """
    batch_totals = Silver.from_bronze(results, bio).gold_totals()
    sides = {
        "batch": batch_totals,
        "stream": clean_text(aggregate_stream_totals(results, bio)),
    }

    def sum_sql(column: str, side: str) -> str:
        return f"sum({column}) FILTER (WHERE side = '{side}')"

    counts = [
        expr(f"nvl({sum_sql('n_rows', side)}, 0) AS {side}_rows") for side in sides
    ]
    means = [
        expr(
            f"try_divide({sum_sql(f'sum_{m}', side)}, {sum_sql(f'n_{m}', side)}) AS {side}_{m}"
        )
        for m in MEASURES
        for side in sides
    ]
    found_in = expr("IF(min(side) = max(side), min(side), 'both') AS found_in")
    return (
        union_labelled(sides, "side")
        .groupBy(*GROUP_KEYS)
        .agg(found_in, *counts, *means)
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both bronze tables."""
    profiles = {
        name: profile_columns(read_table(spark, data_dir, name))
        for name in (BIO_TABLE, RESULTS_TABLE)
    }
    return union_labelled(profiles, "table_name")


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants that split a streaming group, and whether silver normalizes them."""
    variants = {
        name: find_spelling_variants(read_table(spark, data_dir, name), columns)
        for name, columns in KEY_COLUMNS.items()
    }
    return union_labelled(variants, "table_name")


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the athlete ids whose results are dropped or duplicated by the gold join."""
    return audit_join_keys(Silver.from_dataset(spark, data_dir))


def country_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results that the batch and streaming pipelines assign to different countries."""
    return find_country_mismatches(Silver.from_dataset(spark, data_dir))


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch and streaming features for the same input."""
    return reconcile_batch_and_stream(
        *(read_table(spark, data_dir, name) for name in (RESULTS_TABLE, BIO_TABLE))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the athlete ids, sports and countries that would skew joins and aggregations.

    The threshold is 1.5% of the rows, so even with estimation error every value with at least
    2% is reported and none with less than 1%.
    """
    results = read_table(spark, data_dir, RESULTS_TABLE)
    return find_heavy_hitters(
        results, ["athlete_id", "sport", "country_noc"], min_share=0.015
    )
