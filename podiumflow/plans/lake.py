"""Medallion pipeline: load CSV files into bronze, clean into silver and aggregate into gold."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import (
    BIO_TABLE,
    BODY_MEANS,
    GOLD,
    GROUP_KEYS,
    LANDING_TYPES,
    MEASURES,
    RESULTS_TABLE,
)
from podiumflow.operators.cleaning import conform_to_schema, canonicalize_columns
from podiumflow.plans.silver import RESULT_GROUP, Silver, to_silver
from podiumflow.session import run_concurrently
from podiumflow.sources.dataset import read_table
from podiumflow.sources.lake import Lake
from podiumflow.sources.landing import infer_types, read_landed
from podiumflow.sources.replay import restore_landing, create_scratch_lake

TABLES = (BIO_TABLE, RESULTS_TABLE)
LAYERS = ("bronze", "silver", "gold")


def write_bronze(lake: Lake, table: str, records: DataFrame) -> DataFrame:
    """Overwrite a bronze table with raw string `records`, casting to inferred types where safe.

    Bronze must be lossless. For known tables, a column stays a string if it is declared as one
    ("178" must not become 178.0) or if any value does not match its expected type.
    """
    expected_types = LANDING_TYPES.get(table, {})
    string_columns = [
        name for name in records.columns if expected_types.get(name) == "string"
    ]
    types = dict.fromkeys(records.columns, "string")
    for name, inferred in infer_types(records.drop(*string_columns)).items():
        expected = expected_types.get(name, inferred)
        if inferred == expected or (inferred, expected) == ("int", "bigint"):
            types[name] = inferred
    return lake.replace("bronze", table, conform_to_schema(records, types))


def load_bronze(lake: Lake, landing: str, table: str) -> DataFrame:
    """Overwrite a bronze table with the unmodified rows of the CSV files in `landing/<table>`."""
    return write_bronze(lake, table, read_landed(lake.spark, f"{landing}/{table}"))


def write_silver(lake: Lake, table: str, bronze: DataFrame) -> DataFrame:
    """Overwrite a silver table with the cleaned, deduplicated rows of `bronze`."""
    return lake.replace("silver", table, to_silver(bronze))


def refine_bronze(lake: Lake, table: str) -> DataFrame:
    """Rebuild a silver table from the corresponding bronze table in the lake.

    Deduplication compares parsed values, even if an invalid value left a column typed as string.
    """
    bronze = canonicalize_columns(
        lake.read("bronze", table), LANDING_TYPES.get(table, {})
    )
    return write_silver(lake, table, bronze)


def compute_gold_features(silver: Silver) -> DataFrame:
    """Average height and weight by sport, medal, sex and result country, and add a timestamp."""
    return silver.gold_totals().select(
        *GROUP_KEYS, *BODY_MEANS.means(), expr("current_timestamp() AS timestamp")
    )


def write_gold(lake: Lake) -> DataFrame:
    """Overwrite the gold table with features computed from the lake's silver tables."""
    return lake.replace("gold", GOLD, compute_gold_features(Silver.from_lake(lake)))


def refresh_lake(lake: Lake, landing: str, layers: Sequence[str] = LAYERS) -> None:
    """Rebuild the selected layers in order, each from its stored upstream layer.

    A failure stops the run and leaves downstream layers unchanged.
    """
    if unknown := set(layers) - set(LAYERS):
        raise ValueError(f"Unknown layers: {sorted(unknown)}")
    if "bronze" in layers:
        run_concurrently(lake.spark, partial(load_bronze, lake, landing), TABLES)
    if "silver" in layers:
        run_concurrently(lake.spark, partial(refine_bronze, lake), TABLES)
    if "gold" in layers:
        write_gold(lake)


def landing_to_bronze_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the athlete landing files into bronze without modifying rows."""
    return _load_landing_to_bronze(spark, data_dir, BIO_TABLE)


def landing_to_bronze_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the result landing files into bronze without modifying rows."""
    return _load_landing_to_bronze(spark, data_dir, RESULTS_TABLE)


def _load_landing_to_bronze(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    bronze = load_bronze(
        create_scratch_lake(spark), restore_landing(spark, data_dir, [table]), table
    )
    return conform_to_schema(bronze, LANDING_TYPES[table])


def bronze_to_silver_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the athlete table into silver."""
    return write_silver(
        create_scratch_lake(spark), BIO_TABLE, read_table(spark, data_dir, BIO_TABLE)
    )


def bronze_to_silver_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the results table into silver."""
    return write_silver(
        create_scratch_lake(spark),
        RESULTS_TABLE,
        read_table(spark, data_dir, RESULTS_TABLE),
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of mean height and weight per sport, medal, sex and country."""
    lake = create_scratch_lake(spark)
    bronze = {table: read_table(spark, data_dir, table) for table in TABLES}
    run_concurrently(
        spark, lambda table: write_silver(lake, table, bronze[table]), TABLES
    )
    return write_gold(lake)


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze, silver and gold from the landing files and return gold."""
    lake = create_scratch_lake(spark)
    refresh_lake(lake, restore_landing(spark, data_dir, TABLES))
    return lake.read("gold", GOLD)


def join_results_to_bio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join silver results to athlete bio rows, keeping the country column from each side."""
    silver = Silver.from_dataset(spark, data_dir)
    bio = silver.bio.withColumnRenamed("country_noc", "bio_country_noc")
    return silver.join_rows(silver.results, bio).select(
        "athlete_id", "result_id", *RESULT_GROUP, "sex", "bio_country_noc", *MEASURES
    )
