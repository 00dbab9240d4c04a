"""Training examples for the medal models: results joined to body measurements, with a medal label.

An example is a joined row with a non-null sport and date and a finite height and weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, left, lit, md5, regexp_replace

from podiumflow.domain import BODY_MEANS, MEASURES, PROFILE_COLUMNS, WON_MEDAL_SQL
from podiumflow.functions.times import utc_year
from podiumflow.operators.joins import (
    collapse_duplicates,
    find_hot_keys,
    salted_join,
    salted_repartition,
)
from podiumflow.plans.silver import Silver
from podiumflow.sources.schemas import ddl
from podiumflow.workspace import materialize, scratch_folder

INPUT_TYPES = {
    "result_id": "bigint",
    "athlete_id": "bigint",
    "sport": "string",
    "sex": "string",
    "country_noc": "string",
    "held_year": "int",
    "height": "double",
    "weight": "double",
    "n_prior": "bigint",
    "prior_height": "double",
    "prior_weight": "double",
    "won": "boolean",
}


def _label_results(silver: Silver) -> DataFrame:
    return silver.results.dropna(subset=["sport", "held_at"]).withColumns(
        {"held_year": utc_year("held_at"), "won": expr(WON_MEDAL_SQL)}
    )


def _builds(silver: Silver) -> DataFrame:
    return silver.finite_bio().drop("country_noc").dropna(subset=MEASURES)


def examples(silver: Silver) -> DataFrame:
    """Return one row per labelled example."""
    return silver.join_rows(_label_results(silver), _builds(silver)).select(
        "result_id", "athlete_id", "sport", "held_year", *PROFILE_COLUMNS, "won"
    )


def example_counts(silver: Silver, by_year: bool = True) -> DataFrame:
    """Count examples (`n`) and medals (`n_won`) per sport, profile and, if `by_year`, year.

    These counts are sufficient for training and testing, and grow far more slowly than the results.
    """
    group_keys = ["sport", "held_year"] if by_year else ["sport"]
    athlete_counts = (
        _label_results(silver)
        .groupBy("athlete_id", *group_keys, "country_noc")
        .agg(expr("count(*) AS n"), expr("count_if(won) AS n_won"))
    )
    return (
        silver.join_counts(athlete_counts, collapse_duplicates(_builds(silver)))
        .groupBy(*group_keys, *PROFILE_COLUMNS)
        .agg(expr("sum(n * n_copies) AS n"), expr("sum(n_won * n_copies) AS n_won"))
    )


def to_example_counts(df: DataFrame) -> DataFrame:
    """Convert individual examples to the count format by adding `n` = 1 and `n_won`."""
    return df.selectExpr("*", "1L AS n", "bigint(won) AS n_won")


def sum_example_counts(counts: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum `n` and `n_won`, grouped by `keys`."""
    return counts.groupBy(*keys).agg(expr("sum(n) AS n"), expr("sum(n_won) AS n_won"))


def with_prior_means(df: DataFrame) -> DataFrame:
    """Add the count and mean height and weight over prior years, per sport, sex and country."""
    group_keys = ["sport", "sex", "country_noc"]
    prior_window = (
        f"PARTITION BY {', '.join(group_keys)} ORDER BY held_year "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    prior_stats = (
        df.groupBy(*group_keys, "held_year")
        .agg(*BODY_MEANS.totals())
        .selectExpr(
            *group_keys,
            "held_year",
            f"nvl(sum(n_rows) OVER ({prior_window}), 0) AS n_prior",
            *(
                f"sum(sum_{m}) OVER ({prior_window}) / sum(n_rows) OVER ({prior_window}) "
                f"AS prior_{m}"
                for m in MEASURES
            ),
        )
    )
    return salted_join(
        df,
        materialize(prior_stats, "priors"),
        [*group_keys, "held_year"],
        nulls_match=True,
    )


class ModelInputStore:
    """Parquet table of model inputs, partitioned by sport."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def replace(self, silver: Silver) -> None:
        """Rebuild and overwrite the table. Large sports are salted across several write tasks."""
        examples_df = materialize(examples(silver), "examples")
        (
            salted_repartition(
                with_prior_means(examples_df), find_hot_keys(examples_df, ["sport"])
            )
            .select(*INPUT_TYPES, _folder_name(col("sport")).alias("sport_folder"))
            .write.parquet(self._path, mode="overwrite", partitionBy="sport_folder")
        )

    def read(self, sport: str | None = None) -> DataFrame:
        """Read all inputs, or only those for one cleaned `sport` using partition pruning."""
        schema = ddl(INPUT_TYPES | {"sport_folder": "string"})
        df = self._spark.read.schema(schema).parquet(self._path)
        if sport is not None:
            df = df.filter(col("sport_folder") == _folder_name(lit(sport)))
        return df.drop("sport_folder")


def _folder_name(sport: Column) -> Column:
    # A sport may contain any character, or be empty, which a partition path treats as null.
    slug = left(regexp_replace(sport, "[^a-z0-9]+", "-"), lit(40))
    return concat_ws("-", slug, md5(sport))


def model_inputs_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each sport's model inputs: features, prior years' group means and label."""
    store = ModelInputStore(spark, scratch_folder(spark, "model-inputs"))
    store.replace(Silver.from_dataset(spark, data_dir))
    return store.read()
