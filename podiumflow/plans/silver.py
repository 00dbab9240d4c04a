"""Silver tables, the input to all batch features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from podiumflow.domain import (
    BIO_TABLE,
    BODY_MEANS,
    MEASURES,
    PROFILE_COLUMNS,
    RESULTS_TABLE,
)
from podiumflow.functions.parsing import parse_column
from podiumflow.operators.cleaning import (
    clean_text,
    dedupe_rows,
    cast_to_double,
    cast_to_finite_double,
)
from podiumflow.operators.joins import HotKeys, find_hot_keys, salted_join
from podiumflow.session import fits_broadcast
from podiumflow.sources.dataset import read_table
from podiumflow.sources.lake import Lake
from podiumflow.workspace import materialize

RESULT_GROUP = ("sport", "medal", "country_noc")


def to_silver(bronze: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Clean text before deduplicating, so rows that differ only in formatting are also removed."""
    return dedupe_rows(clean_text(bronze), keep)


def silver_profiles(bronze_bio: DataFrame) -> DataFrame:
    """Return the id and profile columns of the cleaned, deduplicated athlete rows."""
    return to_silver(bronze_bio, keep=["athlete_id", *PROFILE_COLUMNS])


class Silver:
    """Cleaned `results` and `bio` tables, with the joins and aggregations used by features.

    The join key is `athlete_id`: null and unmatched ids are dropped, and duplicate ids fan out.
    When the tables are cleaned on read, `bronze` holds the two raw tables, which are much cheaper
    to query for individual columns.
    """

    def __init__(
        self,
        results: DataFrame,
        bio: DataFrame,
        bronze: tuple[DataFrame, DataFrame] | None = None,
    ):
        self.results = results
        self.bio = bio.select("athlete_id", *PROFILE_COLUMNS)
        self._stored_results, self._stored_bio = bronze or (results, bio)

    @classmethod
    def from_bronze(cls, results: DataFrame, bio: DataFrame) -> Silver:
        """Build silver tables from bronze DataFrames, cleaning them on read."""
        return cls(to_silver(results), silver_profiles(bio), bronze=(results, bio))

    @classmethod
    def from_dataset(cls, spark: SparkSession, data_dir: str) -> Silver:
        """Build silver tables from a dataset's results and bio tables."""
        return cls.from_bronze(
            *(read_table(spark, data_dir, name) for name in (RESULTS_TABLE, BIO_TABLE))
        )

    @classmethod
    def from_lake(cls, lake: Lake) -> Silver:
        """Read the silver tables stored in a lake."""
        return cls(
            *(
                with_numeric_id(lake.read("silver", name))
                for name in (RESULTS_TABLE, BIO_TABLE)
            )
        )

    def with_stored_bio(self) -> Silver:
        """Return a copy with the cleaned bio materialized, for jobs that read it more than once."""
        bronze = self._stored_results, self._stored_bio
        return Silver(self.results, materialize(self.bio, "bio"), bronze)

    @cached_property
    def hot_athletes(self) -> HotKeys:
        """The hot `athlete_id` keys in the results table."""
        return find_hot_keys(self._stored_results, ["athlete_id"])

    @cached_property
    def _hot_records(self) -> HotKeys:
        return find_hot_keys(self._stored_bio, ["athlete_id"])

    def distinct_results(self, *columns: str) -> DataFrame:
        """Return distinct cleaned values of the result `columns` without comparing whole rows."""
        return to_silver(self._stored_results.select(*columns))

    def finite_bio(self) -> DataFrame:
        """Return bio rows with height and weight cast to finite doubles or null."""
        return cast_to_finite_double(self.bio, MEASURES)

    def athlete_builds(self) -> DataFrame:
        """Return mean `height` and `weight` per athlete, dropping athletes missing either."""
        means = self.finite_bio().groupBy("athlete_id").avg(*MEASURES)
        return means.toDF("athlete_id", *MEASURES).dropna()

    def join_rows(self, results: DataFrame, bio: DataFrame) -> DataFrame:
        """Join results to bio, salting hot keys on either side unless `bio` can be broadcast."""
        if fits_broadcast(bio):
            return results.join(bio, "athlete_id")
        return salted_join(
            results,
            bio,
            ["athlete_id"],
            hot=self.hot_athletes,
            hot_right=self._hot_records,
        )

    def join_counts(self, result_counts: DataFrame, bio: DataFrame) -> DataFrame:
        """Join result counts, pre-aggregated by athlete and group, to bio rows."""
        if fits_broadcast(bio):
            return bio.join(result_counts, "athlete_id")
        return salted_join(bio, result_counts, ["athlete_id"], hot=self._hot_records)

    def gold_totals(
        self,
        result_groups: Sequence[str] = RESULT_GROUP,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Aggregate joined rows into totals by `result_groups` and sex; NaN and Infinity propagate.

        If `hot_keys` is given, the results are joined without pre-aggregation.
        """
        bio = cast_to_double(self.bio, MEASURES)
        return BODY_MEANS.over_join(
            self.results, bio, "athlete_id", result_groups, ["sex"], hot=hot_keys
        )


def with_numeric_id(table: DataFrame) -> DataFrame:
    """Parse the `athlete_id` join key as bigint, since one invalid id leaves it a string column."""
    return table.withColumn("athlete_id", parse_column("athlete_id", "bigint"))
