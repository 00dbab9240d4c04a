"""Validation, repair and outlier-robust statistics for height and weight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import (
    BIO_TABLE,
    BODY_MEANS,
    GROUP_KEYS,
    MEASURES,
    PLAUSIBLE_HEIGHT,
    PLAUSIBLE_WEIGHT,
    PROFILE_COLUMNS,
)
from podiumflow.functions.parsing import as_double
from podiumflow.operators.cleaning import filter_numeric, cast_to_double
from podiumflow.operators.histograms import sigma_clipped_means, percentiles
from podiumflow.operators.joins import salted_join
from podiumflow.plans.silver import RESULT_GROUP, Silver, silver_profiles
from podiumflow.sources.dataset import read_table
from podiumflow.workspace import materialize

_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
_UNITS = {"height": "cm", "weight": "kg"}
_IS_FINITE = "abs(value) < double('inf')"
_MEASURE_GROUP = ("sport", "sex", "measure")


def filter_measured_athletes(bio: DataFrame) -> DataFrame:
    """Return the id and profile of bio rows with numeric height and weight, both cast to double.

    Live results are joined to these rows. No text cleaning or deduplication is applied.
    """
    return cast_to_double(bio.select("athlete_id", *PROFILE_COLUMNS), MEASURES).filter(
        "height IS NOT NULL AND weight IS NOT NULL"
    )


def aggregate_stream_totals(
    entries: DataFrame, bio: DataFrame, multiplicity: str = "1"
) -> DataFrame:
    """Join raw entries to `filter_measured_athletes` and aggregate using the athlete's country."""
    athletes = filter_measured_athletes(bio)
    group_keys = ["sport", "medal"], ["sex", "country_noc"]
    return BODY_MEANS.over_join(
        entries, athletes, "athlete_id", *group_keys, multiplicity
    )


def _unpivot_measures(bio: DataFrame) -> DataFrame:
    values = bio.unpivot(["athlete_id", "sex"], list(MEASURES), "measure", "value")
    return values.filter("value IS NOT NULL")


def find_implausible_measures(silver_bio: DataFrame) -> DataFrame:
    """Find measures that are non-finite or not within a factor of two of the per-sex median."""
    keys = ["sex", "measure"]
    values = materialize(
        _unpivot_measures(cast_to_double(silver_bio, MEASURES)), "measures"
    )
    histogram = (
        values.filter(_IS_FINITE).groupBy(*keys, "value").agg(expr("count(*) AS n"))
    )
    medians = percentiles(histogram, keys, {"median_value": 50})
    return (
        salted_join(values, medians, keys, "left", nulls_match=True)
        .filter(
            f"NOT {_IS_FINITE} OR value < median_value / 2 OR value > median_value * 2"
        )
        .selectExpr("athlete_id", *keys, "value AS measured_value", "median_value")
    )


def recover_measures(silver_bio: DataFrame) -> DataFrame:
    """Return measures written with a unit, as a range or as a pair, with their parsed values."""
    measure_structs = (
        f"struct('{m}' AS measure, {m} AS written, {_measure_format_sql(m)} AS form)"
        for m in MEASURES
    )
    return (
        silver_bio.selectExpr(
            "athlete_id", f"inline(array({', '.join(measure_structs)}))"
        )
        .filter("form IS NOT NULL")
        .selectExpr("*", f"{_parse_measure_sql('written')} AS recovered")
    )


def repair_measures(silver_bio: DataFrame) -> DataFrame:
    """Convert height and weight to numbers, setting unparseable or implausible values to null.

    Parses units, ranges and pairs, and converts heights in metres or millimetres to centimetres.
    """
    parsed_columns = {
        m: expr(
            f"IF({_measure_format_sql(m)} IS NULL, try_cast({m} AS DOUBLE), {_parse_measure_sql(m)})"
        )
        for m in MEASURES
    }
    height_cm_sql = """CASE
        WHEN height BETWEEN 1 AND 2.5 THEN height * 100
        WHEN height BETWEEN 1000 AND 2500 THEN height / 10
        ELSE height
    END"""
    return (
        silver_bio.withColumns(parsed_columns)
        .withColumn("height", expr(height_cm_sql))
        .withColumn("height", expr(f"IF({PLAUSIBLE_HEIGHT}, height, NULL)"))
        .withColumn("weight", expr(f"IF({PLAUSIBLE_WEIGHT}, weight, NULL)"))
    )


def _measure_format_sql(measure: str) -> str:
    return rf"""CASE
        WHEN {measure} RLIKE r'\A{_NUMBER} ?{_UNITS[measure]}\z' THEN 'unit'
        WHEN {measure} RLIKE r'\A{_NUMBER}-{_NUMBER}\z' THEN 'range'
        WHEN {measure} RLIKE r'\A{_NUMBER}, {_NUMBER}\z' THEN 'pair'
    END"""


def _parse_measure_sql(column: str) -> str:
    numbers_sql = f"regexp_extract_all({column}, r'{_NUMBER}')"
    return f"(double({numbers_sql}[0]) + double(element_at({numbers_sql}, -1))) / 2"


def build_measure_histogram(silver: Silver) -> DataFrame:
    """Count joined rows for each finite height or weight value, by sport and sex."""
    result_counts = silver.results.groupBy("athlete_id", "sport").agg(
        expr("count(*) AS n_starts")
    )
    value_counts = (
        _unpivot_measures(silver.finite_bio())
        .groupBy("athlete_id", "sex", "measure", "value")
        .agg(expr("count(*) AS n_records"))
    )
    return (
        silver.join_counts(result_counts, value_counts)
        .groupBy(*_MEASURE_GROUP, "value")
        .agg(expr("sum(n_starts * n_records) AS n"))
    )


def valid_bio_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return athletes with numeric height and weight, including both raw and parsed values."""
    bio = read_table(spark, data_dir, BIO_TABLE).select("athlete_id", *PROFILE_COLUMNS)
    parsed_columns = {f"{measure}_value": as_double(measure) for measure in MEASURES}
    return filter_numeric(bio, MEASURES).withColumns(parsed_columns)


def implausible_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag numeric but implausible heights and weights, such as heights in metres or NaN."""
    return find_implausible_measures(
        silver_profiles(read_table(spark, data_dir, BIO_TABLE))
    )


def salvage_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover heights and weights such as "180 cm" or "70-75", which the features discard."""
    # Most rows hold plain numbers, so filter early to avoid cleaning and shuffling them.
    candidate_filter = " OR ".join(
        rf"{measure} RLIKE r'[0-9] ?[^0-9. ]'" for measure in MEASURES
    )
    return recover_measures(
        silver_profiles(read_table(spark, data_dir, BIO_TABLE).filter(candidate_filter))
    )


def gold_with_repaired_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold means, including recovered measures and excluding implausible ones."""
    silver = Silver.from_dataset(spark, data_dir)
    bio = repair_measures(silver.bio)
    totals = BODY_MEANS.over_join(
        silver.results, bio, "athlete_id", RESULT_GROUP, ["sex"]
    )
    return totals.select(
        *GROUP_KEYS, "n_rows", "n_height", "n_weight", *BODY_MEANS.means()
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and the 5th and 95th percentiles of each measure per sport and sex.

    The results are exact: a histogram is cheaper here than a quantile sketch of the joined rows.
    """
    histogram = materialize(
        build_measure_histogram(Silver.from_dataset(spark, data_dir)), "histogram"
    )
    return percentiles(histogram, _MEASURE_GROUP, {"p05": 5, "p50": 50, "p95": 95})


def clipped_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each measure per sport and sex, removing outliers by iterative sigma clipping."""
    return sigma_clipped_means(
        build_measure_histogram(Silver.from_dataset(spark, data_dir)), _MEASURE_GROUP
    )
