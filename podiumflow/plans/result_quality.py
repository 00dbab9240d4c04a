"""Data quality checks for results used as model targets, and compaction of live results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from podiumflow.domain import MEDALS, RESULT_TYPES, RESULTS_TABLE, WON_MEDAL_SQL
from podiumflow.functions.parsing import as_timestamp
from podiumflow.operators.cleaning import clean_text
from podiumflow.operators.joins import find_hot_keys, salted_join
from podiumflow.operators.ordered import latest_per_key
from podiumflow.plans.silver import to_silver
from podiumflow.sources.dataset import RESULT_MESSAGES, read_table
from podiumflow.sources.payloads import RESULT_FIELDS, decode_results
from podiumflow.sources.topics import ARRIVAL_ORDER


def find_conflicting_keys(bronze: DataFrame, key: str) -> DataFrame:
    """Find keys with multiple rows after silver deduplication and list the columns that differ."""
    diff_exprs = [
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in bronze.columns
        if name != key
    ]
    # The comparison needs three aggregates per column, so restrict it to duplicate keys.
    duplicate_keys = bronze.groupBy(key).count().filter("count > 1").select(key)
    return (
        salted_join(
            to_silver(bronze),
            duplicate_keys,
            [key],
            "semi",
            hot=find_hot_keys(bronze, [key]),
        )
        .groupBy(key)
        .agg(
            expr("count(*) AS n_versions"),
            expr(f"concat_ws(',', {', '.join(diff_exprs)}) AS differing_columns"),
        )
        .filter("n_versions > 1")
    )


def find_inconsistent_podiums(results: DataFrame) -> DataFrame:
    """Find contests with a missing medal or a medallist placed behind a lower or non-medallist."""
    outcomes = [*MEDALS, "other"]
    entries = clean_text(results.select("contest_id", "medal", "place")).selectExpr(
        "contest_id", "place", f"IF({WON_MEDAL_SQL}, medal, 'other') AS outcome"
    )

    def filtered_agg(aggregate: str, selected_outcomes: list[str]) -> str:
        return f"{aggregate} FILTER (WHERE outcome IN ({', '.join(map(repr, selected_outcomes))}))"

    missing_exprs = [
        f"IF({filtered_agg('count(*)', [medal])} = 0, '{medal}', NULL)"
        for medal in MEDALS
    ]
    out_of_order_exprs = [
        f"IF({filtered_agg('max(place)', [medal])} > {filtered_agg('min(place)', outcomes[rank:])}, "
        f"'{medal}', NULL)"
        for rank, medal in enumerate(MEDALS, 1)
    ]
    return (
        entries.dropna(subset="contest_id")
        .groupBy("contest_id")
        .agg(
            expr(f"concat_ws(',', {', '.join(missing_exprs)}) AS missing_medals"),
            expr(
                f"concat_ws(',', {', '.join(out_of_order_exprs)}) AS outplaced_medals"
            ),
        )
        .filter("missing_medals != '' OR outplaced_medals != ''")
    )


def compact_results(
    messages: DataFrame, columns: Sequence[str] = tuple(RESULT_TYPES)
) -> DataFrame:
    """Compact messages into silver rows: take the latest per key, then drop tombstones and bad ones.

    Messages are decoded before the shuffle, so only the selected `columns` are parsed and shuffled.
    """
    required_fields = {
        "timestamp" if name == "held_at" else name for name in (*columns, "result_id")
    }
    fields = [name for name in RESULT_FIELDS if name in required_fields]

    def decode(df: DataFrame) -> DataFrame:
        results = decode_results(df, fields)
        return results.select("msg_key", *ARRIVAL_ORDER, "well_formed", *fields)

    latest = latest_per_key(
        decode(messages.dropna(subset="msg_key")), ["msg_key"], ARRIVAL_ORDER
    )
    valid_results = latest.unionByName(
        decode(messages.filter("msg_key IS NULL"))
    ).filter("well_formed")
    # Live results are not yet confirmed by the jury, so `verified` is null (unknown).
    derived_columns = {
        "held_at": as_timestamp("timestamp"),
        "verified": expr("boolean(NULL)"),
    }
    return to_silver(
        valid_results.select([derived_columns.get(c, col(c)).alias(c) for c in columns])
    )


def conflicting_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List results that gold counts more than once because of conflicting duplicates."""
    return find_conflicting_keys(
        read_table(spark, data_dir, RESULTS_TABLE), "result_id"
    )


def podium_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contests whose medals are incomplete or inconsistent with the finishing places."""
    return find_inconsistent_podiums(read_table(spark, data_dir, RESULTS_TABLE))


def live_results_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the result topic into silver rows, applying updates and deletes."""
    return compact_results(read_table(spark, data_dir, RESULT_MESSAGES))
