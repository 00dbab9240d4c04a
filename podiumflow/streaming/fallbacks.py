"""Enrich streaming entries with group means, falling back to coarser groups when data is sparse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from podiumflow.domain import GROUP_KEYS, MEAN_TYPES
from podiumflow.operators.joins import salted_join
from podiumflow.operators.ordered import earliest_per_key
from podiumflow.plans.group_features import subtotals
from podiumflow.plans.silver import Silver
from podiumflow.sources.dataset import RESULT_MESSAGES, archived_topic
from podiumflow.sources.topics import MESSAGE_ID_TYPES
from podiumflow.streaming.job import materialize_stream_batches
from podiumflow.streaming.scoring import (
    build_athlete_profiles,
    read_entry_stream,
    with_profiles,
)
from podiumflow.workspace import materialize

# The medal is the prediction target, so it is excluded from the peer group keys.
PEER_GROUP = ("sport", "sex", "country_noc")
ENTRY_FEATURE_TYPES = (
    MESSAGE_ID_TYPES
    | {"athlete_id": "bigint"}
    | dict.fromkeys(PEER_GROUP, "string")
    | {"left_out": "int", "n_rows": "bigint"}
    | MEAN_TYPES
)


def find_fallback_subtotals(
    groups: DataFrame, gold_subtotals: DataFrame, min_rows: int
) -> DataFrame:
    """Find the most granular subtotal per `PEER_GROUP` with at least `min_rows` rows and both means.

    The fallback drops country first, then sex, then sport.
    """
    levels = ", ".join(
        _subtotal_key_sql(PEER_GROUP[:n_keys]) for n_keys in range(len(PEER_GROUP) + 1)
    )
    candidates = groups.selectExpr("*", f"explode(array({levels})) AS subtotal")
    eligible = (
        gold_subtotals.filter(f"n_rows >= {min_rows}")
        .dropna(subset=list(MEAN_TYPES))
        .select(
            struct("left_out", *PEER_GROUP).alias("subtotal"),
            "left_out",
            "n_rows",
            *MEAN_TYPES,
        )
    )
    return earliest_per_key(
        candidates.join(eligible, "subtotal").drop("subtotal"), PEER_GROUP, ["left_out"]
    )


def _subtotal_key_sql(group_cols: Sequence[str]) -> str:
    """Build the join key for the subtotal by `group_cols`, as a struct so the join is null-safe."""
    grouping_id = sum(
        1 << bit
        for bit, key in enumerate(reversed(GROUP_KEYS))
        if key not in group_cols
    )
    key_exprs = (
        key if key in group_cols else f"string(NULL) AS {key}" for key in PEER_GROUP
    )
    return f"struct({grouping_id} AS left_out, {', '.join(key_exprs)})"


def with_group_means(
    entries: DataFrame, gold_subtotals: DataFrame, min_rows: int = 30
) -> DataFrame:
    """Left join each entry to its most granular eligible subtotal on the `PEER_GROUP` columns."""
    means = find_fallback_subtotals(
        entries.select(*PEER_GROUP).distinct(), gold_subtotals, min_rows
    )
    return salted_join(entries, means, PEER_GROUP, "left", nulls_match=True)


def stream_fallback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add group means to each streaming entry, using a coarser group if its own is sparse."""
    silver = Silver.from_dataset(spark, data_dir)
    profiles = build_athlete_profiles(silver)
    gold = materialize(subtotals(silver), "subtotals")
    entries = read_entry_stream(
        archived_topic(spark, data_dir, RESULT_MESSAGES)
    ).dropna(subset="sport")
    return materialize_stream_batches(
        entries,
        lambda batch: with_group_means(with_profiles(batch, profiles), gold),
        ENTRY_FEATURE_TYPES,
    )
