"""Equi-joins that use salting to handle skewed join keys.

No broadcast is forced: Spark broadcasts a side only if its size is under
`spark.sql.autoBroadcastJoinThreshold`, and above that salting keeps the shuffle balanced. Adaptive
query execution is not enough on its own, because it does not split skewed partitions in a stateful
stream or in a join whose other side was just aggregated by the same key.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from podiumflow.functions.text import quoted
from podiumflow.operators.sketches import approx_frequent_values
from podiumflow.session import fits_broadcast, shuffle_partitions

# Salt buckets are hash-partitioned, so each task needs several for the load to balance.
SALT_BUCKETS_PER_TASK = 8
_COPIES_PER_BLOCK = 65_536


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each frequent value of `columns`, keyed by the value's hash.

    This only affects load balancing. Stale or incorrect hot keys do not change a join's result.
    """

    columns: Sequence[str]
    pieces: Mapping[int, int]

    def pieces_sql(self) -> str:
        """Return a SQL expression for the number of salt buckets for a row's key."""
        if not self.pieces:
            return "1"
        key_hash_sql = _hash_sql(self.columns)
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces)
        map_entries = ", ".join(
            f"{key_hash}L, {n}" for key_hash, n in self.pieces.items()
        )
        return (
            f"IF({key_hash_sql} IN ({hashes}), map({map_entries})[{key_hash_sql}], 1)"
        )

    def salt_sql(self, row_columns: Sequence[str]) -> str:
        """Return a SQL expression that assigns a row to a salt bucket by hashing `row_columns`.

        The salt is deterministic, so a row lands in the same partition when a task is retried.
        """
        # nvl marks the salt as non-nullable, so Spark won't recompute it in a filter below a join.
        return f"nvl(int(pmod({_hash_sql(row_columns)}, {self.pieces_sql()})), 0)"


NO_HOT_KEYS = HotKeys((), {})


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Find keys whose row count exceeds half the average shuffle partition size.

    Uses a frequent-items sketch, so the key columns are scanned but never shuffled.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    key_hashes = df.selectExpr(f"{_hash_sql(columns)} AS key")
    # At most 2 * n_partitions keys can exceed the threshold.
    n_rows, frequent_keys = approx_frequent_values(key_hashes, 2 * n_partitions).first()
    rows_per_partition = n_rows / n_partitions
    threshold = math.ceil(rows_per_partition / 2)
    bucket_size = math.ceil(rows_per_partition / SALT_BUCKETS_PER_TASK)
    return HotKeys(
        columns,
        {key: math.ceil(n / bucket_size) for key, n in frequent_keys if n > threshold},
    )


def hot_keys_for_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> HotKeys:
    """Find the hot keys of `left`, or return none without a scan if `right` will be broadcast."""
    return NO_HOT_KEYS if fits_broadcast(right) else find_hot_keys(left, keys)


def _add_salt(
    skewed: DataFrame, replicated: DataFrame, hot: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of `skewed` and copy matching `replicated` rows to every salt bucket."""
    skewed_types = dict(skewed.dtypes)
    replicated_types = dict(replicated.dtypes)
    for column in hot.columns:
        if skewed_types[column] != replicated_types[column]:
            raise TypeError(f"Join key {column} must have the same type on both sides.")
    hashable_columns = [
        c
        for c, type_name in skewed_types.items()
        if not re.search(r"\b(map<|variant\b)", type_name)
    ]
    return (
        skewed.selectExpr("*", f"{hot.salt_sql(hashable_columns)} AS {salt_col}"),
        replicated.selectExpr(
            "*", f"explode(sequence(0, {hot.pieces_sql()} - 1)) AS {salt_col}"
        ),
    )


def salted_repartition(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Repartition by key, spreading each hot key across its salt buckets."""
    return df.repartition(*map(quoted, hot.columns), expr(hot.salt_sql(df.columns)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys` using null-safe equality."""
    right_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    hot_right: HotKeys = NO_HOT_KEYS,
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys`, salting the hot keys of `left`.

    If `hot` is omitted, `left` is scanned for hot keys unless `right` can be broadcast; pass it
    when `left` is expensive to compute twice. An inner join can also salt the `hot_right` keys.
    A salted side must be deterministic, producing identical values whenever it is recomputed.
    """
    if how not in ("inner", "left", "semi", "anti") or (
        hot_right.pieces and how != "inner"
    ):
        raise ValueError(f"A {how} join would return the salted copies of a row.")
    if hot is None:
        hot = hot_keys_for_join(left, right, keys)
    salt_columns = []
    if hot.pieces:
        left, right = _add_salt(left, right, hot, "_left_salt")
        salt_columns.append("_left_salt")
    if hot_right.pieces:
        right, left = _add_salt(right, left, hot_right, "_right_salt")
        salt_columns.append("_right_salt")
    join_keys = [*keys, *salt_columns]
    joined = (
        null_safe_join(left, right, join_keys, how)
        if nulls_match
        else left.join(right, join_keys, how)
    )
    return joined.drop(*salt_columns)


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `incoming` rows whose `keys` are not in `existing`. Keys must be unique on each side.

    An anti join can only broadcast `existing`, which keeps growing. Semi-joining it to the
    incoming keys first lets Spark broadcast a small batch and only scan the stored table.
    """
    matched_keys = null_safe_join(
        existing.select(*keys), incoming.select(*keys), keys, "semi"
    )
    return null_safe_join(incoming, matched_keys, keys, "anti")


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their counts in `n_copies`.

    Exact duplicates get the same salt, so use this before joining a table that may have many.
    """
    return df.groupBy(*map(quoted, df.columns)).agg(expr("count(*) AS n_copies"))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Undo `collapse_duplicates`, exploding in blocks to avoid building very large arrays."""
    blocks_sql = f"explode(sequence(n_copies, 1, -{_COPIES_PER_BLOCK})) AS _left"
    copies_sql = f"explode(sequence(1, least(_left, {_COPIES_PER_BLOCK}))) AS _copy"
    return (
        df.selectExpr("*", blocks_sql)
        .selectExpr("*", copies_sql)
        .drop("n_copies", "_left", "_copy")
    )
