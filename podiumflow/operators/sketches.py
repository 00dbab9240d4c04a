"""Single-pass approximate aggregations using fixed-size sketches; only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from podiumflow.functions.text import quoted
from podiumflow.session import shuffle_partitions

# A KLL sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
_TRACKED_VALUES = 3000
_MAX_SKETCH_SIZE = 1_000_000


def _aggregate_table(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Run a global aggregation, capping the partition count since one task merges all sketches."""
    spark = df.sparkSession
    n_tasks = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return df.coalesce(n_tasks).selectExpr(*agg_exprs)


def approx_range_boundaries(df: DataFrame, key: str, n_ranges: int) -> DataFrame:
    """Estimate boundaries that split an integer column's non-null rows into `n_ranges` equal parts.

    Returns `cut_no`, the exact `n_keys` and `boundary`, which is always an existing key value.
    """
    quantiles = ", ".join(f"{i / n_ranges}D" for i in range(1, n_ranges))
    keys = df.selectExpr(f"bigint({quoted(key)}) AS key").dropna()
    return (
        _aggregate_table(
            keys, f"kll_sketch_agg_bigint(key, {_QUANTILE_SKETCH_SIZE}) AS sketch"
        )
        .selectExpr("sketch", "kll_sketch_get_n_bigint(sketch) AS n_keys")
        .filter("n_keys > 0")
        .selectExpr(
            "n_keys",
            f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({quantiles})))",
        )
        .selectExpr("pos + 1 AS cut_no", "n_keys", "col AS boundary")
    )


def approx_frequent_values(df: DataFrame, n_values: int) -> DataFrame:
    """Return one row with `n_rows` and each column's top `n_values` values and estimated counts."""
    sketch_size = min(max(_TRACKED_VALUES, 8 * n_values), _MAX_SKETCH_SIZE)
    top_k_exprs = (
        f"approx_top_k({name}, {min(n_values, sketch_size)}, {sketch_size}) AS {name}"
        for name in map(quoted, df.columns)
    )
    return _aggregate_table(df, "count(*) AS n_rows", *top_k_exprs)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each column's non-null values estimated to occur in at least `min_share` of the rows.

    Returns `column_name`, `key_value` as a string and `n_estimate`.
    """
    string_df = df.selectExpr(
        *(f"string({name}) AS {name}" for name in map(quoted, columns))
    )
    return (
        approx_frequent_values(string_df, math.ceil(2 / min_share))
        .unpivot("n_rows", None, "column_name", "candidates")
        .selectExpr(
            "n_rows", "column_name", "inline(candidates) AS (key_value, n_estimate)"
        )
        .filter(f"key_value IS NOT NULL AND n_estimate >= {min_share}D * n_rows")
        .drop("n_rows")
    )
