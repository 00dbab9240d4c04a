"""Order-dependent operators that avoid sending all rows of a hot key to one task.

A window partitioned by key sorts each key in a single task. These operators instead
range-partition the data by the key and ordering columns into equal-sized slices, run the window
within each slice, and carry each key's running aggregate over to the next slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, last, spark_partition_id

from podiumflow.functions.text import quoted
from podiumflow.operators.joins import null_safe_join
from podiumflow.session import shuffle_partitions
from podiumflow.workspace import materialize


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(quoted, columns))})"


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_name: str
) -> DataFrame:
    other_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    return (
        df.groupBy(*keys)
        .agg(expr(f"{agg_name}({_struct_sql([*order_by, *other_columns])}) AS _row"))
        .selectExpr(
            *(quoted(c) if c in keys else f"_row.{quoted(c)}" for c in df.columns)
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. Each task shuffles only one candidate per key."""
    return _pick_per_key(df, keys, order_by, "max")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`."""
    return _pick_per_key(df, keys, order_by, "min")


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    slice_agg: Column,
    window_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate a key's preceding values into `_in_slice` and, for earlier slices, `_carried`.

    `slice_agg` must be equivalent to applying `window_func` to the ordered rows of a slice.
    """
    # Every action resamples the range bounds, so materialize the slices to keep them stable.
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    within_slices = sliced.repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    ).select("*", window_func(value_col).over(row_window).alias("_in_slice"))

    # Only a slice's first and last keys can span multiple slices, so the size of both broadcasts
    # is bounded by the number of shuffle partitions.
    key_sql = _struct_sql(keys)
    boundary_keys = sliced.groupBy("_slice").agg(
        expr(f"array(min({key_sql}), max({key_sql})) AS _ends")
    )
    slice_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    carryover = (
        sliced.join(broadcast(boundary_keys), "_slice")
        .filter(f"array_contains(_ends, {key_sql})")
        .groupBy(*keys, "_slice")
        .agg(slice_agg.alias("_summary"))
        .select(
            *keys,
            "_slice",
            window_func("_summary").over(slice_window).alias("_carried"),
        )
    )
    joined = null_safe_join(
        within_slices, broadcast(carryover), [*keys, "_slice"], "left"
    )
    return joined.drop("_slice")


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the last non-null `value_col` among the key's preceding rows.

    `order_by` must be unique within each key. Null keys are grouped like any other value.
    """
    position_sql = f"IF({quoted(value_col)} IS NULL, NULL, {_struct_sql(order_by)})"
    last_value = expr(f"max_by({quoted(value_col)}, {position_sql})")
    return _with_running_aggregate(
        df,
        keys,
        order_by,
        value_col,
        last_value,
        lambda column: last(column, ignorenulls=True),
    ).selectExpr(
        "* EXCEPT (_in_slice, _carried)",
        f"coalesce(_in_slice, _carried) AS {output_col}",
    )


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the sum of `value_col` over the key's preceding rows, or 0 if none.

    `order_by` must be unique within each key. Null keys are grouped like any other value.
    """
    return _with_running_aggregate(
        df, keys, order_by, value_col, F.sum(value_col), F.sum
    ).selectExpr(
        "* EXCEPT (_in_slice, _carried)",
        f"nvl(_in_slice, 0) + nvl(_carried, 0) AS {output_col}",
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    join_key: str,
    event_time: str,
    version_time: str,
    event_id: Sequence[str],
) -> DataFrame:
    """Add a `version` struct to each event with its key's latest version as of the event time.

    `versions` must have one row per key and time, and `event_id` must uniquely identify an event.
    The inputs are unioned into one timeline, so the cost scales with the sum of their sizes
    rather than the product.
    """
    timeline = events.selectExpr(
        "*", f"{event_time} AS _time", "true AS _is_event"
    ).unionByName(
        versions.selectExpr(
            join_key,
            f"{version_time} AS _time",
            "false AS _is_event",
            "struct(*) AS _version",
        ),
        allowMissingColumns=True,
    )
    order_by = ["_time", "_is_event", *event_id]
    return (
        with_previous_value(
            timeline.dropna(subset=[join_key]),
            [join_key],
            order_by,
            "_version",
            "version",
        )
        .filter("_is_event")
        .drop("_time", "_is_event", "_version")
    )
