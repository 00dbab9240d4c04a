"""Helpers for array expressions whose cost must stay linear in text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, sequence, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row however often it is referenced.

    A separate column is not enough: Spark may inline it into a lambda and re-evaluate it for each
    element.
    """
    return transform(array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the integers in `[0, count)`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
