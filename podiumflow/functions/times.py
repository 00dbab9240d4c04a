"""UTC date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

MICROS_PER_DAY = 86_400_000_000


def _date_sql(timestamp_col: str) -> str:
    micros = f"unix_micros({timestamp_col})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return f"date_from_unix_date(int({days}))"


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(_date_sql(timestamp_col))


def utc_year(timestamp_col: str) -> Column:
    """Return the UTC year of a timestamp column."""
    return expr(f"year({_date_sql(timestamp_col)})")


def utc_period_start(timestamp_col: str, period: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC week, month, quarter or year."""
    return trunc(utc_date(timestamp_col), period)
