"""Lenient string parsing: invalid values become null, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from podiumflow.functions.text import quoted

_DATE = r"\d\d\d\d-\d\d-\d\d"
_TIME = r"T\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"
_TIME_WITHOUT_SECONDS = r"T\d\d:\d\d"

# SQL parse templates, narrowest type first. Spark's date, timestamp and boolean casts are too
# permissive: they accept "2019" as a date, "10:11" as a time today and "y" as true.
PARSE_TEMPLATES = {
    "int": "try_cast({0} AS INT)",
    "bigint": "try_cast({0} AS BIGINT)",
    "double": "try_cast({0} AS DOUBLE)",
    "date": f"CASE WHEN {{0}} RLIKE r'^{_DATE}$' THEN try_cast({{0}} AS DATE) END",
    "timestamp": f"""try_cast(CASE
        WHEN {{0}} RLIKE r'^{_DATE}{_TIME}{_ZONE}$' THEN {{0}}
        WHEN {{0}} RLIKE r'^{_DATE}{_TIME}$' THEN {{0}} || 'Z'
        WHEN {{0}} RLIKE r'^{_DATE}{_TIME_WITHOUT_SECONDS}{_ZONE}?$'
            THEN left({{0}}, 16) || ':00' || nvl(nullif(substr({{0}}, 17), ''), 'Z')
        END AS TIMESTAMP_LTZ)""",
    "boolean": "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "string": "{0}",
}


def parse_column(name: str, type_name: str) -> Column:
    """Parse a string column as a type in `PARSE_TEMPLATES`; timestamps without a zone are UTC."""
    return F.expr(PARSE_TEMPLATES[type_name].format(quoted(name)))


def canonicalize_column(name: str, type_name: str) -> Column:
    """Rewrite a string column in the type's canonical format, leaving unparseable values as is."""
    value_sql = PARSE_TEMPLATES[type_name].format(quoted(name))
    if type_name == "timestamp":
        utc_sql = f"timestampadd(MICROSECOND, unix_micros({value_sql}), TIMESTAMP_NTZ '1970-01-01')"
        value_sql = f"replace(string({utc_sql}), ' ', 'T') || 'Z'"
    return F.expr(f"nvl(string({value_sql}), {quoted(name)})")


def as_double(name: str) -> Column:
    """Parse a column as a double, ignoring padding and accepting NaN and Infinity."""
    return parse_column(name, "double")


def as_finite(name: str) -> Column:
    """Parse a column as a double, also returning null for NaN and Infinity."""
    double_sql = PARSE_TEMPLATES["double"].format(quoted(name))
    # Spark orders NaN above Infinity, so one comparison rules out both.
    return F.expr(f"CASE WHEN abs({double_sql}) < double('inf') THEN {double_sql} END")


def as_timestamp(name: str) -> Column:
    """Parse an ISO 8601 string column as a timestamp."""
    return parse_column(name, "timestamp")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Spark cannot inline it in filters."""
    return explode(array(expr))
