"""Helpers for schemas defined as mappings from column name to SQL type, mergeable with `|`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from podiumflow.functions.text import quoted

Types = Mapping[str, str]


def ddl(types: Types) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {type_name}" for name, type_name in types.items())


def empty_table(spark: SparkSession, types: Types) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {type_name}) AS {quoted(name)}"
        for name, type_name in types.items()
    ]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")
