"""Reading, writing and schema inference for landing zone CSV files with a header row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bit_and, expr, lit, struct

from podiumflow.functions.parsing import PARSE_TEMPLATES
from podiumflow.functions.text import quoted
from podiumflow.sources import files
from podiumflow.sources.schemas import Types, ddl

Dialect = Mapping[str, str]

# One record per line, with embedded quotes escaped by a backslash. These files are splittable.
BACKSLASH_CSV: Dialect = {"header": "true", "quote": '"', "escape": "\\"}
# Quotes are doubled and quoted fields may span lines, so each file is read by a single task.
# Setting `lineSep` prevents the reader from normalizing carriage returns inside fields.
RFC_4180_CSV: Dialect = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Each value gets a bitmask of compatible types; a column's mask is the bitwise AND of these.
_TYPE_BITS = {
    type_name: 1 << position for position, type_name in enumerate(PARSE_TEMPLATES)
}
_WHOLE_NUMBER = r"^\s*[+-]?\d+\s*$"
_NUMBER = r"(?i)^\s*(nan|[+-]?(inf|infinity|(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?))\s*$"


def read_landed(
    spark: SparkSession,
    folder: str,
    dialect: Dialect = BACKSLASH_CSV,
    types: Types | None = None,
) -> DataFrame:
    """Read all CSV files under `folder`, using `types` or else string columns named by the header.

    Empty and missing fields become null and extra fields are dropped. Fails if there are no files.
    """
    reader = spark.read.options(recursiveFileLookup=True)
    if (
        not files.exists(spark, folder)
        or reader.format("binaryFile").load(folder).isEmpty()
    ):
        raise FileNotFoundError(f"Nothing has landed in {folder}.")
    return reader.options(**dialect).csv(folder, schema=ddl(types) if types else None)


def column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, or string if all null.

    Returns `column_no`, `column_name` and `inferred_type`. Spark's `inferSchema` can depend on
    row order: "2019-05-03" followed by "2019" is a timestamp, while the reverse is a string.
    A single aggregation over all values is deterministic.
    """
    column_masks = [
        struct(
            lit(name).alias("name"), bit_and(_compatible_type_mask(name)).alias("fits")
        )
        for name in records.columns
    ]
    type_cases = " ".join(
        f"WHEN col.fits & {bit} != 0 THEN '{t}'" for t, bit in _TYPE_BITS.items()
    )
    return (
        records.agg(array(*column_masks).alias("columns"))
        .selectExpr("posexplode(columns)")
        .selectExpr(
            "pos + 1 AS column_no",
            "col.name AS column_name",
            f"CASE {type_cases} ELSE 'string' END AS inferred_type",
        )
    )


def infer_types(records: DataFrame) -> dict[str, str]:
    """Collect `column_types` into a mapping of column name to inferred type."""
    return dict(column_types(records).select("column_name", "inferred_type").collect())


def _compatible_type_mask(name: str) -> Column:
    """Build each value's type bitmask, matching numbers by regex to avoid costly cast exceptions."""

    def to_mask(*type_names: str) -> int:
        return sum(_TYPE_BITS[type_name] for type_name in type_names)

    column = quoted(name)
    bigint_sql = PARSE_TEMPLATES["bigint"].format(column)
    non_numeric_cases = " ".join(
        f"WHEN {PARSE_TEMPLATES[type_name].format(column)} IS NOT NULL THEN {to_mask(type_name)}"
        for type_name in ("boolean", "date", "timestamp", "string")
    )
    return expr(f"""CASE
            WHEN {column} RLIKE r'{_WHOLE_NUMBER}' THEN CASE
                WHEN {bigint_sql} BETWEEN {-(2**31)} AND {2**31 - 1}
                    THEN {to_mask("int", "bigint", "double")}
                WHEN {bigint_sql} IS NOT NULL THEN {to_mask("bigint", "double")}
                ELSE {to_mask("double")}
            END
            WHEN {column} RLIKE r'{_NUMBER}' THEN {to_mask("double")}
            {non_numeric_cases}
        END""")


def write_csv(
    df: DataFrame, folder: str, dialect: Dialect, records_per_file: int = 1_000_000
) -> None:
    """Write CSV files with headers to a new `folder`; nulls and empty strings become empty fields."""
    df.write.options(**dialect, maxRecordsPerFile=records_per_file).csv(folder)
