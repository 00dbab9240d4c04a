"""Landing zone ingestion: schema inference, CSV dialects, quarantine and duplicate audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_csv

from podiumflow.domain import BIO_TABLE, BIO_TYPES, LANDING_TYPES
from podiumflow.functions.parsing import evaluate_once
from podiumflow.functions.text import digest
from podiumflow.operators.cleaning import clean_text
from podiumflow.operators.reshaping import union_labelled
from podiumflow.plans.lake import TABLES, write_bronze
from podiumflow.session import run_concurrently
from podiumflow.sources.dataset import CSV_LINES, read_table
from podiumflow.sources.lake import Lake
from podiumflow.sources.landing import (
    BACKSLASH_CSV,
    RFC_4180_CSV,
    Dialect,
    column_types,
    read_landed,
    write_csv,
)
from podiumflow.sources.replay import restore_landing, create_scratch_lake
from podiumflow.sources.schemas import Types, ddl
from podiumflow.workspace import scratch_folder

_IS_RECORD = r"line_no > 1 AND line_text RLIKE r'\S'"
# Matches a quoted field. Possessive quantifiers prevent backtracking and recursion on long fields.
_QUOTED_FIELD = r'(?s)"(?<![^,]")(?:[^"\\]++|\\.)*+"?'


def parse_records(lines: DataFrame, table: str) -> DataFrame:
    """Parse CSV lines into additional string columns, skipping headers and blank lines."""
    schema = ddl(dict.fromkeys(LANDING_TYPES[table], "string"))
    fields = evaluate_once(from_csv("line_text", schema, dict(BACKSLASH_CSV)))
    return (
        lines.filter(_IS_RECORD)
        .withColumn("record", fields)
        .select(*lines.columns, "record.*")
    )


def load_with_quarantine(lake: Lake, table: str, lines: DataFrame) -> DataFrame:
    """Write valid records to bronze, quarantine the rest and return the quarantine table.

    A record is quarantined if a permissive load would pad it, truncate it or fail to join it.
    """
    columns = list(LANDING_TYPES[table])
    field_count_sql = (
        f"size(split(regexp_replace(line_text, r'{_QUOTED_FIELD}', ''), ','))"
    )
    with_field_count = lines.withColumn(
        "n_fields", evaluate_once(expr(field_count_sql))
    )
    records = parse_records(with_field_count, table).selectExpr(
        "*",
        f"""CASE
            WHEN n_fields < {len(columns)} THEN 'too_few_fields'
            WHEN n_fields > {len(columns)} THEN 'too_many_fields'
            WHEN try_cast(athlete_id AS BIGINT) IS NULL THEN 'bad_athlete_id'
        END AS reason""",
    )
    rejected = records.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "n_fields", "reason", "line_text"
    )
    quarantine = lake.replace("quarantine", table, rejected)
    write_bronze(lake, table, records.filter("reason IS NULL").select(*columns))
    return quarantine


def count_duplicate_records(table: str, lines: DataFrame) -> DataFrame:
    """Count exact duplicates, duplicates after text cleaning and new records per file.

    Ranking duplicates would send all copies of a record to one task. Instead, find the first
    file containing each raw variant and each cleaned record, then derive the counts by subtraction.
    """
    columns = list(LANDING_TYPES[table])
    fields = array(*columns)
    hashed = parse_records(lines, table).withColumn("spelling", digest(fields))
    distinct_raw = (
        clean_text(hashed, columns)
        .groupBy("spelling", digest(fields).alias("record"))
        .agg(expr("min(struct(landed_at, file_id)) AS origin"))
    )
    distinct_cleaned = distinct_raw.groupBy("record").agg(expr("min(origin) AS origin"))
    metrics = {
        "n_records": lines.selectExpr("file_id", f"{_IS_RECORD} AS counts"),
        "n_spellings": distinct_raw.selectExpr("origin.file_id", "true AS counts"),
        "n_kept": distinct_cleaned.selectExpr("origin.file_id", "true AS counts"),
    }
    return (
        union_labelled(metrics, "tally")
        .groupBy("file_id")
        .agg(
            *(
                expr(f"count_if(counts AND tally = '{name}') AS {name}")
                for name in metrics
            )
        )
        .selectExpr(
            "file_id",
            "n_records",
            "n_records - n_spellings AS n_exact_repeats",
            "n_spellings - n_kept AS n_respelled",
            "n_kept",
        )
    )


def load_with_schema(
    lake: Lake, table: str, folder: str, dialect: Dialect, types: Types
) -> DataFrame:
    """Overwrite a bronze table from the CSV files in `folder` using the given dialect and schema."""
    return lake.replace(
        "bronze", table, read_landed(lake.spark, folder, dialect, types)
    )


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in the landing files."""
    landing = restore_landing(spark, data_dir, TABLES)
    schemas = {
        table: column_types(read_landed(spark, f"{landing}/{table}"))
        for table in TABLES
    }
    return union_labelled(schemas, "table_name")


def multiline_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the athletes as multiline CSV and load them into bronze without data loss."""
    folder = scratch_folder(spark, "export")
    bio = read_table(spark, data_dir, BIO_TABLE)
    # Multiline CSV is not splittable, so aim for one file per core to parallelize the read.
    rows_per_core = bio.count() // max(spark.sparkContext.defaultParallelism, 2) + 1
    write_csv(bio, folder, RFC_4180_CSV, records_per_file=min(rows_per_core, 250_000))
    return load_with_schema(
        create_scratch_lake(spark), BIO_TABLE, folder, RFC_4180_CSV, BIO_TYPES
    )


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze with strict validation and return quarantined records with their reasons."""
    lake = create_scratch_lake(spark)
    lines = {table: read_table(spark, data_dir, CSV_LINES[table]) for table in TABLES}
    rejected = run_concurrently(
        spark, lambda t: load_with_quarantine(lake, t, lines[t]), TABLES
    )
    return union_labelled(rejected, "table_name")


def lake_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per landing file that reach silver or are dropped as duplicates."""
    audits = {
        table: count_duplicate_records(table, read_table(spark, data_dir, lines_table))
        for table, lines_table in CSV_LINES.items()
    }
    return union_labelled(audits, "table_name")
