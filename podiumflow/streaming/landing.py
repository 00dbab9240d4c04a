"""Incremental loading of result files from the landing zone into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import LANDING_TYPES, RESULTS_TABLE
from podiumflow.functions.times import MICROS_PER_DAY
from podiumflow.operators.cleaning import clean_text, conform_to_schema
from podiumflow.operators.joins import find_new_rows
from podiumflow.sources import files
from podiumflow.sources.dataset import CSV_LINES, read_table
from podiumflow.sources.landing import BACKSLASH_CSV
from podiumflow.sources.replay import (
    split_at_midpoint,
    write_landing_files,
    create_scratch_lake,
)
from podiumflow.sources.schemas import ddl
from podiumflow.sources.versioned import BatchLog
from podiumflow.streaming.job import StreamJob, cached
from podiumflow.workspace import scratch_folder

_RECORD_TYPES = LANDING_TYPES[RESULTS_TABLE]
SILVER_TYPES = _RECORD_TYPES | {"first_file_id": "bigint"}


def silver_results_log(spark: SparkSession, path: str) -> BatchLog:
    """Return the target table for `load_new_results`. Duplicates map to the same 30-day partition."""
    return BatchLog(
        spark, path, SILVER_TYPES, f"unix_micros(held_at) DIV {30 * MICROS_PER_DAY}"
    )


def _path_partition_value_sql(column: str) -> str:
    return f"try_cast(regexp_extract(_metadata.file_path, '/{column}=(-?[0-9]+)/') AS BIGINT)"


def load_new_results(
    spark: SparkSession, landing_dir: str, silver: BatchLog, checkpoint: str
) -> StreamJob:
    """Watch `landing_dir` and append cleaned, deduplicated records that are not yet in `silver`.

    A file's id and landing time are parsed from `file_id=` and `landed_us=` in its path. If absent,
    the id is null and the landing time falls back to the file's modification time.
    """
    files.make_folder(spark, landing_dir)
    record_cols = list(_RECORD_TYPES)
    landed_us_sql = f"nvl({_path_partition_value_sql('landed_us')}, unix_micros(_metadata.file_modification_time))"
    raw_df = (
        spark.readStream.options(**BACKSLASH_CSV, recursiveFileLookup=True)
        .csv(landing_dir, schema=ddl(dict.fromkeys(record_cols, "string")))
        .selectExpr(
            "*",
            f"{landed_us_sql} AS landed_us",
            f"{_path_partition_value_sql('file_id')} AS file_id",
        )
    )
    typed_df = conform_to_schema(
        raw_df, _RECORD_TYPES | {"landed_us": "bigint", "file_id": "bigint"}
    )
    first_file_id = expr("min(struct(landed_us, file_id)).file_id AS first_file_id")

    def insert_new_rows(batch: DataFrame, batch_no: int) -> None:
        with cached(batch.groupBy(*record_cols).agg(first_file_id)) as deduped_df:
            new_rows = find_new_rows(
                deduped_df, silver.read(before=batch_no, near=deduped_df), record_cols
            )
            silver.append_once(new_rows, batch_no)

    return StreamJob.for_each_batch(clean_text(typed_df), insert_new_rows, checkpoint)


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load result files into silver across a restart, inserting only new rows."""
    landing_dir = scratch_folder(spark, "landing")
    silver = silver_results_log(
        spark, create_scratch_lake(spark).path("silver", RESULTS_TABLE)
    )
    job = load_new_results(
        spark, landing_dir, silver, scratch_folder(spark, "checkpoint")
    )
    for lines in split_at_midpoint(
        read_table(spark, data_dir, CSV_LINES[RESULTS_TABLE]), "landed_at"
    ):
        write_landing_files(lines, landing_dir)
        job.drain()
    return silver.read()
