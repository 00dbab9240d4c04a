"""Emitting each contest's podium once its gold, silver and bronze results have all arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from podiumflow.domain import MEDALS, WON_MEDAL_SQL
from podiumflow.operators.cleaning import clean_text
from podiumflow.operators.joins import find_new_rows
from podiumflow.sources.dataset import RESULT_MESSAGES, read_table
from podiumflow.sources.replay import split_at_midpoint, create_scratch_topic
from podiumflow.sources.topics import ARRIVAL_ORDER, ReadableTopic
from podiumflow.sources.versioned import BatchLog, id_ranges
from podiumflow.streaming.job import LARGE_STATE_SETTINGS, StreamJob, cached
from podiumflow.streaming.lookups import read_result_stream
from podiumflow.workspace import scratch_folder

PODIUM_TYPES = {
    "contest_id": "bigint",
    **{f"{medal}_athlete": "bigint" for medal in MEDALS},
    "completed_at": "timestamp",
}


def emit_completed_podiums(
    results: ReadableTopic, podiums: BatchLog, checkpoint: str
) -> StreamJob:
    """Append each contest to `podiums` in the micro-batch that delivers its last missing medal.

    State holds only the first message per medal, so partial aggregation reduces a hot contest before
    the shuffle. It never expires, since medals can arrive arbitrarily far apart. Contests already in
    `podiums` are not emitted again; partition it by contest id to keep that check cheap.
    """
    first_message_sql = f"min(struct({', '.join(ARRIVAL_ORDER)}, athlete_id))"
    medal_aggs = [
        expr(f"{first_message_sql} FILTER (WHERE medal = '{m}') AS {m}") for m in MEDALS
    ]
    completed_df = (
        clean_text(read_result_stream(results, ["contest_id", "athlete_id", "medal"]))
        .filter(f"contest_id IS NOT NULL AND {WON_MEDAL_SQL}")
        .groupBy("contest_id")
        .agg(*medal_aggs)
        .dropna(subset=MEDALS)
        .selectExpr(
            "contest_id",
            *(f"{medal}.athlete_id AS {medal}_athlete" for medal in MEDALS),
            f"greatest({', '.join(f'{medal}.arrived_at' for medal in MEDALS)}) AS completed_at",
        )
    )

    def append_new_podiums(batch: DataFrame, batch_no: int) -> None:
        with cached(batch):
            existing_podiums = podiums.read(before=batch_no, near=batch)
            podiums.append_once(
                find_new_rows(batch, existing_podiums, ["contest_id"]), batch_no
            )

    return StreamJob.for_each_batch(
        completed_df, append_new_podiums, checkpoint, "update", LARGE_STATE_SETTINGS
    )


def stream_podium_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each contest once, as soon as all three of its medals have arrived."""
    results = create_scratch_topic(spark)
    output_dir = scratch_folder(spark, "podiums")
    podiums = BatchLog(spark, output_dir, PODIUM_TYPES, id_ranges("contest_id"))
    job = emit_completed_podiums(results, podiums, scratch_folder(spark, "checkpoint"))
    for messages in split_at_midpoint(read_table(spark, data_dir, RESULT_MESSAGES)):
        results.deliver(messages)
        job.drain()
    return podiums.read()
