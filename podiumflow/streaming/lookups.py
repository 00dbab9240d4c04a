"""Lookup joins between micro-batches of live results and static tables.

A streaming query's plan is fixed before it reads any data, so it cannot account for key skew. These
joins are replanned for each micro-batch using the full batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from podiumflow.domain import BODY_MEANS
from podiumflow.operators.joins import salted_join
from podiumflow.plans.measures import filter_measured_athletes
from podiumflow.session import fits_broadcast
from podiumflow.sources.payloads import ENTRY, decode_results
from podiumflow.sources.topics import ARRIVAL_ORDER, ReadableTopic
from podiumflow.streaming.job import cached


def read_result_stream(
    topic: ReadableTopic, fields: Sequence[str] = ENTRY
) -> DataFrame:
    """Stream the given result fields with each message's arrival time, partition and offset."""
    return decode_results(topic.stream(), fields).select(*ARRIVAL_ORDER, *fields)


def prefilter_athletes(athletes: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a superset of the `athletes` rows that match a cached batch.

    A broadcast semi join on a small batch's ids filters the table without a shuffle, so only the
    matches are aggregated or shuffled. It is skipped for a large batch or small table (no benefit).
    """
    athlete_ids = batch.select("athlete_id").distinct()
    if fits_broadcast(athletes) or not fits_broadcast(athlete_ids):
        return athletes
    return athletes.join(athlete_ids, "athlete_id", "semi")


def join_athletes(
    batch: DataFrame, athletes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a cached batch to a table with one row per `athlete_id`, salting the batch's hot keys."""
    return salted_join(batch, prefilter_athletes(athletes, batch), ["athlete_id"], how)


@contextmanager
def build_totals(
    batch: DataFrame,
    bio: DataFrame,
    result_groups: Sequence[str] = ("sport", "medal"),
    bio_groups: Sequence[str] = ("sex", "country_noc"),
) -> Iterator[DataFrame]:
    """Yield a batch's height and weight totals and `last_arrived_at`, for use within the context.

    Only bio rows with both measurements are used, and unmatched results are permanently dropped.
    Both sides are pre-aggregated to one row per athlete and group to avoid join skew.
    """
    result_counts = batch.groupBy("athlete_id", *result_groups).agg(
        expr("count(*) AS n_results"), expr("max(arrived_at) AS arrived_at")
    )
    with cached(result_counts):
        grouped_bio = filter_measured_athletes(
            prefilter_athletes(bio, result_counts)
        ).groupBy("athlete_id", *bio_groups)
        yield (
            result_counts.join(grouped_bio.agg(*BODY_MEANS.totals()), "athlete_id")
            .groupBy(*result_groups, *bio_groups)
            .agg(
                *BODY_MEANS.merged(times="n_results"),
                expr("max(arrived_at) AS last_arrived_at"),
            )
        )
