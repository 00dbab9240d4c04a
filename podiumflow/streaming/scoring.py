"""Score streaming entries with the saved medal models and retrain them as results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, lit

from podiumflow.domain import MEASURES, PROFILE_COLUMNS, WON_MEDAL_SQL
from podiumflow.models.examples import example_counts, sum_example_counts
from podiumflow.models.medal_chances import model_store, predict, train
from podiumflow.operators.cleaning import clean_text
from podiumflow.plans.silver import Silver
from podiumflow.sources.dataset import RESULT_MESSAGES, archived_topic, read_table
from podiumflow.sources.payloads import ENTRY, decode_results
from podiumflow.sources.replay import create_batched_topic
from podiumflow.sources.topics import MESSAGE_ID_TYPES, ReadableTopic
from podiumflow.sources.versioned import BatchLog, VersionedTable, create_totals_log
from podiumflow.streaming.job import StreamJob, cached, materialize_stream_batches
from podiumflow.streaming.lookups import join_athletes
from podiumflow.streaming.standing import KEYED_ARRIVAL_TYPES, LatestResults
from podiumflow.workspace import materialize, scratch_folder

SCORE_TYPES = MESSAGE_ID_TYPES | {
    "athlete_id": "bigint",
    "sport": "string",
    "won": "boolean",
    "probability": "double",
}
_CELL_TYPES = {
    name: "double" if name in MEASURES else "string"
    for name in ("sport", *PROFILE_COLUMNS)
}


def build_athlete_profiles(silver: Silver) -> DataFrame:
    """Materialize one profile per athlete from the bio rows with a finite height and weight."""
    valid_bio = silver.finite_bio().dropna(subset=["athlete_id", *MEASURES])
    profiles = valid_bio.groupBy("athlete_id").agg(
        # max() picks a non-empty string whenever one exists.
        expr("max(sex) AS sex"),
        expr("max(country_noc) AS home_country"),
        *(avg(measure).alias(measure) for measure in MEASURES),
    )
    return materialize(profiles, "profiles")


def read_entry_stream(results: ReadableTopic) -> DataFrame:
    """Stream all messages as cleaned entries. Rows without a sport are included but not scorable."""
    fields = ["result_id", "contest_id", *ENTRY, "country_noc"]
    decoded = decode_results(results.stream(), fields)
    return clean_text(decoded.select(*KEYED_ARRIVAL_TYPES, *fields))


def with_profiles(
    entries: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the model features and the `won` label to a cached batch from `read_entry_stream`."""
    return join_athletes(entries, profiles, how).selectExpr(
        "* EXCEPT (medal, country_noc, home_country)",
        "nvl(country_noc, home_country) AS country_noc",
        f"{WON_MEDAL_SQL} AS won",
    )


class OnlineScorer:
    """Scores streaming entries and retrains its models every `retrain_every` micro-batches.

    Models trained at the start of batch n are saved as version n. They use the history and the
    latest results from before that batch, so no model scores a message it was trained on.
    A resent or corrected result counts once, in its latest version; a withdrawn one is excluded.
    Results are stored as running counts, so retraining cost does not grow with the stream's age.
    """

    def __init__(self, spark: SparkSession, path: str, retrain_every: int = 1000):
        self._retrain_every = retrain_every
        self.models = model_store(spark, f"{path}/models")
        label_types = {"won": "boolean"}
        count_types = {"n": "bigint", "n_won": "bigint"}
        self._standing = LatestResults(
            spark, f"{path}/standing", _CELL_TYPES | label_types
        )
        self._counts = create_totals_log(
            spark, f"{path}/counts", _CELL_TYPES, count_types
        )
        self._scores = BatchLog(
            spark, f"{path}/scores", SCORE_TYPES | {"model_version": "int"}
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(
        self, results: ReadableTopic, profiles: DataFrame, history: DataFrame
    ) -> StreamJob:
        """Return a job that scores the topic, bootstrapped from the example counts in `history`."""

        def score_batch(entries: DataFrame, batch_id: int) -> None:
            if batch_id % self._retrain_every == 0 and not self.models.holds(batch_id):
                live_counts = self._counts.read(before=batch_id).filter("n > 0")
                self.models.replace(
                    train(live_counts.union(history.select(*live_counts.columns))),
                    batch_id,
                )
            version = lit(self.models.versions(before=batch_id + 1)[-1])
            with cached(entries), cached(
                with_profiles(entries, profiles, "left")
            ) as enriched:
                scored = predict(
                    _examples(enriched), self.models.read(before=batch_id + 1)
                )
                self._scores.append_once(
                    scored.withColumn("model_version", version), batch_id
                )
                self._count(enriched, batch_id)

        return StreamJob.for_each_batch(
            read_entry_stream(results), score_batch, self._checkpoint
        )

    def read(self) -> DataFrame:
        """Return all scores, each with the model version that produced it."""
        return self._scores.read()

    def _count(self, entries: DataFrame, batch_id: int) -> None:
        keyed = entries.withColumn(
            "msg_key", expr("nvl(msg_key, binary(string(result_id)))")
        )
        changes = _examples(self._standing.take_in(keyed, batch_id))
        counts = sum_example_counts(
            changes.selectExpr("*", "n * int(won) AS n_won"), *_CELL_TYPES
        )
        self._counts.append_once(counts, batch_id)


def _examples(entries: DataFrame) -> DataFrame:
    return entries.dropna(subset=["sport", *MEASURES])


def create_trained_model_store(
    spark: SparkSession, counts: DataFrame
) -> VersionedTable:
    """Create a model store in scratch storage with models trained on `counts`."""
    store = model_store(spark, scratch_folder(spark, "medal-models"))
    store.replace(train(counts))
    return store


def stream_medal_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the per-sport medal models, then score the streaming entries with them."""
    silver = Silver.from_dataset(spark, data_dir)
    models = create_trained_model_store(spark, example_counts(silver)).read()
    profiles = build_athlete_profiles(silver)
    entries = read_entry_stream(
        archived_topic(spark, data_dir, RESULT_MESSAGES)
    ).dropna(subset="sport")
    return materialize_stream_batches(
        entries,
        lambda batch_df: predict(with_profiles(batch_df, profiles), models),
        SCORE_TYPES,
    )


def stream_model_retraining(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Score streaming entries, retraining the models as results arrive.

    Returns all scores, each with the model version that produced it.
    """
    silver = Silver.from_dataset(spark, data_dir)
    history = materialize(
        sum_example_counts(example_counts(silver), *_CELL_TYPES), "example-counts"
    )
    results = create_batched_topic(
        read_table(spark, data_dir, RESULT_MESSAGES), n_batches
    )
    scorer = OnlineScorer(spark, scratch_folder(spark, "scorer"), retrain_every=1)
    scorer.follow(results, build_athlete_profiles(silver), history).drain()
    return scorer.read()
