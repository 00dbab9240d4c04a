"""Tests for streaming jobs across micro-batches, failures and restarts."""

import json
import math
from collections import Counter

import pytest

from podiumflow.catalog import load_sql_definitions
from podiumflow.domain import BIO_TABLE, COUNTED_FEATURE_TYPES
from podiumflow.plans.measures import aggregate_stream_totals
from podiumflow.plans.silver import silver_profiles
from podiumflow.session import run_concurrently
from podiumflow.sources.dataset import (
    BET_TYPES,
    BETS,
    CHANGE_TYPES,
    RESULT_MESSAGES,
    START_LISTS,
    read_table,
)
from podiumflow.sources.replay import create_backlog_topic, create_scratch_topic
from podiumflow.sources.schemas import ddl
from podiumflow.sources.versioned import BatchLog, VersionedTable
from podiumflow.streaming import event_time
from podiumflow.streaming.bets import BetBook
from podiumflow.streaming.enrichment import DEAD_LETTER_TYPES, write_dead_letters
from podiumflow.streaming.job import LARGE_STATE_SETTINGS
from podiumflow.streaming.landing import load_new_results, silver_results_log
from podiumflow.streaming.newcomers import LateMatches
from podiumflow.streaming.overdue import OverdueResults
from podiumflow.streaming.podiums import PODIUM_TYPES, emit_completed_podiums
from podiumflow.streaming.readers import read_feature_topic, topic_replay_throttled
from podiumflow.streaming.settlement import ContestSessions
from podiumflow.streaming.variants import CorrectedFeatures, RunningTotals
from tests import builders
from tests.builders import (
    TopicProducer,
    parse_utc,
    bio,
    changes,
    crash_after_next,
    entry,
    results,
)
from tests.compare import assert_matches_sql, assert_rows, sql_rows, collect_tuples

SQL_DEFINITIONS = load_sql_definitions()


@pytest.fixture
def feed(spark, tmp_path):
    return TopicProducer(spark, tmp_path / "topic")


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def athletes(spark):
    measurements = {1: ("180", "80"), 2: ("170", "70"), 3: ("NaN", "1e300")}
    return bio(
        spark,
        *(
            (athlete_id, "M", "X", *values)
            for athlete_id, values in measurements.items()
        ),
    )


@pytest.fixture(scope="module")
def in_batches(spark, awkward_dir):
    """Return the edge-case results topic, split into three micro-batches, and its bio table."""
    topic = create_backlog_topic(
        read_table(spark, awkward_dir, RESULT_MESSAGES), max_per_batch=200
    )
    return topic, read_table(spark, awkward_dir, BIO_TABLE)


def test_lake_rule_totals_match_sql_across_batches_and_crashes(
    spark, in_batches, awkward_dir, output
):
    topic, bronze_bio_df = in_batches
    totals = RunningTotals(spark, output)
    job = totals.follow_by_lake_rules(topic, silver_profiles(bronze_bio_df))
    with crash_after_next(BatchLog, "append_once"):
        job.drain()
    with crash_after_next(VersionedTable, "replace"):
        job.drain()
    job.drain()
    features_df = totals.read().select(*COUNTED_FEATURE_TYPES)
    assert_matches_sql(
        features_df, SQL_DEFINITIONS["stream_features_lake_rules"], awkward_dir
    )


@pytest.mark.parametrize("order", ["arrived_at", "msg_offset", "msg_partition"])
def test_partition_lag_does_not_drop_messages(spark, awkward_dir, tmp_path, order):
    topic = create_backlog_topic(
        read_table(spark, awkward_dir, RESULT_MESSAGES), 200, [order]
    )
    means = event_time.DailyMeans(spark, f"{tmp_path}/means")
    rates = event_time.RollingMedalRates(spark, f"{tmp_path}/rates")
    sessions = ContestSessions(spark, f"{tmp_path}/runs")
    jobs = {
        "means": means.follow(topic, read_table(spark, awkward_dir, BIO_TABLE)),
        "rates": rates.follow(topic),
        "runs": sessions.follow(topic),
    }
    run_concurrently(spark, lambda name: jobs[name].drain(), list(jobs))
    assert_matches_sql(
        means.read(), SQL_DEFINITIONS["stream_daily_features"], awkward_dir
    )
    assert_matches_sql(
        rates.read(), SQL_DEFINITIONS["stream_rolling_medal_rate"], awkward_dir
    )
    assert_matches_sql(
        sessions.read(), SQL_DEFINITIONS["stream_contest_close"], awkward_dir
    )


def test_lag_summaries_merge_across_batches(spark, in_batches, awkward_dir, output):
    lags_df = event_time.aggregate_monthly_lags(in_batches[0])
    job, table = event_time.build_aggregate_upsert_job(
        lags_df, ["arrival_month"], output
    )
    job.drain()
    assert_rows(
        table.read(), collect_tuples(event_time.stream_arrival_lag(spark, awkward_dir))
    )


def test_history_and_replayed_batch_are_counted_once(spark, feed, athletes, output):
    def build_job():
        totals = RunningTotals(spark, output)
        history_df = results(spark, "athlete_id sport", (1, "Judo"), (1, "Polo"))
        totals.start_from(aggregate_stream_totals(history_df, athletes))
        return totals, totals.follow(feed.topic, lambda: athletes)

    feed.send(entry(2))
    _, job = build_job()
    with crash_after_next(VersionedTable, "replace"):
        job.drain()
    feed.send(entry(2), entry(2))
    totals, job = build_job()
    job.drain()
    assert_rows(
        totals.read().select("sport", "n_history", "n_live", "avg_height"),
        [("Judo", 1, 3, 172.5), ("Polo", 1, 0, 180.0)],
    )


def test_corrections_and_tombstones_retract_previous_values(
    spark, feed, athletes, output
):
    features = CorrectedFeatures(spark, output)
    job = features.follow(feed.topic, athletes)
    columns = ["sport", "n_rows", "avg_height", "avg_weight"]
    feed.send(entry(1))
    feed.send(entry(3), key="corrected")
    feed.send(entry(1, "Polo"), key="withdrawn")
    job.drain()
    assert_rows(
        features.read()[columns],
        [("Judo", 2, math.nan, 5e299), ("Polo", 1, 180.0, 80.0)],
    )

    feed.send(entry(2), key="corrected")
    feed.send(None, key="withdrawn")
    with crash_after_next(VersionedTable, "replace"):
        job.drain()
    feed.send(entry(1, "Outdated"), key="withdrawn", time="2024-01-01")
    job.drain()
    assert_rows(features.read()[columns], [("Judo", 2, 175.0, 75.0)])


def test_podium_is_emitted_once_when_complete(spark, feed, output, checkpoint):
    podium_log = BatchLog(spark, output, PODIUM_TYPES)
    failed_run_log = BatchLog(spark, f"{output}-lost", PODIUM_TYPES)
    medals_by_time = {
        "2024-01-01": [(1, "Gold"), (9, "gold"), (None, " SILVER")],
        "2024-11-01": [(3, "Bronze")],
        "2024-12-01": [(7, "Gold"), (7, "Silver"), (7, "Bronze")],
    }
    for time, medals in medals_by_time.items():
        feed.send(
            *(
                entry(athlete_id, contest_id=5, medal=medal)
                for athlete_id, medal in medals
            ),
            time=time,
        )
        with crash_after_next(BatchLog, "append_once"):
            emit_completed_podiums(feed.topic, failed_run_log, checkpoint).drain()
        emit_completed_podiums(feed.topic, podium_log, checkpoint).drain()
    assert_rows(podium_log.read(), [(5, 1, None, 3, parse_utc("2024-11-01"))])
    assert podium_log.read_batch(1).count() == 1
    assert all(spark.conf.get(name, None) is None for name in LARGE_STATE_SETTINGS)


def test_contest_session_closes_after_gap_and_late_result_opens_new_session(
    spark, feed, output
):
    sessions = ContestSessions(spark, output)

    def send_and_read(time, *messages):
        feed.send(
            *({"contest_id": contest, "medal": m} for contest, m in messages), time=time
        )
        sessions.follow(feed.topic).drain()
        contest_df = sessions.read().filter("contest_id = 1")
        return contest_df.select(
            "opened_at", "closed_at", "n_messages", "n_gold", "is_open"
        )

    send_and_read("2024-03-01T00:00", (1, " Gold"), (None, "gold"))
    first_session = (parse_utc("2024-03-01"), parse_utc("2024-03-02"), 2, 1)
    assert_rows(send_and_read("2024-03-01T12:00", (1, None)), [(*first_session, True)])
    late_session = (parse_utc("2024-03-05"), parse_utc("2024-03-05T12:00"), 1, 0)
    assert_rows(
        send_and_read("2024-03-05", (1, "silver")),
        [(*first_session, False), (*late_session, True)],
    )
    both_closed = [(*first_session, False), (*late_session, False)]
    assert_rows(send_and_read("2024-03-05T13:00", (2, None)), both_closed)


def test_stream_stream_join_matches_in_either_arrival_order(
    spark, feed, athletes, tmp_path, output
):
    def append_changes(*rows):
        changes(spark, *rows).write.parquet(f"{tmp_path}/changes", mode="append")

    append_changes(
        (1, 50, "upsert", "2024-03-31"), (2, 50, "upsert", "2024-03-31T00:00:01")
    )
    feed.send(entry(60), time="2024-03-01")
    stream_df = spark.readStream.schema(ddl(CHANGE_TYPES)).parquet(
        f"{tmp_path}/changes"
    )
    matches = LateMatches(spark, output)
    job = matches.follow(feed.topic, stream_df, athletes)
    job.drain()
    append_changes((1, 50, "upsert", "2024-03-31"), (3, 60, "upsert", "2024-03-01"))
    feed.send(entry(50), time="2024-03-01")
    with crash_after_next(BatchLog, "append_once"):
        job.drain()
    job.drain()
    assert_rows(matches.read().select("athlete_id", "change_id"), [(50, 1), (60, 3)])


def test_bets_are_deduplicated_across_batches_and_crashes(
    spark, awkward_dir, tmp_path, output
):
    bets_df = read_table(spark, awkward_dir, BETS)

    def append_bets_and_build_job(condition):
        bets_df.filter(condition).write.parquet(f"{tmp_path}/bets", mode="append")
        stream_df = spark.readStream.schema(bets_df.schema).parquet(f"{tmp_path}/bets")
        return BetBook(spark, output).follow(stream_df)

    with crash_after_next(BatchLog, "append_once"):
        append_bets_and_build_job("bet_id % 3 != 0").drain()
    append_bets_and_build_job("bet_id % 3 != 1").drain()
    assert_matches_sql(
        BetBook(spark, output).read(),
        SQL_DEFINITIONS["stream_bet_liability"],
        awkward_dir,
    )


def test_bet_book_skips_invalid_bets_and_fully_aggregates_skewed_contest(
    spark, unfriendly, tmp_path, output
):
    book = BetBook(spark, output, margin=0)

    def ingest_and_read(*bets):
        rows = [
            (n, 1, c, a, "Judo", parse_utc("2024-03-01"), *stake_and_odds)
            for n, c, a, *stake_and_odds in bets
        ]
        builders.table(spark, BET_TYPES, rows).write.parquet(
            f"{tmp_path}/bets", mode="append"
        )
        book.follow(
            spark.readStream.schema(ddl(BET_TYPES)).parquet(f"{tmp_path}/bets")
        ).drain()
        return book.read()

    invalid_bets = [
        (90, None, 1, 5, 2),
        (91, 1, None, 5, 2),
        (92, 1, 1, None, 2),
        (93, 1, 1, 5, math.nan),
    ]
    assert_rows(ingest_and_read(*invalid_bets), [])
    # Forty entrants, with two tied at each odds value from 1 to 20.
    hot_key_bets = [(a, 1, a, 3, 1 + a // 2) for a in range(40)]
    ingest_and_read(*hot_key_bets[:30], *hot_key_bets[:5])
    expected = [
        (1, a, 1, 3.0, 3.0 * odds, 1.0 * odds, 120.0, 177.0, 40 / 3)
        for a, *_, odds in hot_key_bets
    ]
    single_bet_row = (2, 7, 1, 4.0, 8.0, 2.0, 4.0, 8.0, 1.0)
    assert_rows(
        ingest_and_read(*hot_key_bets[20:], *invalid_bets, (50, 2, 7, 4, 2)),
        [*expected, single_bet_row],
    )


def test_overdue_results_keep_state_for_both_streams_across_restart(
    spark, awkward_dir, tmp_path, output
):
    entries_df = read_table(spark, awkward_dir, START_LISTS)
    topic = create_scratch_topic(spark)
    for parity in (1, 0):
        entries_df.filter(f"entry_id % 2 = {parity}").write.parquet(
            f"{tmp_path}/lists", mode="append"
        )
        messages_df = read_table(spark, awkward_dir, RESULT_MESSAGES)
        topic.deliver(messages_df.filter(f"msg_partition % 2 = {parity}"))
        stream_df = spark.readStream.schema(entries_df.schema).parquet(
            f"{tmp_path}/lists"
        )
        overdue = OverdueResults(spark, output)
        overdue.follow(stream_df, topic).drain()
    assert_matches_sql(
        overdue.read(), SQL_DEFINITIONS["stream_overdue_results"], awkward_dir
    )


def test_dead_letters_are_written_once_with_raw_payload(
    spark, feed, athletes, output, checkpoint
):
    dead_letter_log = BatchLog(spark, output, DEAD_LETTER_TYPES)
    job = write_dead_letters(feed.topic, athletes, dead_letter_log, checkpoint)
    for value in ("ping", entry(8)):
        feed.send(value, entry(1), key="k")
        job.drain()
    assert_rows(
        dead_letter_log.read().select("msg_key", "msg_value", "reason"),
        [
            (b"k", b"ping", "malformed"),
            (b"k", json.dumps(entry(8)).encode(), "unknown_athlete"),
        ],
    )


def test_csv_files_are_loaded_exactly_once_after_crash(
    spark, tmp_path, output, checkpoint
):
    silver_log = silver_results_log(spark, output)
    job = load_new_results(spark, f"{tmp_path}/landing", silver_log, checkpoint)
    (tmp_path / "landing" / "a.csv").write_text("header\n1,1,1,Judo\n")
    with crash_after_next(BatchLog, "append_once"):
        job.drain()
    (tmp_path / "landing" / "b.csv").write_text("header\n1,1,1, JUDO\nx,1,1,Polo\n")
    job.drain()
    assert_rows(
        silver_log.read().select("result_id", "sport"), [(1, "judo"), (None, "polo")]
    )


def test_throttled_replay_respects_batch_limit_and_offset_order(spark, data_dir):
    rows = sorted(collect_tuples(topic_replay_throttled(spark, data_dir)))
    expected_offsets = sql_rows(
        data_dir, "SELECT msg_partition, msg_offset FROM result_messages"
    )
    assert_rows([row[:2] for row in rows], expected_offsets)
    batch_sizes = Counter(batch_id for _, _, batch_id in rows)
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert max(batch_sizes.values()) <= math.ceil(len(rows) / 5)
    assert rows == sorted(rows, key=lambda row: (row[0], row[2]))


def test_read_feature_topic_prints_each_batch(spark, awkward_dir, capsys):
    features_df = read_feature_topic(spark, awkward_dir, max_per_batch=150)
    assert_matches_sql(features_df, SQL_DEFINITIONS["read_feature_topic"], awkward_dir)
    assert capsys.readouterr().out.count("only showing top 20 rows") == 2
