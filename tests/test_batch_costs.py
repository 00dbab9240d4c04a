"""Tests that micro-batch work is evenly distributed and scales with batch size, not history."""

from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from podiumflow.operators.messages import encode_messages
from podiumflow.sources.versioned import BatchLog, KeyedTable
from podiumflow.streaming import bets
from podiumflow.streaming.job import StreamJob
from podiumflow.streaming.landing import load_new_results, silver_results_log
from podiumflow.streaming.lookups import build_totals, join_athletes, read_result_stream
from tests.builders import TopicProducer
from tests.compare import assert_rows, collect_tuples


@pytest.fixture
def athletes(spark):
    profile_exprs = (
        "'M' AS sex",
        "'X' AS country_noc",
        "'180' AS height",
        "'80' AS weight",
    )
    return spark.range(9000).selectExpr("id AS athlete_id", *profile_exprs)


@pytest.fixture
def skewed_entries(spark):
    return spark.range(9000).selectExpr(
        "IF(id < 6000, id, 0) AS athlete_id", "'Judo' AS sport"
    )


def test_join_splits_hot_key_that_appears_after_stream_start(
    spark, unfriendly, athletes, skewed_entries, tmp_path
):
    def join_with_partition_id(batch):
        return join_athletes(batch, athletes).withColumn("task", spark_partition_id())

    topic = TopicProducer(spark, tmp_path / "topic").topic
    output = BatchLog(spark, f"{tmp_path}/output", {"task": "int"})
    job = StreamJob.to_log(
        read_result_stream(topic),
        join_with_partition_id,
        output,
        f"{tmp_path}/checkpoint",
    )
    query = job.start("100 milliseconds")
    query.processAllAvailable()
    topic.publish(encode_messages(skewed_entries))
    query.processAllAvailable()
    query.stop()
    partition_sizes = [
        n_rows for _, n_rows in collect_tuples(output.read().groupBy("task").count())
    ]
    # Without skew handling, the hot key's task would receive 5,000 rows.
    assert (
        sum(partition_sizes) == 9000
        and len(partition_sizes) == 3
        and max(partition_sizes) < 4000
    )


def test_build_totals_aggregates_both_sides_before_join(
    unfriendly, athletes, skewed_entries, capsys
):
    batch = skewed_entries.selectExpr(
        "*", "'' AS medal", "timestamp_seconds(0) AS arrived_at"
    )
    with build_totals(batch, athletes) as totals:
        totals.explain()
        assert_rows(totals.select("n_rows", "sum_height"), [(9000, 9000 * 180.0)])
    _, _, plan_below_join = capsys.readouterr().out.partition("SortMergeJoin")
    assert plan_below_join.count("partial_count(1)") >= 2


def test_incremental_load_reads_only_affected_time_partition(spark, tmp_path):
    silver = silver_results_log(spark, f"{tmp_path}/silver")
    job = load_new_results(
        spark, f"{tmp_path}/landing", silver, f"{tmp_path}/checkpoint"
    )

    def ingest_file(file_no, years):
        records = (f"{file_no},1,1,Judo,,,,,,{year}-01-15T00:00:00Z" for year in years)
        (tmp_path / "landing" / f"{file_no}.csv").write_text(
            "\n".join(["header", *records])
        )
        job.drain()

    ingest_file(0, range(2012, 2024))
    for file_no in range(1, 19):
        ingest_file(file_no, [2023])
    with mock.patch.object(
        BatchLog, "_read", autospec=True, side_effect=BatchLog._read
    ) as read_spy:
        ingest_file(19, [2023])
    segments_read = [
        path.rpartition("=")[2]
        for call in read_spy.call_args_list
        for path in call.args[1]
    ]
    assert (
        len({segment.partition("_")[0] for segment in segments_read}) == 1
        and len(segments_read) <= 4
    )
    assert len(silver.versions()) <= 5 and silver.read().count() == 12 + 19


def test_keyed_read_filters_by_key_before_single_sort(spark, tmp_path, capsys):
    keyed_table = KeyedTable(
        spark, f"{tmp_path}/stored", {"id": "bigint", "note": "string"}, ["id"]
    )
    keyed_table.upsert(
        spark.range(100).selectExpr("nullif(id, 0) AS id", "'old' AS note"), 0
    )
    keyed_table.upsert(
        spark.range(2).selectExpr("nullif(id, 0) AS id", "'new' AS note"), 1
    )
    df = keyed_table.read(only=spark.range(3).selectExpr("nullif(id, 0) AS id"))
    df.explain()
    plan_above_join, _, plan_below_join = capsys.readouterr().out.partition("LeftSemi")
    assert plan_above_join.count("Sort [") == 1 and "Sort" not in plan_below_join
    assert_rows(df, [(None, "new"), (1, "new"), (2, "old")])


def test_bet_liability_caches_bets_once_and_aggregates_contests_in_one_pass(
    spark, awkward_dir
):
    scan_counts = []

    def count_scans(rows, batch_no):
        scan_counts.append(
            rows._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        )

    with (
        mock.patch.object(bets, "cached", wraps=bets.cached) as cache_spy,
        mock.patch.object(KeyedTable, "upsert", side_effect=count_scans),
    ):
        bets.stream_bet_liability(spark, awkward_dir)
    # The bets and their per-selection sums are cached. The sums are scanned twice: once for the
    # contest totals and once for the join.
    assert (cache_spy.call_count, scan_counts) == (2, [2])
