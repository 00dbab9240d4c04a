"""Tests that the core jobs' query plans read only the required data and avoid Python UDFs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from podiumflow.domain import BIO_TABLE, RESULTS_TABLE
from podiumflow.plans.athlete_features import (
    athlete_form,
    head_to_head,
    compute_head_to_head_records,
)
from podiumflow.plans.gold_upkeep import gold_yearly_backfill
from podiumflow.plans.group_features import subtotals
from podiumflow.plans.lake import compute_gold_features, join_results_to_bio
from podiumflow.plans.result_quality import compact_results
from podiumflow.plans.silver import Silver
from podiumflow.sources.dataset import RESULT_MESSAGES, read_table
from podiumflow.sources.payloads import decode_results
from podiumflow.streaming.fallbacks import PEER_GROUP, find_fallback_subtotals
from tests.compare import assert_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("unfriendly")


@pytest.fixture
def plan_of(capsys):
    def explain_and_validate(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
        return plan

    return explain_and_validate


@pytest.fixture
def written_plans(monkeypatch, plan_of) -> list[str]:
    """Capture the query plan of every Parquet write during a test, in order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture
def stored_silver(spark, awkward_dir):
    return Silver(
        *(read_table(spark, awkward_dir, name) for name in (RESULTS_TABLE, BIO_TABLE))
    )


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, re.MULTILINE))


def test_gold_reads_four_columns_of_each_table(plan_of, stored_silver):
    plan = plan_of(compute_gold_features(stored_silver))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "athlete_id:bigint,sport:string,medal:string,country_noc:string",
        "athlete_id:bigint,sex:string,height:string,weight:string",
    ]
    assert plan.count("PushedFilters: [IsNotNull(athlete_id)]") == 2
    assert steps(plan, "BroadcastExchange") == 0


def test_filters_do_not_reparse_message_json(spark, awkward_dir, plan_of):
    decoded_df = decode_results(read_table(spark, awkward_dir, RESULT_MESSAGES))
    plan = plan_of(decoded_df.filter("athlete_id > 0 AND sport != medal"))
    # The other from_json calls validate single fields, in branches that normal input never reaches.
    assert (
        plan.count("from_json") - plan.count("RLIKE")
        == plan.count("from_json(ArrayType")
        == 1
    )


def test_athlete_form_uses_single_window_operator(spark, awkward_dir, plan_of):
    assert steps(plan_of(athlete_form(spark, awkward_dir)), "Window") == 1


def test_join_salt_is_computed_once(spark, awkward_dir, plan_of):
    plan = plan_of(join_results_to_bio(spark, awkward_dir))
    assert "pmod(xxhash64" in plan and not re.search("Condition : .*pmod", plan)


def test_head_to_head_and_fallbacks_use_equi_joins(
    spark, awkward_dir, plan_of, stored_silver
):
    plan_of(head_to_head(spark, awkward_dir))
    gold_df = subtotals(stored_silver)
    plan_of(find_fallback_subtotals(gold_df.select(*PEER_GROUP), gold_df, min_rows=30))


def test_head_to_head_shuffles_entries_once_per_step(spark, plan_of, written_plans):
    # 500 groups of four athletes, with three contests per group.
    entries_df = spark.range(6000).selectExpr(
        "id DIV 4 AS contest_id", "id % 2000 AS athlete_id", "int(id % 4) AS place"
    )
    records_df = compute_head_to_head_records(entries_df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = records_df.collect()
    # Two shuffles co-partition entries and sizes by contest; one partitions entries by athlete.
    assert [steps(plan, "Exchange") for plan in written_plans] == [2, 1]
    final_plan, _, _ = plan_of(records_df).partition("== Initial Plan ==")
    assert (
        final_plan.count("- Exchange") == 3
        and final_plan.count("- ReusedExchange") == 1
    )
    # All pairs in a group look up the same contest, so they are aggregated in the same task.
    assert (
        len(rows) == 500 * 6
        and len({(row.athlete_a // 4, row.task) for row in rows}) == 500
    )


def test_backfill_cleans_bio_once_and_joins_results_without_preaggregation(
    spark, awkward_dir, written_plans
):
    gold_yearly_backfill(spark, awkward_dir)
    exchanges = [re.findall(r"\) Exchange\nInput .*", plan) for plan in written_plans]
    assert sum("full_name" in columns for plan in exchanges for columns in plan) == 1
    *_, all_years_exchanges, _ = exchanges
    dedup_input, join_input = (
        columns
        for columns in all_years_exchanges
        if "athlete_id" in columns and "sport" in columns
    )
    assert (
        "result_id" in dedup_input
        and "result_id" not in join_input
        and "salt" in join_input
    )


def test_compact_results_does_not_shuffle_message_payloads(spark, awkward_dir, plan_of):
    messages_df = read_table(spark, awkward_dir, RESULT_MESSAGES)
    columns = ["athlete_id", "medal"]
    full_df = compact_results(messages_df)
    projected_df = compact_results(messages_df, columns)
    for results_df, pruned_pattern in (
        (full_df, "msg_value"),
        (projected_df, "msg_value|sport"),
    ):
        exchanges = re.findall(r"\) Exchange\nInput .*", plan_of(results_df))
        sorts = re.findall(r"\) Sort\nInput .*", plan_of(results_df))
        assert (
            exchanges
            and sorts
            and not re.search(pruned_pattern, str(exchanges + sorts))
        )
    assert_rows(projected_df, collect_tuples(full_df.select(*columns).distinct()))
