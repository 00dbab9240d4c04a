"""Tests for data quality checks and repairs on small synthetic inputs with hand-computed results."""

import datetime as dt

from podiumflow.plans.gold_upkeep import compute_features_after_merges
from podiumflow.plans.group_features import subtotals
from podiumflow.plans.measures import repair_measures
from podiumflow.plans.result_quality import (
    find_conflicting_keys,
    find_inconsistent_podiums,
    compact_results,
)
from podiumflow.plans.silver import Silver
from podiumflow.streaming.enrichment import retry_dead_letters
from podiumflow.streaming.fallbacks import with_group_means
from tests.builders import parse_utc, bio, changes, entry, messages, results, table
from tests.compare import assert_rows


def test_merged_athlete_results_are_reassigned_to_surviving_id(spark):
    athletes_df = bio(
        spark, *((n, "m", "x", str(150 + 10 * n), "70") for n in (1, 2, 3, 4))
    )
    results_df = results(
        spark, "result_id athlete_id sport", (1, 1, "a"), (2, 3, "a"), (3, 4, "b")
    )
    changes_df = changes(
        spark,
        (1, 1, "delete", "2024-01-01", None, None, None, None, 2),
        (2, 2, "delete", "2024-01-02", None, None, None, None, 3),
        (3, 4, "delete", "2024-01-03"),
    )
    gold_df = compute_features_after_merges(
        Silver.from_bronze(results_df, athletes_df), changes_df
    )
    assert_rows(gold_df.select("sport", "n_rows", "avg_height"), [("a", 2, 180.0)])


def test_measures_are_repaired_or_set_to_null(spark):
    expected_repairs = {
        ("1.78", "70-75"): (178.0, 72.5),
        ("1780", "63, 64"): (178.0, 63.5),
        ("180 cm", "80kg"): (180.0, 80.0),
        ("0", "nan"): (None, None),
    }
    athletes_df = bio(
        spark, *((1, "m", "x", *raw_values) for raw_values in expected_repairs)
    )
    assert_rows(
        repair_measures(athletes_df).select("height", "weight"),
        expected_repairs.values(),
    )


def test_duplicates_conflict_only_on_columns_that_differ_after_cleaning(spark):
    duplicates = [
        (1, "Judo", "Gold"),
        (1, " JUDO", "gold"),
        (2, "Judo", "Gold"),
        (2, "Polo", None),
    ]
    results_df = results(
        spark,
        "result_id sport medal",
        *duplicates,
        (None, "a", None),
        (None, "b", None)
    )
    assert_rows(find_conflicting_keys(results_df, "result_id"), [(2, 2, "sport,medal")])


def test_flags_podiums_with_missing_or_out_of_order_medals(spark):
    valid_rows = [(1, "Gold", 1), (1, "silver ", 1), (1, "Bronze", 3), (1, None, 4)]
    invalid_rows = [(2, "Gold", 2), (2, "Silver", 1), (2, "Bronze", 5), (2, "none", 3)]
    results_df = results(
        spark, "contest_id medal place", *valid_rows, *invalid_rows, (3, "Gold", None)
    )
    assert_rows(
        find_inconsistent_podiums(results_df),
        [(2, "", "gold,bronze"), (3, "silver,bronze", "")],
    )


def test_compaction_converts_latest_message_per_key_to_silver_row(spark):
    messages_df = messages(
        spark,
        (
            "2024-03-02",
            "1",
            entry(1, medal=" GOLD", timestamp="2024-03-01T12:00:00+02:00"),
        ),
        ("2024-03-01", "1", entry(1, medal="Silver")),
        ("2024-03-01", "2", entry(2)),
        ("2024-03-01", "2", None),
        ("2024-03-01", None, entry(3)),
    )
    assert_rows(
        compact_results(messages_df).select("athlete_id", "sport", "medal", "held_at"),
        [(1, "judo", "gold", parse_utc("2024-03-01T10:00")), (3, "judo", None, None)],
    )


def test_dead_letter_is_recovered_when_athlete_has_height_and_weight(spark):
    messages_df = messages(
        spark, *(("2024-03-01", None, entry(n, medal="Gold")) for n in range(3))
    )
    dead_letters_df = messages_df.selectExpr(
        "*", "msg_offset AS athlete_id", "'unknown_athlete' AS reason"
    )
    athletes_df = bio(spark, (1, "M", "X", "180", "80"), (2, "M", "X", "180", "heavy"))
    assert_rows(
        retry_dead_letters(dead_letters_df, athletes_df),
        [(0, 1, "unknown_athlete", 1, "Judo", "Gold", "M", "X", 180.0, 80.0)],
    )


def test_sparse_group_falls_back_to_coarser_aggregation_levels(spark):
    bio_rows = [
        (1, "m", "", "180", "80"),
        (2, "m", "", "150", "50"),
        (3, "f", "", "130", "30"),
    ]
    result_rows = [
        (1, "judo", "xaa"),
        (1, "judo", "xaa"),
        (2, "judo", "xbb"),
        (3, "polo", "xaa"),
    ]
    silver = Silver(
        results(spark, "athlete_id sport country_noc", *result_rows),
        bio(spark, *bio_rows),
    )
    peer_groups = [("judo", "m", "xaa"), ("judo", "m", "xbb"), ("polo", "f", "xaa")]
    entries_df = table(
        spark, "sport string, sex string, country_noc string", peer_groups
    )
    enriched_df = with_group_means(entries_df, subtotals(silver), min_rows=2)
    assert_rows(
        enriched_df.select(*entries_df.columns, "n_rows", "avg_height"),
        [
            (*peer_groups[0], 2, 180.0),
            (*peer_groups[1], 3, 170.0),
            (*peer_groups[2], 4, 160.0),
        ],
    )
