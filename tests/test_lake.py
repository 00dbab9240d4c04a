"""Tests for building and incrementally updating the data lake."""

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest

from podiumflow.domain import BIO_TABLE, BIO_TYPES, GOLD, RESULT_TYPES, RESULTS_TABLE
from podiumflow.plans.athlete_features import (
    compare_to_rival_means,
    compute_head_to_head_records,
)
from podiumflow.plans.athlete_history import AthleteTable
from podiumflow.plans.gold_upkeep import IncrementalGold, RepairableGold, YearlyGold
from podiumflow.plans.ingestion import load_with_quarantine, multiline_csv_to_bronze
from podiumflow.plans.lake import refresh_lake
from podiumflow.plans.silver import Silver
from podiumflow.sources.dataset import CSV_LINES, read_table
from podiumflow.sources.lake import Lake
from podiumflow.sources.landing import infer_types, read_landed
from tests import small_example
from tests.builders import parse_utc, bio, changes, results
from tests.compare import assert_rows, sql_rows, collect_tuples


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/lake", preview_rows=0)


@pytest.fixture
def landing(tmp_path):
    return small_example.write_landing(tmp_path / "landing")


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_refresh_is_idempotent_except_for_timestamp(lake, landing):
    timestamps = set()
    for _ in range(2):
        refresh_lake(lake, str(landing))
        assert lake.read("bronze", RESULTS_TABLE).count() == len(small_example.RESULTS)
        assert (
            lake.read("silver", RESULTS_TABLE).count() == len(small_example.RESULTS) - 1
        )
        assert_rows(
            lake.read("gold", GOLD).drop("timestamp"), small_example.LAKE_FEATURES
        )
        timestamps |= set(collect_tuples(lake.read("gold", GOLD).select("timestamp")))
    assert len(timestamps) == 2


def test_layer_failure_leaves_downstream_layers_unchanged(lake, landing, tmp_path):
    refresh_lake(lake, str(landing))
    files_before = list_parquet_files(f"{lake.root}/silver") | list_parquet_files(
        f"{lake.root}/gold"
    )
    bio_only_landing = small_example.write_landing(
        tmp_path / "incomplete", tables=[BIO_TABLE]
    )
    with pytest.raises(FileNotFoundError):
        refresh_lake(lake, str(bio_only_landing))
    assert (
        list_parquet_files(f"{lake.root}/silver")
        | list_parquet_files(f"{lake.root}/gold")
        == files_before
    )


def test_bronze_type_inference_is_lossless(lake, landing):
    (landing / RESULTS_TABLE / "more.csv").write_text(
        f"{small_example.RESULT_HEADER}\n17,1.5,Judo,,X\n"
    )
    refresh_lake(lake, str(landing))
    assert dict(lake.read("bronze", BIO_TABLE).dtypes)["athlete_id"] == "int"
    assert ("180",) in collect_tuples(lake.read("bronze", BIO_TABLE).select("height"))
    assert (17, "1.5") in collect_tuples(
        lake.read("bronze", RESULTS_TABLE).select("result_id", "athlete_id")
    )
    assert_rows(lake.read("gold", GOLD).drop("timestamp"), small_example.LAKE_FEATURES)


def test_write_preview_does_not_truncate_values(spark, tmp_path, capsys):
    df = spark.range(30).selectExpr("repeat('x', 50) AS text")
    Lake(spark, str(tmp_path)).replace("bronze", "notes", df)
    assert capsys.readouterr().out.count("x" * 50) == 20


def test_multiline_csv_round_trips(spark, data_dir):
    columns = (
        f"nullif({c}, '')" if dtype == "string" else c for c, dtype in BIO_TYPES.items()
    )
    expected = sql_rows(data_dir, f"SELECT {', '.join(columns)} FROM athlete_bio")
    assert_rows(multiline_csv_to_bronze(spark, data_dir), expected)


def test_every_record_is_accepted_or_quarantined(spark, lake, awkward_dir):
    rejected = load_with_quarantine(
        lake, BIO_TABLE, read_table(spark, awkward_dir, CSV_LINES[BIO_TABLE])
    )
    accepted = lake.read("bronze", BIO_TABLE)
    count_sql = "SELECT count(*) FROM landed_records WHERE table_name = 'athlete_bio'"
    assert [(rejected.count() + accepted.count(),)] == sql_rows(awkward_dir, count_sql)
    assert accepted.dtypes == list(BIO_TYPES.items())


def test_incremental_merge_skips_processed_partitions_and_duplicates(
    spark, lake, tmp_path
):
    lake.replace("silver", BIO_TABLE, bio(spark, (1, "male", "xaa", "180", "80")))
    gold = IncrementalGold(lake)
    results_dir = tmp_path / "results"

    def ingest_day(day, *records):
        (results_dir / f"landed_on={day}").mkdir(parents=True, exist_ok=True)
        (results_dir / f"landed_on={day}" / "file.csv").write_text(
            "\n".join(["header", *records])
        )
        gold.merge_landed(str(results_dir))

    ingest_day("2024-01-03", "1,1,1,Judo", "2,1,1,Polo")
    ingest_day("2024-01-03", "9,9,1,Rewritten")
    ingest_day("2024-01-10", "1,1,1, JUDO", "3,1,1,Polo")
    assert_rows(
        gold.read().select("sport", "n_rows", "last_load"),
        [("judo", 1, dt.date(2024, 1, 3)), ("polo", 2, dt.date(2024, 1, 10))],
    )
    with pytest.raises(ValueError, match="later one"):
        ingest_day("2024-01-05", "4,1,1,Judo")


@pytest.mark.parametrize("last_time", ["2019-05-03T10:11:13Z", "soon"])
def test_incremental_merge_and_full_refresh_deduplicate_identically(
    spark, lake, tmp_path, last_time
):
    landing = small_example.write_landing(tmp_path / "landing", tables=[BIO_TABLE])
    bio_lines = [small_example.BIO_HEADER, "1,M,X,180,80", "2,M,X,150,50"]
    (landing / BIO_TABLE / "export.csv").write_text("\n".join(bio_lines))
    duplicate = "01,1,1,Judo,,,,,true,2019-05-03T10:11:12.000Z"
    records_by_day = {
        "2024-01-03": ["1,1,1,Judo,,,,,True,2019-05-03T10:11:12Z"],
        "2024-01-04": [duplicate, f"2,1,2,Judo,,,,,,{last_time}"],
    }
    for day, lines in records_by_day.items():
        partition_dir = landing / RESULTS_TABLE / f"landed_on={day}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "file.csv").write_text(
            "\n".join([",".join(RESULT_TYPES), *lines])
        )
    refresh_lake(lake, str(landing))
    incremental_gold = IncrementalGold(lake)
    incremental_gold.merge_landed(str(landing / RESULTS_TABLE))
    for gold in (lake.read("gold", GOLD), incremental_gold.read()):
        assert_rows(gold.select("sport", "avg_height"), [("judo", 165.0)])


def test_declared_string_type_overrides_narrower_inferred_type(spark, lake, landing):
    (landing / BIO_TABLE / "export.csv").write_text(
        f"{small_example.BIO_HEADER}\n1,M,X,0180,80"
    )
    assert infer_types(read_landed(spark, str(landing / BIO_TABLE)))["height"] == "int"
    refresh_lake(lake, str(landing), ["bronze"])
    assert_rows(lake.read("bronze", BIO_TABLE).select("height"), [("0180",)])


def test_gold_repair_matches_full_rebuild(spark, tmp_path):
    results_df = results(
        spark, "athlete_id sport", (1, "a"), (2, "a"), (2, "b"), (3, "c"), (4, "d")
    )
    athletes_df = bio(
        spark,
        (1, "m", "", "180", "80"),
        (2, "m", "", "NaN", "70"),
        (4, "m", "", "1", "2"),
    )
    gold = RepairableGold(spark, str(tmp_path))
    gold.create(Silver.from_bronze(results_df, athletes_df))

    actions = gold.repair(changes(spark, (1, 2, "delete", "2024-01-01")))
    assert_rows(
        actions["sport", "action", "n_rows"], [("a", "update", 1), ("b", "delete", 0)]
    )
    actions = gold.repair(
        changes(spark, (2, 3, "upsert", "2024-01-02", "F ", "", "160", "x"))
    )
    assert_rows(actions.select("sport", "action"), [("c", "insert")])
    assert_rows(
        gold.read().select("sport", "sex", "avg_height", "avg_weight"),
        [("a", "m", 180.0, 80.0), ("c", "f", 160.0, None), ("d", "m", 1.0, 2.0)],
    )


def test_rebuild_year_leaves_other_partitions_unchanged(spark, tmp_path):
    def build_silver(*timestamps):
        results_df = results(
            spark,
            "athlete_id held_at",
            *((1, ts and parse_utc(ts)) for ts in timestamps),
        )
        return Silver.from_bronze(results_df, bio(spark, (1, "m", "", "180", "80")))

    gold = YearlyGold(spark, str(tmp_path))
    gold.write_all(
        build_silver("2019-12-31T23:59", "2020-01-01", "2021-01-01", None), run_no=1
    )
    other_partition_files = list_parquet_files(tmp_path) - list_parquet_files(
        tmp_path / "held_year=2020"
    )
    gold.rebuild_year(build_silver("2019-06-01", "2021-06-01"), 2020, run_no=2)
    assert other_partition_files <= list_parquet_files(tmp_path)
    assert_rows(
        gold.read().select("held_year", "run_no"), [(2019, 1), (2021, 1), (None, 1)]
    )


def test_write_all_and_rebuild_year_handle_nulls_and_duplicates_identically(
    spark, unfriendly, tmp_path
):
    held_at = parse_utc("2020-06-01")
    hot_key_rows = [(result_id, 1, "Judo", held_at) for result_id in range(30)]
    edge_cases = [
        (0, 1, " JUDO", held_at),
        (30, 2, None, held_at),
        (31, 2, "Judo", None),
    ]
    unmatched = [(32, None, "Judo", held_at), (33, 9, "Judo", held_at)]
    results_df = results(
        spark,
        "result_id athlete_id sport held_at",
        *hot_key_rows,
        *edge_cases,
        *edge_cases,
        *unmatched,
    )
    duplicate_key_rows = [
        (1, "m", "", "180", "80"),
        (1, "M ", "", "180", "80"),
        (1, "m", "", "170", ""),
    ]
    athletes_df = bio(
        spark,
        *duplicate_key_rows,
        (2, None, "", "NaN", None),
        (None, "m", "", "1", "1"),
    )
    silver = Silver.from_bronze(results_df, athletes_df).with_stored_bio()
    expected_2020 = [
        (2020, "judo", None, "m", None, 60, 175.0, 80.0),
        (2020, None, None, None, None, 1, math.nan, None),
    ]
    null_year_row = (None, "judo", None, None, None, 1, math.nan, None, 1)

    gold = YearlyGold(spark, str(tmp_path))
    gold.write_all(silver, run_no=1)
    assert_rows(gold.read(), [null_year_row, *((*row, 1) for row in expected_2020)])
    gold.rebuild_year(silver, 2020, run_no=2)
    assert_rows(gold.read(), [null_year_row, *((*row, 2) for row in expected_2020)])
    for tables in ((results_df.limit(0), athletes_df), (results_df, bio(spark))):
        gold.write_all(Silver.from_bronze(*tables).with_stored_bio(), run_no=3)
        assert_rows(gold.read(), [])


def test_cdc_merge_is_order_independent_and_idempotent(spark, tmp_path):
    change_log = [
        (1, 1, "upsert", "2024-01-01", "old"),
        (2, 1, "delete", "2024-02-01"),
        (4, 2, "upsert", "2024-01-01", "old"),
        (3, 2, "upsert", "2024-02-01", "new"),
    ]
    athletes = AthleteTable(spark, str(tmp_path))
    athletes.create(
        bio(spark, (1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d"))
    )
    for batch in (change_log[1::2], change_log[::2], change_log):
        athletes.merge(changes(spark, *batch))
        assert_rows(
            athletes.read().select("athlete_id", "sex", "change_id"),
            [(2, "new", 3), (3, "c", None), (3, "c", None), (None, "d", None)],
        )


def test_extreme_outlier_does_not_affect_its_leave_one_out_mean(spark):
    results_df = results(spark, "contest_id athlete_id", (1, 1), (1, 2), (1, 3), (2, 1))
    heights = enumerate(["1e300", "170", "180"], 1)
    athletes_df = bio(
        spark, *((athlete_id, "", "", height, "70") for athlete_id, height in heights)
    )
    assert_rows(
        compare_to_rival_means(Silver.from_bronze(results_df, athletes_df)).select(
            "athlete_id", "rivals_height"
        ),
        [(1, 175.0), (2, 5e299), (3, 5e299), (1, None)],
    )


def test_head_to_head_avoids_pair_explosion_in_large_contest(spark, unfriendly):
    # Generating all pairs of these 200,000 entrants would produce 20 billion rows.
    large_contest = spark.range(200_000).selectExpr(
        "0L contest_id", "id athlete_id", "int(id) place"
    )
    rematch = results(
        spark, "contest_id athlete_id place", (1, 5, 2), (1, 9, 1), (1, -1, 3)
    )
    head_to_head_df = compute_head_to_head_records(
        large_contest.unionByName(rematch.select(large_contest.columns))
    )
    assert_rows(head_to_head_df, [(5, 9, 2, 1, 1, 0)])


def test_head_to_head_output_is_independent_of_block_size(
    spark, awkward_dir, unfriendly
):
    results_df = read_table(spark, awkward_dir, RESULTS_TABLE)
    assert_rows(
        compute_head_to_head_records(results_df, entrants_per_task=3),
        collect_tuples(compute_head_to_head_records(results_df)),
    )


def test_head_to_head_partition_count_scales_with_pair_count(spark):
    # Sixty athletes compete in four contests, with wins alternating between even and odd IDs.
    results_df = spark.range(240).selectExpr(
        "id DIV 60 AS contest_id",
        "id % 60 AS athlete_id",
        "int((id + id DIV 60) % 2) AS place",
    )
    head_to_head_df = compute_head_to_head_records(results_df, pairs_per_task=200)
    rows = collect_tuples(head_to_head_df.selectExpr("*", "spark_partition_id()"))
    records_by_parity = [(4, 0, 0, 4), (4, 2, 2, 0)]
    expected = [
        (a, b, *records_by_parity[(b - a) % 2]) for b in range(60) for a in range(b)
    ]
    assert_rows([row[:-1] for row in rows], expected)
    partition_sizes = Counter(row[-1] for row in rows)
    assert len(partition_sizes) > 16 and max(partition_sizes.values()) < len(rows) / 5


def test_head_to_head_skips_nulls_and_keeps_best_place_among_duplicates(
    spark, unfriendly
):
    columns = "contest_id athlete_id place"
    valid_rows = [
        (1, 1, 3),
        (1, 1, 1),
        (1, 2, 2),
        (1, 2, 2),
        (2, 1, 4),
        (2, 2, 4),
        (2, 3, 1),
    ]
    rows_with_nulls = [
        (None, 1, 1),
        (None, 3, 2),
        (1, None, 1),
        (2, None, 1),
        (1, 3, None),
    ]
    results_df = results(spark, columns, *valid_rows, *rows_with_nulls)
    assert_rows(compute_head_to_head_records(results_df), [(1, 2, 2, 1, 0, 1)])
    assert_rows(
        compute_head_to_head_records(results(spark, columns, *rows_with_nulls)), []
    )
    assert_rows(compute_head_to_head_records(results(spark, columns)), [])


@pytest.mark.parametrize("mass_entrants", [0, 400])
def test_head_to_head_counts_each_matchup_once_with_skewed_keys(
    spark, unfriendly, mass_entrants
):
    # Athletes 0 and 1 are hot keys: they enter every contest, with two or three of 40 others.
    entrants_by_contest = {
        c: {0, 1, 2 + c % 40, 2 + c * 3 % 40, 2 + c * c % 37} for c in range(150)
    }
    entrants_by_contest[-1] = set(range(mass_entrants))
    places = {
        (c, a): (c * 7 + a * a + c * a) % 5
        for c, entrants in entrants_by_contest.items()
        for a in entrants
    }
    outcomes_by_pair = defaultdict(list)
    for c, entrants in entrants_by_contest.items():
        for a, b in combinations(sorted(entrants), 2):
            outcomes_by_pair[a, b].append(
                (places[c, a] < places[c, b]) - (places[c, a] > places[c, b])
            )
    expected = [
        (*pair, len(outcomes), *map(outcomes.count, (1, -1, 0)))
        for pair, outcomes in outcomes_by_pair.items()
    ]
    results_df = results(
        spark, "contest_id athlete_id place", *((*k, p) for k, p in places.items())
    )
    head_to_head_df = compute_head_to_head_records(results_df, entrants_per_task=100)
    assert_rows(head_to_head_df, [record for record in expected if record[2] >= 2])
