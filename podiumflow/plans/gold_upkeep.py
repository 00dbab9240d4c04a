"""Incremental gold maintenance: daily loads, repairs of affected groups and yearly backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from podiumflow.domain import (
    BIO_TABLE,
    BODY_MEANS,
    COUNTED_FEATURE_TYPES,
    GROUP_KEYS,
    GROUP_TYPES,
    LANDING_TYPES,
    MEAN_TYPES,
    MEASURES,
    RESULTS_TABLE,
)
from podiumflow.functions.times import utc_year
from podiumflow.operators.cleaning import (
    clean_text,
    canonicalize_columns,
    cast_to_double,
)
from podiumflow.operators.joins import (
    HotKeys,
    null_safe_join,
    find_new_rows,
    salted_join,
)
from podiumflow.plans.athlete_history import (
    RECORD_COLUMNS,
    get_latest_changes,
    resolve_surviving_ids,
)
from podiumflow.plans.lake import TABLES, write_silver
from podiumflow.plans.silver import RESULT_GROUP, Silver, to_silver, with_numeric_id
from podiumflow.sources import files
from podiumflow.sources.dataset import CHANGES, read_table
from podiumflow.sources.lake import Lake
from podiumflow.sources.landing import read_landed
from podiumflow.sources.replay import restore_landing, create_scratch_lake
from podiumflow.sources.schemas import ddl
from podiumflow.sources.versioned import BatchLog, VersionedTable
from podiumflow.workspace import materialize, scratch_folder

_RESULT_STRING_TYPES = dict.fromkeys(LANDING_TYPES[RESULTS_TABLE], "string")
# Duplicate results fall in the same month, so a load is only checked against the months it covers.
_MONTH_INDEX_SQL = (
    "try_cast(left(held_at, 4) AS INT) * 12 + try_cast(substr(held_at, 6, 2) AS INT)"
)


class IncrementalGold:
    """Gold features updated incrementally from each day's landed results.

    Gold is stored as sums and counts, so each load only adds its own partial aggregates. Loads
    are joined to the lake's silver athlete table.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        results_path = lake.path("silver", "results_by_load")
        self._loaded = BatchLog(
            lake.spark, results_path, _RESULT_STRING_TYPES, _MONTH_INDEX_SQL
        )
        self._days = BatchLog(lake.spark, lake.path("gold", "loads"), {"day": "date"})
        self._totals = VersionedTable(
            lake.spark,
            lake.path("gold", "totals_by_load"),
            GROUP_TYPES | BODY_MEANS.total_types | {"last_load": "date"},
        )

    def merge_landed(self, landing_dir: str) -> None:
        """Merge each unprocessed `landed_on=<date>` partition in date order."""
        spark = self._lake.spark
        merged_days = self._merged_days()
        for path in sorted(files.glob(spark, f"{landing_dir}/landed_on=*")):
            day = dt.date.fromisoformat(path.rpartition("=")[2])
            if day not in merged_days:
                self.merge(day, read_landed(spark, path, types=_RESULT_STRING_TYPES))

    def merge(self, day: dt.date, records: DataFrame) -> None:
        """Merge a full day of string-typed `records`. Merging the same day again is a no-op."""
        batch_id = day.toordinal()
        merged_days = self._merged_days()
        if day in merged_days:
            return
        if any(merged_day > day for merged_day in merged_days):
            raise ValueError(f"The load of {day} comes after a later one was merged.")
        cleaned = materialize(
            to_silver(canonicalize_columns(records, LANDING_TYPES[RESULTS_TABLE])),
            "load",
        )
        existing = self._loaded.read(before=batch_id, near=cleaned)
        self._loaded.append_once(
            find_new_rows(cleaned, existing, cleaned.columns), batch_id
        )

        tables = self._loaded.read_batch(batch_id), self._lake.read("silver", BIO_TABLE)
        batch_totals = Silver(*map(with_numeric_id, tables)).gold_totals()
        totals = (
            self._totals.read()
            .unionByName(batch_totals.withColumn("last_load", lit(day)))
            .groupBy(*GROUP_KEYS)
            .agg(*BODY_MEANS.merged(), expr("max(last_load) AS last_load"))
        )
        self._totals.replace(totals, batch_id)
        self._days.append_once(
            self._lake.spark.sql(f"SELECT DATE '{day}' AS day"), batch_id
        )

    def read(self) -> DataFrame:
        """Return the features, with the date of the last load that contributed to each group."""
        return self._totals.read().select(
            *GROUP_KEYS, "n_rows", *BODY_MEANS.means(), "last_load"
        )

    def _merged_days(self) -> set[dt.date]:
        return {day for (day,) in self._days.read().collect()}


class RepairableGold:
    """Persisted gold features, recomputed only for the groups affected by athlete changes.

    Each athlete's result counts and measure totals are stored alongside gold. A repair reads
    these intermediate aggregates and never rescans the results table.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_types = {"athlete_id": "bigint"}
        start_types = (
            key_types | dict.fromkeys(RESULT_GROUP, "string") | {"n_starts": "bigint"}
        )
        measure_total_types = key_types | {"sex": "string"} | BODY_MEANS.total_types
        self._starts = VersionedTable(spark, f"{path}/starts", start_types)
        self._builds = VersionedTable(spark, f"{path}/builds", measure_total_types)
        self._gold = VersionedTable(spark, f"{path}/features", COUNTED_FEATURE_TYPES)

    def create(self, silver: Silver) -> None:
        """Build the initial version if it does not already exist."""
        self._starts.replace(_count_starts(silver.results), version=0)
        self._builds.replace(_aggregate_measure_totals(silver.bio), version=0)
        self._gold.replace(
            _features(self._starts.read(), self._builds.read(1)), version=0
        )

    def repair(self, changes: DataFrame) -> DataFrame:
        """Apply each athlete's latest change and return the `action` taken on each affected group.

        An athlete's latest change must not be older than one applied by an earlier repair.
        """
        version = self._gold.versions()[-1] + 1
        starts = self._starts.read()
        gold = self.read()
        old_totals = self._builds.read(version)
        changed_ids, upserted = _get_changed_measure_totals(changes)
        unchanged = old_totals.join(changed_ids, "athlete_id", "anti")
        self._builds.replace(unchanged.unionByName(upserted), version)

        affected_totals = old_totals.join(
            changed_ids, "athlete_id", "semi"
        ).unionByName(upserted)
        affected_groups = materialize(
            starts.join(affected_totals, "athlete_id").select(*GROUP_KEYS).distinct(),
            "touched",
        )
        affected_starts = salted_join(
            starts,
            affected_groups.select(*RESULT_GROUP),
            RESULT_GROUP,
            "semi",
            nulls_match=True,
        )
        recomputed = _features(affected_starts, self._builds.read(version + 1))
        actions = materialize(
            _classify_repair_actions(affected_groups, gold, recomputed), "actions"
        )
        gold_upserts = actions.filter("action != 'delete'").drop("action")
        self._gold.replace(
            null_safe_join(gold, actions, GROUP_KEYS, "anti").unionByName(gold_upserts)
        )
        return actions

    def read(self) -> DataFrame:
        """Return the current features."""
        return self._gold.read()


def compute_features_after_merges(silver: Silver, changes: DataFrame) -> DataFrame:
    """Compute gold after all changes, reassigning merged athletes' results to the surviving id.

    Those results would otherwise be orphaned, since a merge deletes the record they reference.
    """
    changed_ids, upserted = _get_changed_measure_totals(changes)
    measure_totals = (
        _aggregate_measure_totals(silver.bio)
        .join(changed_ids, "athlete_id", "anti")
        .unionByName(upserted)
    )
    starts = (
        _count_starts(silver.results)
        .join(resolve_surviving_ids(changes), "athlete_id", "left")
        .groupBy(expr("nvl(surviving_id, athlete_id) AS athlete_id"), *RESULT_GROUP)
        .agg(expr("sum(n_starts) AS n_starts"))
    )
    return _features(starts, measure_totals)


def _count_starts(results: DataFrame) -> DataFrame:
    return results.groupBy("athlete_id", *RESULT_GROUP).agg(
        expr("count(*) AS n_starts")
    )


def _get_changed_measure_totals(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the changed ids, and new measure totals for those whose latest change is an upsert."""
    upserts = (
        get_latest_changes(changes)
        .filter("change_kind = 'upsert'")
        .select(*RECORD_COLUMNS)
    )
    return changes.select("athlete_id").distinct(), _aggregate_measure_totals(
        clean_text(upserts)
    )


def _aggregate_measure_totals(bio: DataFrame) -> DataFrame:
    return (
        cast_to_double(bio, MEASURES)
        .groupBy("athlete_id", "sex")
        .agg(*BODY_MEANS.totals())
    )


def _features(starts: DataFrame, measure_totals: DataFrame) -> DataFrame:
    totals = (
        starts.join(measure_totals, "athlete_id")
        .groupBy(*GROUP_KEYS)
        .agg(*BODY_MEANS.merged("n_starts"))
    )
    return totals.select(*GROUP_KEYS, "n_rows", *BODY_MEANS.means())


def _classify_repair_actions(
    affected_groups: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    flagged_groups = null_safe_join(
        affected_groups,
        old.selectExpr(*GROUP_KEYS, "true AS existed"),
        GROUP_KEYS,
        "left",
    )
    action_expr = """CASE
        WHEN n_rows IS NULL THEN 'delete' WHEN existed THEN 'update' ELSE 'insert'
    END AS action"""
    return null_safe_join(flagged_groups, new, GROUP_KEYS, "left").selectExpr(
        *GROUP_KEYS, action_expr, "nvl(n_rows, 0) AS n_rows", *MEAN_TYPES
    )


class YearlyGold:
    """Gold features partitioned by UTC year and tagged with the run that wrote them."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def write_all(self, silver: Silver, run_no: int) -> None:
        """Overwrite the entire table."""
        # An athlete has too few results per year and group to justify a pre-aggregation shuffle.
        features = _compute_yearly_features(
            silver.results, silver.bio, run_no, silver.hot_athletes
        )
        rebalanced = features.hint("rebalance", "held_year")
        rebalanced.write.parquet(self._path, mode="overwrite", partitionBy="held_year")

    def rebuild_year(self, silver: Silver, year: int, run_no: int) -> None:
        """Overwrite one year's partition using only that year's results, even if there are none."""
        start, end = (f"TIMESTAMP '{y:04d}-01-01T00:00:00Z'" for y in (year, year + 1))
        results = silver.results.filter(f"held_at >= {start} AND held_at < {end}")
        features = _compute_yearly_features(results, silver.bio, run_no).drop(
            "held_year"
        )
        features.write.parquet(f"{self._path}/held_year={year}", mode="overwrite")

    def read(self) -> DataFrame:
        """Return the features for all years."""
        types = {"held_year": "int"} | COUNTED_FEATURE_TYPES | {"run_no": "int"}
        return self._spark.read.schema(ddl(types)).parquet(self._path).select(*types)


def _compute_yearly_features(
    results: DataFrame, bio: DataFrame, run_no: int, hot_keys: HotKeys | None = None
) -> DataFrame:
    silver_with_year = Silver(results.withColumn("held_year", utc_year("held_at")), bio)
    return silver_with_year.gold_totals(["held_year", *RESULT_GROUP], hot_keys).select(
        "held_year",
        *GROUP_KEYS,
        "n_rows",
        *BODY_MEANS.means(),
        lit(run_no).alias("run_no"),
    )


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's landed results into gold instead of rebuilding it."""
    lake = create_scratch_lake(spark)
    landing = restore_landing(spark, data_dir, TABLES)
    write_silver(
        lake,
        BIO_TABLE,
        canonicalize_columns(
            read_landed(spark, f"{landing}/{BIO_TABLE}"), LANDING_TYPES[BIO_TABLE]
        ),
    )
    gold = IncrementalGold(lake)
    gold.merge_landed(f"{landing}/{RESULTS_TABLE}")
    return gold.read()


def gold_repair_after_bio_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute only the gold groups affected by athlete changes and return the actions taken."""
    gold = RepairableGold(spark, scratch_folder(spark, "gold"))
    gold.create(Silver.from_dataset(spark, data_dir))
    return gold.repair(read_table(spark, data_dir, CHANGES))


def gold_after_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the updated athlete table without losing the results of merged records."""
    silver = Silver.from_dataset(spark, data_dir)
    return compute_features_after_merges(silver, read_table(spark, data_dir, CHANGES))


def gold_yearly_backfill(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Write gold partitioned by year, then backfill one partition without modifying the others."""
    silver = Silver.from_dataset(spark, data_dir)
    # Both runs join the full athlete table.
    silver = silver.with_stored_bio()
    gold = YearlyGold(spark, scratch_folder(spark, "gold"))
    gold.write_all(silver, run_no=1)
    gold.rebuild_year(silver, year, run_no=2)
    return gold.read()
