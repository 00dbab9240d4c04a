"""Athlete-level features: prior form, body measures relative to rivals and head-to-head records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from podiumflow.domain import MEASURES, RESULTS_TABLE, WON_MEDAL_SQL
from podiumflow.functions.times import utc_date
from podiumflow.operators.joins import (
    SALT_BUCKETS_PER_TASK,
    HotKeys,
    hot_keys_for_join,
    salted_join,
)
from podiumflow.operators.ordered import earliest_per_key
from podiumflow.plans.silver import Silver, to_silver
from podiumflow.session import get_task_count
from podiumflow.sources.dataset import read_table
from podiumflow.workspace import materialize

# Values of at least this magnitude are summed separately to avoid catastrophic cancellation.
_MAX_ABS_MEASURE = 1e9
# With this many buckets, a contest's self-join has 16,384 blocks, enough for any cluster.
_MAX_SHARES = 128


def compute_prior_form(silver_results: DataFrame, recent_days: int = 730) -> DataFrame:
    """Count each athlete's starts and medals prior to every date on which they compete.

    Results are pre-aggregated by day, so even a hot key's window partition has at most one row
    per calendar day.
    """
    daily_counts = (
        silver_results.dropna(subset=["athlete_id", "held_at"])
        .groupBy("athlete_id", utc_date("held_at").alias("held_on"))
        .agg(
            F.expr("count(*) AS starts"), F.expr(f"count_if({WON_MEDAL_SQL}) AS medals")
        )
        .selectExpr("*", "unix_date(held_on) AS day")
    )
    window_spec = "PARTITION BY athlete_id ORDER BY day"

    def running_total_sql(column: str, days_ago: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days_ago} PRECEDING"
        return f"nvl(sum({column}) OVER ({window_spec} {frame}), 0)"

    # Subtracting two running totals is O(1) per row; a sliding frame is recomputed for every row.
    recent_exprs = [
        f"{running_total_sql(column, 1)} - {running_total_sql(column, recent_days + 1)} AS recent_{column}"
        for column in ("starts", "medals")
    ]
    return daily_counts.selectExpr(
        "athlete_id",
        "held_on",
        f"{running_total_sql('starts', 1)} AS career_starts",
        *recent_exprs,
        f"day - lag(day) OVER ({window_spec}) AS days_since_last",
    )


def compare_to_rival_means(silver: Silver) -> DataFrame:
    """Return each entrant's body measures with the leave-one-out means for their contest."""
    entrants = silver.distinct_results("contest_id", "athlete_id").dropna()
    entrant_measures = materialize(
        salted_join(
            entrants, silver.athlete_builds(), ["athlete_id"], hot=silver.hot_athletes
        ),
        "field",
    )
    components = {}
    for m in MEASURES:
        components[f"usual_{m}"] = f"IF(abs({m}) < {_MAX_ABS_MEASURE}D, {m}, 0)"
        components[f"absurd_{m}"] = f"IF(abs({m}) < {_MAX_ABS_MEASURE}D, 0, {m})"
    totals = entrant_measures.groupBy("contest_id").agg(
        F.expr("count(*) - 1 AS n_rivals"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in components.items()),
    )
    rival_sums = {name: f"({name} - {expr})" for name, expr in components.items()}
    means = [
        f"try_divide({rival_sums[f'usual_{m}']} + {rival_sums[f'absurd_{m}']}, n_rivals) AS rivals_{m}"
        for m in MEASURES
    ]
    return salted_join(entrant_measures, totals, ["contest_id"]).selectExpr(
        "contest_id", "athlete_id", *MEASURES, "n_rivals", *means
    )


def compute_head_to_head_records(
    results: DataFrame, entrants_per_task: int = 2_000, pairs_per_task: int = 1_000_000
) -> DataFrame:
    """Compute the record of each athlete pair that placed in at least two of the same contests.

    This is a set-overlap join with prefix filtering. Two athletes who met twice also met in a
    contest that is the largest for neither, so each athlete's largest contest is excluded from
    candidate generation. A mass event is the largest contest for nearly all of its entrants, so it
    yields few pairs. At most one matchup per pair is missed, and a lookup join recovers it.

    The number of candidate pairs is computed up front to choose the number of tasks.
    """
    placed_results = results.dropna(subset=["contest_id", "athlete_id", "place"])
    places = materialize(_get_best_places(placed_results), "places")
    hot_athletes = hot_keys_for_join(places, places, ["athlete_id"])
    candidates = materialize(_exclude_largest_contest(places, hot_athletes), "searched")
    entrant_counts = candidates.groupBy("contest_id").agg(F.expr("count(*) AS n"))
    (n_pairs,) = entrant_counts.selectExpr("nvl(sum(n * (n - 1) / 2), 0)").first()
    n_rows = n_pairs + places.count()
    n_tasks = get_task_count(results.sparkSession, n_rows, pairs_per_task)

    # Partitioning by contest alone keeps a rival's matchups adjacent, so they compress well. Only
    # hot contests are also split by athlete, and only there is a hot athlete's place replicated.
    is_hot_contest = _is_hot_contest_sql(candidates, n_rows, n_tasks)
    n_salts = f"IF({is_hot_contest}, least({hot_athletes.pieces_sql()}, {n_tasks}), 1)"
    partition_hash = f"hash(contest_id, IF({is_hot_contest}, athlete_id, NULL))"

    def repartition_with_salt(df: DataFrame, salt: str) -> DataFrame:
        task_expr = (
            f"nvl(int(pmod({partition_hash} + bigint(salt), {n_tasks})), 0) AS task"
        )
        salted = df.selectExpr("*", f"{salt} AS salt")
        return salted.selectExpr(task_expr, "* EXCEPT (salt)").repartitionById(
            n_tasks, "task"
        )

    # All matchups of a pair look up the same place, so the aggregation and join share one shuffle.
    join_keys = ["contest_id", "athlete_id", "task"]
    matchups = _generate_matchups(candidates, entrants_per_task, n_tasks)
    pair_records = (
        repartition_with_salt(matchups, salt=f"pmod(xxhash64(rival_id), {n_salts})")
        .groupBy(*join_keys, "rival_id", "rival_place")
        .agg(
            F.expr("count(*) AS n_meetings"),
            F.expr("count_if(lead > 0) AS wins"),
            F.expr("count_if(lead < 0) AS losses"),
        )
    )
    all_salts = f"explode(sequence(0, {n_salts} - 1))"
    salted_places = repartition_with_salt(
        places.select("contest_id", "athlete_id", "place"), all_salts
    )
    return (
        pair_records.join(salted_places.hint("shuffle_hash"), join_keys, "left")
        .selectExpr(
            "athlete_id",
            "rival_id",
            "n_meetings + int(place IS NOT NULL) AS n_meetings",
            "wins + IF(place < rival_place, 1, 0) AS wins",
            "losses + IF(place > rival_place, 1, 0) AS losses",
        )
        .filter("n_meetings >= 2")
        .selectExpr(
            "least(athlete_id, rival_id) AS athlete_a",
            "greatest(athlete_id, rival_id) AS athlete_b",
            "n_meetings",
            "IF(athlete_id < rival_id, wins, losses) AS wins_a",
            "IF(athlete_id < rival_id, losses, wins) AS wins_b",
            "n_meetings - wins - losses AS n_ties",
        )
    )


def _get_best_places(placed_results: DataFrame) -> DataFrame:
    """Return each athlete's best place per contest, with the contest's row count as `size`."""
    entries = placed_results.select("contest_id", "athlete_id", "place")
    sizes = entries.groupBy("contest_id").agg(F.expr("count(*) AS size"))
    hot_contests = hot_keys_for_join(entries, sizes, ["contest_id"])
    if not hot_contests.pieces:
        # No contest needs salting, so deduplication and the join can share one shuffle.
        entries = entries.repartition("contest_id")
    best_places = earliest_per_key(entries, ["contest_id", "athlete_id"], ["place"])
    return salted_join(best_places, sizes, ["contest_id"], hot=hot_contests)


def _exclude_largest_contest(places: DataFrame, hot_athletes: HotKeys) -> DataFrame:
    """Drop each athlete's largest contest and attach it to their other rows as `largest_*`.

    A hot athlete's rows are salted across tasks, so none are dropped and those columns are null.
    """
    salt = hot_athletes.salt_sql(["contest_id"])
    window_spec = f"PARTITION BY athlete_id, {salt} ORDER BY size DESC, contest_id DESC"
    is_hot = f"{hot_athletes.pieces_sql()} > 1"
    largest_exprs = (
        f"IF({is_hot}, NULL, first({name}) OVER ({window_spec})) AS largest_{name}"
        for name in ("size", "contest_id", "place")
    )
    return places.selectExpr("*", *largest_exprs).filter(
        "contest_id IS DISTINCT FROM largest_contest_id"
    )


def _is_hot_contest_sql(candidates: DataFrame, n_rows: float, n_tasks: int) -> str:
    """Build a SQL predicate for contests whose lookups may exceed one salt bucket's capacity.

    Only the hottest contests are listed, capped at the number of buckets. This affects load
    balancing only, not the results.
    """
    n_buckets = n_tasks * SALT_BUCKETS_PER_TASK
    # The contest's row count is an upper bound on the matchups that one entry can produce.
    lookup_counts = candidates.groupBy(
        F.expr("xxhash64(largest_contest_id) AS key")
    ).agg(F.expr("sum(size) AS n_lookups"))
    hot_contests = lookup_counts.filter(f"n_lookups > {n_rows / n_buckets}D").orderBy(
        desc("n_lookups")
    )
    keys = ", ".join(f"{key}L" for key, _ in hot_contests.take(n_buckets))
    return f"xxhash64(contest_id) IN ({keys})" if keys else "false"


def _generate_matchups(
    candidates: DataFrame, entrants_per_task: int, n_tasks: int
) -> DataFrame:
    """Self-join the candidates into one row per matchup, splitting large contests into blocks.

    `lead` is positive if the athlete beat the rival. A missed matchup can only be in the smaller
    of their two largest contests. That contest is returned as `contest_id`, and the rival is the
    athlete whose largest contest it is. `contest_id` is null if neither had a contest excluded.
    """
    n_buckets = f"least(ceil(size / {entrants_per_task}), {_MAX_SHARES})"
    entrants = candidates.selectExpr(
        "contest_id",
        """struct(largest_size IS NULL AS is_hot, largest_size, largest_contest_id, largest_place,
            athlete_id, place) AS entrant""",
        f"nvl(pmod(xxhash64(athlete_id), {n_buckets}), 0) AS share",
        f"explode(sequence(0, {n_buckets} - 1)) AS facing",
    )
    # A block holds the entrants of both its buckets, so both sides of the join reuse one shuffle.
    block_keys = ["contest_id", "low", "high"]
    blocks = entrants.selectExpr(
        "contest_id",
        "least(share, facing) low",
        "greatest(share, facing) high",
        "share",
        "entrant",
    ).repartition(n_tasks, *block_keys)
    return (
        blocks.toDF(*block_keys, "rival_share", "rival")
        .join(blocks.toDF(*block_keys, "own_share", "own"), block_keys)
        .filter("(low = high OR rival_share != own_share) AND rival < own")
        .selectExpr(
            "rival.largest_contest_id AS contest_id",
            "rival.athlete_id AS rival_id",
            "rival.largest_place AS rival_place",
            "tinyint(own.place < rival.place) - tinyint(own.place > rival.place) AS lead",
            "own.athlete_id AS athlete_id",
        )
    )


def athlete_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each athlete's recent form before every day they compete, without data leakage."""
    return compute_prior_form(to_silver(read_table(spark, data_dir, RESULTS_TABLE)))


def build_against_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entrant's height and weight with the mean of their rivals in the contest."""
    return compare_to_rival_means(Silver.from_dataset(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record of every pair of athletes who have met at least twice."""
    return compute_head_to_head_records(read_table(spark, data_dir, RESULTS_TABLE))
