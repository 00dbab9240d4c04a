"""Domain constants shared by all jobs: table schemas, grouping keys, measures and medals."""

from __future__ import annotations

from podiumflow.operators.means import MeanAggregator

BIO_TABLE = "athlete_bio"
RESULTS_TABLE = "athlete_event_results"
GOLD = "avg_stats"

BIO_TYPES = {
    "athlete_id": "bigint",
    "full_name": "string",
    "sex": "string",
    "born": "date",
    "country_noc": "string",
    "height": "string",
    "weight": "string",
    "description": "string",
}
RESULT_TYPES = {
    "result_id": "bigint",
    "contest_id": "bigint",
    "athlete_id": "bigint",
    "sport": "string",
    "event_name": "string",
    "medal": "string",
    "country_noc": "string",
    "place": "int",
    "verified": "boolean",
    "held_at": "timestamp",
}
# In landing files, `place` can also be DNF, DNS or DQ.
LANDING_TYPES = {
    BIO_TABLE: BIO_TYPES,
    RESULTS_TABLE: RESULT_TYPES | {"place": "string"},
}

MEASURES = ("height", "weight")
BODY_MEANS = MeanAggregator(MEASURES)
# Athlete attributes needed to compute features; the change log contains only these attributes.
PROFILE_COLUMNS = ("sex", "country_noc", *MEASURES)
# Plausible ranges for human height (cm) and weight (kg).
PLAUSIBLE_HEIGHT = "height BETWEEN 100 AND 250"
PLAUSIBLE_WEIGHT = "weight BETWEEN 25 AND 250"

GROUP_KEYS = ("sport", "medal", "sex", "country_noc")
GROUP_TYPES = dict.fromkeys(GROUP_KEYS, "string")
MEAN_TYPES = {"avg_height": "double", "avg_weight": "double"}
FEATURE_TYPES = GROUP_TYPES | MEAN_TYPES | {"timestamp": "timestamp"}
COUNTED_FEATURE_TYPES = GROUP_TYPES | {"n_rows": "bigint"} | MEAN_TYPES

MEDALS = ("gold", "silver", "bronze")
# Predicate for medal-winning rows. Expects a cleaned `medal` column and never returns null.
WON_MEDAL_SQL = f"nvl(medal IN {MEDALS}, false)"
