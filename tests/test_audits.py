"""Tests that column profiles are exact regardless of partitioning."""

import re

from podiumflow.plans.audits import profile_columns
from tests.compare import assert_rows


def test_profiles_high_cardinality_columns_across_many_tasks(spark, capsys):
    df = spark.range(6000).selectExpr(
        "CASE WHEN id < 3000 THEN id WHEN id < 5000 THEN 7 END AS `athlete.id`",
        "IF(id < 2000, 'Name ' || id % 1000, ' ') AS name",
        "IF(id % 3 = 0, 'gold', NULL) AS medal",
    )
    profile = profile_columns(df, values_per_task=100)
    profile.explain()
    partition_counts = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert len(partition_counts) == 2 and max(map(int, partition_counts)) >= 20
    expected = [
        ("athlete.id", 6000, 1000, 3000, None, None, None),
        ("name", 6000, 0, 1001, 4000, 6000, 8),
        ("medal", 6000, 4000, 1, 0, 0, 4),
    ]
    assert_rows(profile, expected)
    assert_rows(profile_columns(df), expected)
