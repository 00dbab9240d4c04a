"""End-to-end CLI tests, from file and database sources to published features."""

import pytest

from podiumflow.cli import main
from podiumflow.domain import BIO_TABLE, FEATURE_TYPES, RESULTS_TABLE
from podiumflow.sources.replay import scratch_table
from podiumflow.sources.schemas import empty_table
from tests import small_example
from tests.builders import bio, results
from tests.compare import assert_rows, collect_tuples


def test_lake_command_builds_selected_layers(spark, tmp_path):
    landing = small_example.write_landing(tmp_path / "landing")
    command = [
        "lake",
        "--landing",
        str(landing),
        "--lake",
        f"{tmp_path}/lake",
        "--layers",
    ]
    main([*command, "bronze"])
    assert [path.name for path in (tmp_path / "lake").iterdir()] == ["bronze"]
    main([*command, "silver", "gold"])
    gold = spark.read.parquet(f"{tmp_path}/lake/gold/avg_stats")
    assert_rows(gold.drop("timestamp"), small_example.LAKE_FEATURES)


@pytest.fixture
def tables(spark):
    """Load the example athletes and results into the database and name a feature table."""
    tables_by_role = {
        role: scratch_table(spark, role) for role in ("bio", "results", "features")
    }
    tables_by_role["bio"].append(bio(spark, *small_example.BIO))
    columns = small_example.RESULT_HEADER.replace(",", " ")
    tables_by_role["results"].append(results(spark, columns, *small_example.RESULTS))
    return tables_by_role


@pytest.fixture
def connections(tables, tmp_path):
    """Write a connections file for the test tables and two empty topics; return its CLI args."""
    lines = [f"database.url = '{tables['bio'].url}'"]
    lines += [f"tables.{role}.name = '{table.name}'" for role, table in tables.items()]
    lines += [
        f"topics.{role}.path = '{tmp_path}/{role}'" for role in ("results", "features")
    ]
    (tmp_path / "connections.toml").write_text("\n".join(lines))
    return ["--connections", f"{tmp_path}/connections.toml"]


def test_copy_database_copies_all_rows_regardless_of_partition_bounds(
    spark, tables, connections, tmp_path
):
    bounds = [
        "--bio-bounds",
        "2",
        "3",
        "--results-bounds",
        "1",
        "1000000",
        "--ranges",
        "3",
    ]
    main(["copy-database", *connections, "--lake", f"{tmp_path}/lake", *bounds])
    for name, role in ((BIO_TABLE, "bio"), (RESULTS_TABLE, "results")):
        bronze = spark.read.parquet(f"{tmp_path}/lake/bronze/{name}")
        assert_rows(bronze, collect_tuples(tables[role].read()))


def test_features_command_supports_existing_seven_column_table(
    spark, tables, connections, tmp_path
):
    tables["features"].append_verbatim(empty_table(spark, FEATURE_TYPES))
    options = ["--seed", "--once", "--plain-table", "--fixed-athletes"]
    main(["features", *connections, "--checkpoint", f"{tmp_path}/saved", *options])
    assert_rows(
        tables["features"].read().drop("timestamp"), small_example.STREAM_FEATURES
    )


def test_listed_job_runs_and_writes_output(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert "join_key_audit" in capsys.readouterr().out
    main(
        [
            "run",
            "join_key_audit",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/audit",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/audit").filter("problem = 'no_id'").count() == 1
    )
