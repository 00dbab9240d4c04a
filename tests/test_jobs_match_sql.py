"""Tests that every job with a reference SQL definition matches the output of that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from podiumflow.catalog import discover_dataset_jobs, load_sql_definitions
from tests.compare import assert_matches_sql

JOBS = discover_dataset_jobs()
SQL_DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, unfriendly_session, awkward_dir):
    """Run the selected comparisons concurrently, since a single small job leaves cores idle."""
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (unfriendly_session, awkward_dir),
    }

    def compare_with_sql(name: str, dataset: str) -> None:
        session, data_dir = setups[dataset]
        assert_matches_sql(
            JOBS[name](session, data_dir), SQL_DEFINITIONS[name], data_dir
        )

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["dataset"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(compare_with_sql, *case) for case in selected_cases}


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
