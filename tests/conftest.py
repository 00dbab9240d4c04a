"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql import DataFrame, SparkSession

from podiumflow.catalog import DatasetJob
from podiumflow.session import build_session
from podiumflow.workspace import materialize
from tests.awkward_dataset import write_edge_case_dataset

# Results must not depend on the session time zone, broadcast joins or partition coalescing.
ADVERSARIAL_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser) -> None:
    parser.addoption(
        "--dataset",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR to run whole jobs on",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            "spark.master": "local[8]",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # The tests run many short jobs, so the JVM's C1 JIT compiler is sufficient.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unfriendly_session(spark) -> SparkSession:
    """Return a separate session configured with `ADVERSARIAL_SETTINGS`."""
    session = spark.newSession()
    for key, value in ADVERSARIAL_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def unfriendly(spark) -> Iterator[None]:
    """Apply `ADVERSARIAL_SETTINGS` for one test, then restore the original values."""
    original_settings = {key: spark.conf.get(key) for key in ADVERSARIAL_SETTINGS}
    for key, value in ADVERSARIAL_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Return the path of the realistic sample dataset selected by `--dataset`."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--dataset")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset with edge-case rows and skewed keys, and return its path."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize over both datasets, applying `ADVERSARIAL_SETTINGS` for the edge-case one."""
    if request.param == "awkward":
        request.getfixturevalue("unfriendly")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def result_of(
    request, spark, sample_dir, unfriendly_session, awkward_dir
) -> Callable[[DatasetJob, str], DataFrame]:
    """Run the module's `JOBS` concurrently on both datasets and return a result lookup."""
    sessions = {sample_dir: spark, awkward_dir: unfriendly_session}

    def run_job(job: DatasetJob, data_dir: str) -> DataFrame:
        return materialize(job(sessions[data_dir], data_dir), "result")

    with ThreadPoolExecutor(4) as pool:
        futures = {
            case: pool.submit(run_job, *case)
            for case in product(request.module.JOBS, sessions)
        }
    return lambda job, data_dir: futures[job, data_dir].result()
