"""Discovery of dataset jobs and the reference SQL that defines their expected output."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

DatasetJob = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("podiumflow.plans", "podiumflow.models", "podiumflow.streaming")


def discover_dataset_jobs() -> dict[str, DatasetJob]:
    """Return all public functions that require exactly `(spark, data_dir)`, keyed by name."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if not name.startswith("_") and _required_parameters(function) == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _read_sql_files(*packages: str) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in packages
        for file in (resources.files(package) / "sql").iterdir()
    }


def with_shared_views(sql: str) -> str:
    """Prepend the views in `sources/sql` that a query depends on, as CTEs."""
    views = _read_sql_files("podiumflow.sources")

    def resolve_dependencies(query: str) -> list[str]:
        direct_deps = [
            name
            for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", query)
            if name in views
        ]
        return [
            dep
            for name in direct_deps
            for dep in (*resolve_dependencies(views[name]), name)
        ]

    ctes = [
        f"{name} AS (\n{views[name]})"
        for name in dict.fromkeys(resolve_dependencies(sql))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def load_sql_definitions() -> dict[str, str]:
    """Load the reference DuckDB query for each job that has one. These are not tuned for scale."""
    return {
        name: with_shared_views(sql)
        for name, sql in _read_sql_files(*_JOB_PACKAGES).items()
    }
