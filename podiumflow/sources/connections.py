"""Table and topic connections for a deployment, configured in a TOML file."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from string import Template

from pyspark.sql import SparkSession

from podiumflow.sources.database import JdbcTable
from podiumflow.sources.topics import FolderTopic, KafkaTopic, Topic, sasl_plain


class Connections:
    """Resolves configured tables and topics by role.

    `[tables.<role>]` holds `JdbcTable` arguments, which override the defaults in `[database]`.
    `[topics.<role>]` configures a `FolderTopic` if it has a `path`, or a `KafkaTopic` otherwise.
    Kafka client settings come from `[kafka]` and `sasl_plain` arguments from `[kafka_login]`.
    """

    def __init__(self, spark: SparkSession, settings: Mapping):
        self._spark = spark
        self._settings = settings

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Connections:
        """Load a TOML file, expanding `${NAME}` environment variables such as passwords."""
        with open(path, "rb") as file:
            return cls(spark, _expand_env_vars(tomllib.load(file)))

    def table(self, role: str) -> JdbcTable:
        """Return the database table for "bio", "results" or "features"."""
        kwargs = self._settings.get("database", {}) | self._section("tables", role)
        options = {
            name: str(value) for name, value in kwargs.pop("options", {}).items()
        }
        return JdbcTable(self._spark, options=options, **kwargs)

    def topic(self, role: str) -> Topic:
        """Return the topic for "results" or "features"."""
        kwargs = self._section("topics", role)
        if "path" in kwargs:
            return FolderTopic(self._spark, **kwargs)
        credentials = self._settings.get("kafka_login")
        client_config = (
            sasl_plain(**credentials) if credentials else {}
        ) | self._settings.get("kafka", {})
        return KafkaTopic(self._spark, client=client_config, **kwargs)

    def _section(self, kind: str, role: str) -> dict:
        if role not in self._settings.get(kind, {}):
            raise LookupError(f"The connections have no [{kind}.{role}] section.")
        return self._settings[kind][role]


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return Template(value).substitute(os.environ) if isinstance(value, str) else value
