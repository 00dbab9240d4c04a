"""Corpus fixture for comparing each operator with its reference implementation."""

import pytest
from pyspark.sql import DataFrame

from podiumflow.llm.corpus import read_documents
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, spark) -> DataFrame:
    """Parametrize over the sample, edge-case and empty corpora.

    The edge-case corpus has conflicting column names and runs with `ADVERSARIAL_SETTINGS`.
    """
    if request.param == "sample":
        return read_documents(spark, request.getfixturevalue("sample_dir"))
    if request.param == "empty":
        return documents(spark, [])
    request.getfixturevalue("unfriendly")
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))
