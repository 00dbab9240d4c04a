"""End-to-end tests for the corpus pipeline. All text, including toxic examples, is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from podiumflow.workspace import materialize
from tests.builders import table
from tests.compare import collect_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def write_dataset(spark, data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def iter_stage_outputs(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        yield docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {n: prose(n, 10, 4) for n in range(60)}
    toxic = {n: f"You zwyx. {prose(n)} Zwyx!" for n in range(100, 120)}
    duplicates = {
        200: clean[0],
        201: f"{prose(201)}\n{clean[1]}",
        202: clean[2].upper(),
    }
    rows = [(n, text, "abc"[n % 3]) for n, text in (clean | toxic | duplicates).items()]
    docs = documents(spark, rows)
    data_dir = write_dataset(
        spark, tmp_path, docs, [(n, int(n in toxic)) for n in clean | toxic]
    )

    *filtered_dfs, mixed_df, packed_df = iter_stage_outputs(spark, docs, data_dir)
    texts_by_stage = [
        dict(collect_tuples(df.select("doc_id", "text"))) for df in filtered_dfs
    ]
    assert texts_by_stage[0] == clean | duplicates
    assert texts_by_stage[1] == clean | {201: prose(201), 202: duplicates[202]}
    assert texts_by_stage[2] == clean | {201: prose(201)}
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_tuples(mixed_df.select("doc_id"))
    )
    assert (
        all(copy_counts[n] == 2 for n in range(0, 60, 3))
        and max(copy_counts.values()) == 2
    )
    assert {copy_counts[n] for n in range(2, 60, 3)} == {0, 1}
    for segments_df in (packed_df, corpus_pipeline.run(spark, data_dir)):
        assert (
            Counter(
                n
                for (n,) in collect_tuples(
                    segments_df.filter("start = 0").select("doc_id")
                )
            )
            == copy_counts
        )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_preserve_input_schema(spark, tmp_path, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    data_dir = write_dataset(spark, tmp_path, docs, [(1, 0), (None, 1), (2, None)])
    *intermediate_dfs, packed_df = iter_stage_outputs(spark, docs, data_dir)
    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)
    assert packed_df.filter("start = 0").count() == intermediate_dfs[-1].count()
    assert packed_df.isEmpty() == (not rows)
