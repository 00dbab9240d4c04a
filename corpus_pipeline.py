"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory, and processes the
full output of the previous stage. All stages except the last preserve their input columns,
regardless of name. See the operators for how nulls, long texts, ties and duplicate rows are
handled. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from podiumflow.llm.corpus import read_documents, read_labels
from podiumflow.llm.line_dedup import dedupe_lines
from podiumflow.llm.mixing import SourceMixer, cyclic_weights
from podiumflow.llm.packing import EOS_TOKEN_ID, assemble_sequences, pack_documents
from podiumflow.llm.simhash import drop_near_duplicates
from podiumflow.llm.tokenizing import TokenizerConfig
from podiumflow.llm.toxicity import ToxicityTrainer, drop_toxic, held_out
from podiumflow.session import build_session
from podiumflow.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on labelled documents outside the holdout set, and drop toxic documents.

    Null and empty texts are non-toxic. Duplicate rows are either all kept or all dropped.
    """
    labels = read_labels(spark, sf_dir).filter(~held_out())
    return drop_toxic(
        docs, ToxicityTrainer().fit(read_documents(spark, sf_dir), labels)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty.

    Null and empty texts pass through unchanged. Duplicate rows all have the same lines removed.
    """
    return dedupe_lines(docs, keep_emptied=False)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Identical rows count as near-duplicates, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and shuffle them.

    Upsampled copies keep their id, and a null source sorts last.
    """
    return SourceMixer().mix(docs, cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, and return the document segments with their token ids.

    Each copy of a document is packed independently. A null or empty text yields one EOS token.
    """
    return pack_documents(docs, TokenizerConfig.from_file(EOS_TOKEN_ID))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences, as Parquet"
    )
    arguments = parser.parse_args()
    assemble_sequences(run(build_session("corpus"), arguments.data)).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
