"""Document toxicity scoring and toxic sentence detection.

Labels are available only at the document level. Spark counts all cues in a bounded sample of
documents, selects those associated with the toxic class, and represents each sentence by the
selected cues. The `noisy_or` model fitted on them is a short, interpretable list of weighted cues.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    log,
    regexp_extract_all,
    struct,
    xxhash64,
)

from podiumflow.llm import noisy_or
from podiumflow.llm.batches import (
    to_list_array,
    list_parent_indices,
    sizes_to_offsets,
    configure_arrow_batch_size,
    slices,
)
from podiumflow.llm.corpus import (
    document_id,
    read_documents,
    read_labels,
    text_or_empty,
)
from podiumflow.llm.cues import find_cues, shorter_stems
from podiumflow.workspace import materialize

DOCUMENT_THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5
# Matches are contiguous, so the sentences cover the text without gaps.
SENTENCE_PATTERN = r"[^.!?。！？\n]+[.!?。！？\n]*|[.!?。！？\n]+"

_ASSESSMENT_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


def _split_sentences(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(SENTENCE_PATTERN), 0)


def _iter_slices(documents: pa.ListArray) -> Iterator[pa.ListArray]:
    sentence_sizes = pc.binary_length(documents.flatten()).to_numpy()
    doc_sizes = np.bincount(
        list_parent_indices(documents), sentence_sizes, len(documents)
    ).astype(np.int64)
    return (documents[row_slice] for row_slice in slices(doc_sizes))


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: cue `weights`, a baseline hazard (`leak`), length penalties (`dilutions`)."""

    weights: Mapping[str, float]
    leak: float
    dilutions: Mapping[str, float] = field(default_factory=dict)

    def assess(self, text: Column) -> Column:
        """Return a struct of the toxicity `score` (0 to 1) and the scored `offending` sentences.

        Sentence spans use `start` and `end` offsets in code points. Text is never truncated, and
        null or empty text scores the same as any text without cues. Rows are scored independently,
        so IDs, duplicate rows and other columns have no effect, and no shuffle is needed.
        """

        def assess_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from map(self._assess, _iter_slices(batch))

        return arrow_udf(assess_batches, _ASSESSMENT_SCHEMA)(_split_sentences(text))

    def _assess(self, documents: pa.ListArray) -> pa.StructArray:
        sentences = documents.flatten()
        doc_indices = list_parent_indices(documents)
        offsets = sizes_to_offsets(pc.utf8_length(sentences).to_numpy())
        doc_offsets = offsets[sizes_to_offsets(documents.value_lengths().to_numpy())]
        hits = find_cues(sentences, pa.array(list(self.weights), pa.string()))
        weights = noisy_or.apply_length_penalty(
            np.fromiter(self.weights.values(), float)[hits.cue_nos],
            np.array([self.dilutions.get(cue, 0.0) for cue in self.weights])[
                hits.cue_nos
            ],
            np.diff(doc_offsets)[doc_indices[hits.text_nos]],
        )
        hazards = noisy_or.sentence_hazards(weights, hits.text_nos, len(sentences))
        scores = noisy_or.hazard_to_probability(
            self.leak + np.bincount(doc_indices, hazards, len(documents))
        )

        flagged = np.flatnonzero(
            noisy_or.hazard_to_probability(hazards) >= SENTENCE_THRESHOLD
        )
        doc_starts = doc_offsets[doc_indices[flagged]]
        spans = pa.StructArray.from_arrays(
            [
                offsets[flagged] - doc_starts,
                offsets[flagged + 1] - doc_starts,
                noisy_or.hazard_to_probability(hazards[flagged]),
            ],
            ["start", "end", "score"],
        )
        offending = to_list_array(
            spans, np.bincount(doc_indices[flagged], minlength=len(documents))
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), offending], ["score", "offending"]
        )


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a model on a hash-based sample of at most `max_per_label` documents per class.

    A cue is a candidate if it occurs in at least `min_support` toxic documents and is at least
    `min_lift` times as frequent in toxic documents as in clean ones. Weights are fitted for the
    top `max_cues` candidates, with `penalty` as the regularisation strength.
    """

    max_per_label: int = 10_000
    max_cues: int = 4096
    min_support: int = 2
    min_lift: float = 4.0
    penalty: float = 0.5

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on the text in `docs` and the binary `toxic` column of `labels`.

        Null IDs, null labels and labels with no matching document are ignored. Duplicate IDs
        resolve to the lexicographically smallest text. Identical texts are deduplicated into one
        example, which is toxic if any of their labels is. A model trained without toxic examples
        flags nothing.
        """
        configure_arrow_batch_size(docs.sparkSession)
        examples, class_weights = self._examples(docs, labels)
        candidates = self._candidates(examples)
        bags = _collect_training_bags(
            examples, pa.array(list(candidates), pa.string()), class_weights
        )
        *cue_params, leak = noisy_or.fit(
            bags, np.array(list(candidates.values())), self.penalty
        )
        weights, dilutions = (
            {cue: value for cue, value in zip(candidates, values.tolist()) if value}
            for values in cue_params
        )
        return ToxicityModel(weights, leak, dilutions)

    def _examples(
        self, docs: DataFrame, labels: DataFrame
    ) -> tuple[DataFrame, list[float]]:
        """Return the sampled `text` and `toxic` rows and the [clean, toxic] sampling weights."""
        labelled = labels.select(
            document_id(), (col("toxic").cast("int") > 0).alias("toxic")
        )
        labelled = labelled.dropna()
        class_counts = labelled.selectExpr(
            "count_if(NOT toxic)", "count_if(toxic)"
        ).first()
        clean_sample, toxic_sample = (
            labelled.filter(condition)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(self.max_per_label)
            for condition in ("NOT toxic", "toxic")
        )
        # Broadcast the sample (at most 2 * `max_per_label` IDs) to avoid shuffling the corpus.
        examples = (
            docs.select(document_id(), text_or_empty().alias("text"))
            .join(broadcast(clean_sample.union(toxic_sample)), "doc_id")
            .groupBy("doc_id")
            .agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
        )
        return materialize(examples, "examples"), [
            max(n / self.max_per_label, 1) for n in class_counts
        ]

    def _candidates(self, examples: DataFrame) -> dict[str, float]:
        """Return the most discriminative cues, mapped to their initial weights.

        A stem that occurs in exactly the same documents as a longer cue is dropped as redundant.
        """
        n_clean, n_toxic = examples.selectExpr(
            "count_if(NOT toxic)", "count_if(toxic)"
        ).first()
        lift = (col("n_toxic") / (n_toxic + 1)) / (
            (col("n_clean") + 0.5) / (n_clean + 1)
        )
        top_cues = (
            examples.mapInArrow(_count_cues, "cue string, n_toxic long, n_clean long")
            .groupBy("cue")
            .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
            .filter((col("n_toxic") >= self.min_support) & (lift >= self.min_lift))
            .orderBy((col("n_toxic") * log(lift)).desc(), "cue")
            .limit(self.max_cues)
            .select("cue", struct("n_toxic", "n_clean"), log(lift))
            .collect()
        )
        redundant_stems = {
            (stem, counts) for cue, counts, _ in top_cues for stem in shorter_stems(cue)
        }
        return {
            cue: initial_weight
            for cue, counts, initial_weight in top_cues
            if (cue, counts) not in redundant_stems
        }


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(pc.binary_length(batch["text"]).to_numpy()):
            doc_indices, cue_indices, cues = find_cues(batch["text"][row_slice])
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                doc_indices
            ]
            yield pa.record_batch(
                {
                    "cue": cues,
                    "n_toxic": np.bincount(cue_indices[is_toxic], minlength=len(cues)),
                    "n_clean": np.bincount(cue_indices[~is_toxic], minlength=len(cues)),
                }
            )


def _collect_training_bags(
    examples: DataFrame, cues: pa.Array, class_weights: list[float]
) -> noisy_or.TrainingBags:
    """Collect each example's label, length and per-sentence candidate cue hits to the driver."""

    def find_cue_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in (chunk for batch in batches for chunk in _iter_slices(batch)):
            sentence_indices, cue_indices, _ = find_cues(documents.flatten(), cues)
            hits = pa.StructArray.from_arrays(
                [sentence_indices, cue_indices], ["sentence", "cue"]
            )
            doc_indices = list_parent_indices(documents)[sentence_indices]
            yield to_list_array(
                hits, np.bincount(doc_indices, minlength=len(documents))
            )

    cue_hits_udf = arrow_udf(find_cue_hits, "array<struct<sentence: long, cue: long>>")
    examples_with_hits = examples.select(
        xxhash64("text").alias("order"),
        "toxic",
        length("text").alias("n_chars"),
        cue_hits_udf(_split_sentences(col("text"))).alias("hits"),
    )
    table = examples_with_hits.toArrow().sort_by("order")
    labels = table["toxic"].to_numpy().astype(int)
    hits = table["hits"].combine_chunks()
    local_sentence_indices, cue_indices = (
        indices.to_numpy() for indices in hits.flatten().flatten()
    )
    sentence_keys, sentence_indices = np.unique(
        list_parent_indices(hits) << 32 | local_sentence_indices, return_inverse=True
    )
    doc_arrays = labels, np.array(class_weights)[labels], table["n_chars"].to_numpy()
    return noisy_or.TrainingBags(
        *doc_arrays, sentence_keys >> 32, sentence_indices, cue_indices
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DOCUMENT_THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(model.assess(text_or_empty())["score"] < threshold)


def held_out() -> Column:
    """Return whether a row's `doc_id` hashes into the one-third holdout set used for testing."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def build_toxicity_report(
    docs: DataFrame, labels: DataFrame, trainer: ToxicityTrainer = ToxicityTrainer()
) -> DataFrame:
    """Train without the `held_out` labels and return each row's score, class and toxic spans."""
    model = trainer.fit(docs, labels.filter(~held_out()))
    return docs.select(
        document_id(), model.assess(text_or_empty()).alias("found")
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "found.score",
        (col("found.score") >= DOCUMENT_THRESHOLD).cast("int").alias("predicted"),
        "found.offending",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic sentences."""
    return build_toxicity_report(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
