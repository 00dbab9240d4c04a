"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size contributes every document once, plus a sample for the
remainder. A document's inclusion probability in that sample is proportional to its priority, and
documents whose probability reaches one are always selected. The others are ranked by random odds
divided by their inclusion odds, and the lowest ranks are selected. Sample sizes and targets are
both measured in words, so a source misses its target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    log2,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

from podiumflow.functions.parsing import as_finite, evaluate_once
from podiumflow.llm.corpus import (
    document_id,
    read_documents,
    row_struct,
    text_or_empty,
    word_count,
)
from podiumflow.operators.joins import hot_keys_for_join, null_safe_join, salted_join
from podiumflow.operators.ordered import with_exclusive_running_sum
from podiumflow.workspace import materialize

WEIGHT_CYCLE = (5, 2, 1)
# Priorities are rounded to about 1% to keep their cardinality low for a source of any size.
_BUCKETS_PER_DOUBLING = 32
_INCLUSION_PROBABILITY_SQL = "least(scale * priority, 1D)"
_RANK_SQL = f"try_divide(odds * (1 - {_INCLUSION_PROBABILITY_SQL}), {_INCLUSION_PROBABILITY_SQL})"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = materialize(
        docs.selectExpr("string(source) AS source").distinct(), "sources"
    )
    keyed_sources = sources.selectExpr(
        "source", "source IS NULL AS last", "0 AS all", "1 AS one"
    )
    weights = lit([float(weight) for weight in cycle])
    return with_exclusive_running_sum(
        keyed_sources, ["all"], ["last", "source"], "one", "number"
    ).select(
        "source", weights[(col("number") % len(cycle)).cast("int")].alias("weight")
    )


@dataclass(frozen=True)
class SourceMixer:
    """Samples `share` times the corpus word count, using each document at most `max_copies` times.

    The word budget is split by the `weight` of each `source` in a weights table. A source's
    shortfall is redistributed to the others. `priority` names a numeric column, such as a quality
    score; by default a document's priority is its size, as if words were sampled. Sampling is
    deterministic in `seed`, id and text, so results are reproducible regardless of partitioning.

    Null sources and ids are treated as regular values, and a null text has size 0. A missing, null
    or negative weight or priority counts as 0, and multiple weights for a source are summed.
    Documents with priority 0 only appear in full copies of their source. Duplicate rows all count
    and, like any rows of equal rank, are selected or skipped together. Long texts are never
    truncated, and empty input produces no rows.
    """

    share: float = 1.5
    max_copies: int = 2
    priority: str | None = None
    seed: int = 0

    def allocate(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute how many copies of each row go into the mix.

        Returns `doc_id`, `size`, `source_size`, `target`, the words `taken`, `copies` and `source`.
        """
        candidates = materialize(self._tickets(docs), "tickets")
        return _with_copies(
            candidates, candidates, self._plan(candidates, weights)
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "source",
        )

    def mix(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return each row, with all its columns, once per allocated copy, in shuffled order.

        The order interleaves the sources and keeps a document's copies out of the same sequence.
        """
        candidates = materialize(self._tickets(docs), "tickets")
        plan = self._plan(candidates, weights)
        return (
            _with_copies(self._tickets(docs, row_struct()), candidates, plan)
            .filter("copies > 0")
            .selectExpr("row", "odds", "explode(sequence(1, copies)) AS copy")
            .selectExpr("row", "xxhash64(odds, copy) AS place")
            .repartition("place")
            .sortWithinPartitions("place")
            .select("row.*")
        )

    def _tickets(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        """Build the sampling candidates: each row's source, size, priority and random odds."""
        text = text_or_empty()
        hash_bits = shiftrightunsigned(
            xxhash64(lit(self.seed), document_id(), text), 12
        )
        uniform = (hash_bits + 0.5) / 2.0**52
        candidates = docs.select(
            *extra_cols,
            document_id(),
            col("source").cast("string"),
            (uniform / (1 - uniform)).alias("odds"),
            (as_finite(self.priority) if self.priority else lit(0.0)).alias("priority"),
            evaluate_once(word_count(text)).alias("size"),
        )
        bucket = rint(
            log2("priority" if self.priority else "size") * _BUCKETS_PER_DOUBLING
        )
        rounded_priority = coalesce(
            F.pow(2.0, bucket / _BUCKETS_PER_DOUBLING), lit(0.0)
        )
        return candidates.withColumn("priority", rounded_priority)

    def _plan(self, candidates: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's `target`, `whole` copies, priority `scale` and rank `cutoff`."""
        word_counts = candidates.groupBy("source", "priority").agg(
            F.sum("size").alias("words")
        )
        histogram = materialize(word_counts, "priorities")
        targets = self._targets(histogram, weights).selectExpr(
            "*",
            "nvl(floor(try_divide(target, source_size)), 0) AS whole",
            "target - whole * source_size AS rest",
        )
        scales = materialize(_with_scale(targets, histogram), "scales")
        ranks = (
            _with_plan(candidates, candidates, scales)
            .selectExpr("source", "rest", "size", f"{_RANK_SQL} AS rank")
            .filter("rank IS NOT NULL")
            .groupBy("source", "rest", "rank")
            .agg(F.sum("size").alias("words"))
        )
        cutoffs = (
            with_exclusive_running_sum(ranks, ["source"], ["rank"], "words", "before")
            .filter("before + words / 2 <= rest")
            .groupBy("source")
            .agg(F.max("rank").alias("cutoff"))
        )
        return materialize(
            null_safe_join(scales, cutoffs, ["source"], "left"), "mix-plan"
        )

    def _targets(self, histogram: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's target word count by water-filling.

        Raises the words per unit of weight until no additional source reaches its capacity.
        """
        sizes = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
        weight = F.sum(greatest(as_finite("weight"), lit(0.0))).alias("weight")
        source_weights = weights.groupBy(
            col("source").cast("string").alias("source")
        ).agg(weight)
        sources = null_safe_join(sizes, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
        sources = materialize(sources, "sources")
        capacity = self.max_copies * col("source_size")
        level, prev_level = 0.0, -1.0
        while level > prev_level:
            is_capped = col("weight") * level > capacity
            n_words, capped_words, uncapped_weight = sources.agg(
                F.sum("source_size"),
                F.sum(when(is_capped, capacity).otherwise(0)),
                F.sum(when(~is_capped, col("weight"))),
            ).first()
            prev_level = level
            if uncapped_weight:
                level = max(
                    level, (self.share * n_words - capped_words) / uncapped_weight
                )
        target = least(capacity.cast("double"), col("weight") * level)
        return sources.select("source", "source_size", target.alias("target"))


def _with_scale(targets: DataFrame, histogram: DataFrame) -> DataFrame:
    """Add the priority-to-probability `scale` that gives an expected sample of `rest` words.

    Each split assumes that some number of the top priorities have probability 1. Every split but
    the correct one underestimates the scale, so the maximum over all splits is the true value.
    """
    desc_window = Window.partitionBy("source").orderBy(desc("priority"))
    guaranteed_words = F.sum("words").over(desc_window) - col("words")
    asc_window = Window.partitionBy("source").orderBy("priority")
    weighted_words = F.sum(col("words") * col("priority")).over(asc_window)
    splits = histogram.select(
        "source", guaranteed_words.alias("certain"), weighted_words.alias("uncertain")
    )
    return (
        null_safe_join(splits, targets, ["source"])
        .groupBy(*targets.columns)
        .agg(expr("greatest(max(try_divide(rest - certain, uncertain)), 0D) AS scale"))
    )


def _with_plan(df: DataFrame, candidates: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows to their source's plan, detecting hot keys from the materialized `candidates`."""
    hot_keys = hot_keys_for_join(candidates, plan, ["source"])
    return salted_join(df, plan, ["source"], hot=hot_keys, nulls_match=True)


def _with_copies(df: DataFrame, candidates: DataFrame, plan: DataFrame) -> DataFrame:
    copies = expr(f"whole + IF({_RANK_SQL} <= cutoff, 1, 0)")
    return _with_plan(df, candidates, plan).withColumn("copies", copies)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's copy count for a mix 1.5 times the size of the corpus."""
    docs = read_documents(spark, data_dir)
    return SourceMixer().allocate(docs, cyclic_weights(docs))
