"""Grouped means kept as sums and counts, so that they can be merged, weighted and stored."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumflow.operators.joins import HotKeys, salted_join


@dataclass(frozen=True)
class MeanAggregator:
    """Aggregate expressions for the means of double columns, ignoring nulls per column.

    Totals are stored in `n_rows`, plus `sum_<measure>` and `n_<measure>` for each measure.
    """

    measures: tuple[str, ...]

    @property
    def total_types(self) -> dict[str, str]:
        """The names and SQL types of the totals columns."""
        types = {"n_rows": "bigint"}
        for measure in self.measures:
            types |= {f"sum_{measure}": "double", f"n_{measure}": "bigint"}
        return types

    def totals(self) -> list[Column]:
        """Return expressions that aggregate raw rows into sums and counts."""
        agg_exprs = ["count(*) AS n_rows"]
        for measure in self.measures:
            agg_exprs += [
                f"sum({measure}) AS sum_{measure}",
                f"count({measure}) AS n_{measure}",
            ]
        return [F.expr(expr) for expr in agg_exprs]

    def merged(self, times: str = "1") -> list[Column]:
        """Return expressions that roll totals up to a coarser grain, weighting rows by `times`."""
        return [F.expr(f"sum({name} * {times}) AS {name}") for name in self.total_types]

    def means(self, prefix: str = "avg") -> list[Column]:
        """Return `<prefix>_<measure>` means from the totals, null if a measure has no values."""
        return [
            F.expr(f"try_divide(sum_{m}, n_{m}) AS {prefix}_{m}") for m in self.measures
        ]

    def over_join(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        join_key: str,
        fact_groups: Sequence[str],
        dimension_groups: Sequence[str],
        times: str = "1",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Total the dimension's measures over an inner join with `facts`, by both sides' groups.

        Each side is pre-aggregated to one row per join key and group, so a hot key contributes at
        most one row per group and duplicates multiply counts instead of causing join fan-out.
        Each fact is weighted by `times`.

        With few facts per key and group, pre-aggregating them costs a shuffle and saves little.
        Pass their `hot` keys to skip that step and use a salted join instead.
        """
        dimension_totals = dimension.groupBy(join_key, *dimension_groups).agg(
            *self.totals()
        )
        if hot is None:
            fact_counts = facts.groupBy(join_key, *fact_groups).agg(
                F.expr(f"sum({times}) AS n_facts")
            )
            joined = fact_counts.join(dimension_totals, join_key)
        else:
            weighted_facts = facts.withColumn("n_facts", F.expr(times))
            fact_rows = weighted_facts.drop(*dimension_groups, *self.total_types)
            joined = salted_join(fact_rows, dimension_totals, [join_key], hot=hot)
        return joined.groupBy(*fact_groups, *dimension_groups).agg(
            *self.merged(times="n_facts")
        )
