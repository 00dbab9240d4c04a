"""Resolution of link chains to their terminal nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from podiumflow.operators.joins import salted_join
from podiumflow.workspace import IterationMaterializer


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow (`source`, `target`) links, one per source, to the first id with no outgoing link.

    Returns `source`, `end` and `n_links`; the last two are null if the path enters a cycle.
    Pointer jumping makes the number of iterations logarithmic in the length of the longest chain.
    Each iteration resolves at least one path while any resolvable path remains, so an iteration
    without progress means that all remaining paths lead to cycles.
    """
    materializer = IterationMaterializer("paths")
    paths = materializer.store(
        links.selectExpr("source", "target", "1L AS n_links", "false AS closed")
    )
    n_unresolved = paths.count()
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        paths = materializer.store(_jump_pointers(paths))
        n_unresolved, prev_n_unresolved = (
            paths.filter("NOT closed").count(),
            n_unresolved,
        )
    return paths.selectExpr(
        "source",
        "IF(closed, target, NULL) AS `end`",
        "IF(closed, n_links, NULL) AS n_links",
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    successors = paths.selectExpr(
        "source AS target", "struct(target, n_links, closed) AS onward"
    )
    extended_paths = salted_join(
        paths.filter("NOT closed"), successors, ["target"], "left"
    ).selectExpr(
        "source",
        "nvl(onward.target, target) AS target",
        "n_links + nvl(onward.n_links, 0) AS n_links",
        "nvl(onward.closed, true) AS closed",
    )
    return paths.filter("closed").unionByName(extended_paths)
