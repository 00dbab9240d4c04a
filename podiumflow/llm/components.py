"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from podiumflow.operators.joins import hot_keys_for_join, salted_join
from podiumflow.workspace import IterationMaterializer


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its component's smallest node, `root`.

    Every node takes its smallest neighbour as parent. Each iteration shortcuts parent edges to the
    grandparent and relinks all other edges to the parents of their endpoints (Liu and Tarjan,
    2019). The edge count never grows, path lengths halve, and iteration stops when every component
    is a star.
    """
    edge_materializer = IterationMaterializer("links")
    parent_materializer = IterationMaterializer("parents")
    edges = edge_materializer.store(
        _canonicalize_edges(input_edges.selectExpr("a", "b", "true AS moved"))
    )
    while not edges.filter("moved").isEmpty():
        parents = parent_materializer.store(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        edges = edge_materializer.store(
            _canonicalize_edges(_relink_to_parents(edges, parents))
        )
    return edges.selectExpr("high AS node", "low AS root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .groupBy(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .agg(F.max("moved").alias("moved"))
    )


def _relink_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    low_parents = parents.toDF("low", "low_parent")
    hot_keys = hot_keys_for_join(edges, low_parents, ["low"])
    edges_with_parent = salted_join(edges, parents, ["high"])
    return salted_join(
        edges_with_parent, low_parents, ["low"], "left", hot=hot_keys
    ).selectExpr(
        "IF(low = parent, high, parent) AS a",
        "nvl(low_parent, low) AS b",
        "low != parent OR low_parent IS NOT NULL AS moved",
    )
