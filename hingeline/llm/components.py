"""Connected components, computed as per-task spanning forests and merged across the cluster."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from hingeline.llm.frames import salted_join, materialize


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each one's component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` and its `component_id`, given an edge list (`node`, `other`).

    The id is the smallest node in the component, which is itself omitted from the result. Each
    iteration points every node at its grandparent and moves its other edges to its parent (Liu and
    Tarjan, 2019). The edge count never grows, and the number of iterations is logarithmic in the
    component size.
    """
    child = col("child")
    parent = col("parent")
    min_parent = col("lowest")
    edges = _canonicalize_edges(links, col("node"), col("other"), lit(True))
    while not edges.where("changed").isEmpty():
        parents = materialize(
            edges.groupBy("child").agg(F.min("parent").alias("lowest"))
        )
        with_grandparents = salted_join(
            edges, parents.toDF("parent", "above"), ["parent"], "child"
        )
        edges = _canonicalize_edges(
            with_grandparents.join(parents, "child"),
            when(parent == min_parent, child).otherwise(min_parent),
            coalesce("above", parent),
            (parent != min_parent) | isnotnull("above"),
        )
    return edges.select(child.alias("node"), parent.alias("component_id"))


def with_component_ids(points: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `first_id` in each point's connected component.

    Links refer to unique `node` values, so points that only share an id are not merged.
    """
    roots = connected_components(links).toDF("node", "root")
    with_roots = points.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = materialize(with_roots)
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return salted_join(members, component_ids, ["root"], "node").drop("root")


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    keys = greatest(src, dst).alias("child"), least(src, dst).alias("parent")
    return materialize(
        edges.where(src != dst).groupBy(*keys).agg(F.max(changed).alias("changed"))
    )
