"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from askedbefore.execution import materialize, release
from askedbefore.operators.skew import lookup_join


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, where the root is the smallest node in its component.

    ``links`` is an edge list with two integer columns. Edge direction, duplicates, self-loops and edges with a null
    endpoint are ignored. Each round is materialized, so a lost executor costs one round. Minima are aggregated before
    the shuffle and joins on high-degree nodes are salted, so no task holds all the neighbours of a node.
    """
    valid_edges = links.toDF("one", "other").filter(col("one") != col("other"))
    edges = materialize(
        valid_edges.select(
            greatest("one", "other").alias("node"), least("one", "other").alias("root")
        )
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges), keys_like=edges))
        release(previous_edges)
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, "root", "left", spread_by="node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, _min_neighbours(edges), "node", spread_by="root", keys_like=keys_like
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).count() == 0


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges over nodes 0 to ``num_nodes`` - 1 to at most one per node, preserving connectivity.

    Runs locally inside a task.
    """
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    nodes = np.flatnonzero(roots != np.arange(num_nodes))
    return nodes, roots[nodes]
