"""Graph operators that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import checkpoint

# Number of Arrow batches a task holds in memory at once: 300,000 edges by default.
_BATCHES_PER_CHUNK = 30


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges to their roots; return ``(node, parent, root, depth)``.

    The input must be acyclic, with one row per node and a null parent for roots. Each iteration
    replaces a node's ancestor with that ancestor's ancestor (pointer jumping), which doubles the
    distance covered.
    """
    paths = checkpoint(
        edges.selectExpr(
            "node",
            "parent",
            "coalesce(parent, node) AS root",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS done",
        )
    )
    while not (unresolved := paths.where("NOT done")).isEmpty():
        ancestors = paths.selectExpr(
            "node AS root", "struct(root, depth, done) AS above"
        )
        extended_paths = lookup_join(
            unresolved, ancestors, ["root"], "left"
        ).selectExpr(
            "node",
            "parent",
            "coalesce(above.root, root) AS root",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.done, true) AS done",
        )
        paths = checkpoint(paths.where("done").unionByName(extended_paths))
    return paths.drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``(a, b)`` edges; return ``(node, component)``.

    A component is identified by its minimum node, which has no output row. The algorithm alternates
    large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). Each step is an aggregation and a join, so no adjacency list is ever collected
    in one task, and the number of edges never grows.
    """
    parent_edges = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        parent_edges = checkpoint(
            parent_edges.distinct().mapInPandas(_compress_paths, parent_edges.schema)
        )
        if _is_star_forest(parent_edges):
            return parent_edges.withColumnRenamed("parent", "component")
        parent_edges = _small_star(_large_star(parent_edges))


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find components in memory; return edges from each non-root node to its minimum node."""
    codes, nodes = pd.factorize(np.concatenate([src, dst]), sort=True)
    endpoints = codes.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(parent) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its parent's minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other parents, to its minimum parent."""
    joined = lookup_join(edges, _min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("bool_or(has_parent) AND count(*) > 1 AS busy")
    )
    return node_flags.where("busy").isEmpty()


def _compress_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Connect each node to the minimum node reachable in its chunk, to save global iterations."""
    for edges in map(pd.concat, batched(batches, _BATCHES_PER_CHUNK)):
        nodes, parents = local_components(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pd.DataFrame({"node": nodes, "parent": parents})
