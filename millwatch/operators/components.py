"""Connected components, by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and no component
has to be collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.operators.lookup import salted_left_join
from millwatch.workspace import materialize

# Number of edges a task buffers before compressing them.
_EDGES_PER_BATCH = 500_000


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``edge_list`` must have two columns of non-null ids. Root nodes have no row of their own in the result.
    """
    edges = edge_list.toDF("node", "root")
    edges = materialize(
        edges.mapInPandas(_compress_edge_batches, edges.schema).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def union_components(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the ``left`` and ``right`` index pairs in place; ``root`` maps each index to its component's minimum."""
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (grandparent := root[root])).any():
            root[:] = grandparent


def _compress_edge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each chunk of edges with stars of the same connectivity, reducing the edge count of dense clusters."""
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield _to_star_edges(pd.concat(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pd.concat(buffer))


def _to_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    codes, node_ids = pd.factorize(pd.concat([edges.node, edges.root]), sort=True)
    root = np.arange(len(node_ids))
    union_components(root, *codes.reshape(2, -1))
    return pd.DataFrame({"node": node_ids, "root": node_ids[root]})[
        root != np.arange(len(node_ids))
    ]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to a single root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(*exprs("max(points) = 1 AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect every node to the smallest neighbour of its parent."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(*exprs("min(root) AS least"))
        .withColumnRenamed("node", "root")
    )
    joined = salted_left_join(edges, min_neighbours, "root", row_id="node")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect every node and all of its parents to the smallest of those parents."""
    min_neighbours = edges.groupBy("node").agg(*exprs("min(root) AS least"))
    return (
        edges.join(min_neighbours, "node")
        .selectExpr("IF(root = least, node, root) AS node", "least AS root")
        .distinct()
    )
