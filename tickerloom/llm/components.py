"""Distributed connected components that never require a whole component to fit in one task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit

from tickerloom.llm.hot_keys import salted_join
from tickerloom.llm.tasks import map_batches
from tickerloom.runtime import materialize


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node in its component, for every non-root node in ``edges``.

    ``edges`` has the long columns ``node`` and ``neighbour``, where ``neighbour`` is the smaller endpoint. Each
    iteration partitions the edges by their larger endpoint, and each task replaces its edges with edges to the smallest
    locally reachable node. Pointer jumping then redirects each edge to its parent's parent. A node gets at most one
    edge per task, so even the root of a huge component is a hot key only in the join, which is salted. Every iteration
    is materialized to shared scratch storage.
    """
    edges = materialize(
        edges.select("node", "neighbour", lit(True).alias("moved")), "links"
    )
    num_edges = edges.count()
    while True:
        partitioned = edges.repartition(
            max(math.ceil(num_edges / links_per_task), 1), "node"
        )
        merged = map_batches(
            partitioned,
            _link_to_local_roots,
            "node long, neighbour long, at_home boolean, moved boolean",
        )
        merged = materialize(merged, "components")
        num_edges, changed = merged.agg(count("*"), bool_or("moved")).first()
        if not changed:
            return merged.select("node", col("neighbour").alias("root"))
        parents = merged.filter("at_home").select(
            col("node").alias("neighbour"), col("neighbour").alias("beyond")
        )
        edges = salted_join(
            merged, parents, ["neighbour"], spread_by=["node"], how="left"
        ).selectExpr(
            "node",
            "coalesce(beyond, neighbour) AS neighbour",
            "beyond IS NOT NULL OR NOT at_home AS moved",
        )


def compute_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(num_nodes)``, given undirected ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield an edge from each non-root node to its root within this partition.

    ``at_home`` flags the one edge emitted for a node by the partition that holds its outgoing edges. If no input edge
    has ``moved`` set, each node had only that edge and its parent had none, so every tree is a star.
    """
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["neighbour"].to_numpy()], return_inverse=True
    )
    roots = compute_local_components(len(nodes), *endpoints)
    is_local = np.bincount(endpoints[0], minlength=len(nodes)) > 0
    is_leaf = roots != np.arange(len(nodes))
    yield nodes[is_leaf], nodes[roots[is_leaf]], is_local[is_leaf], np.full(
        is_leaf.sum(), edges["moved"].to_numpy().any()
    )
