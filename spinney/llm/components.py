"""Distributed connected components for large or skewed graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spinney.functions.arrow import Columns, map_batches
from spinney.operators.joins import join_lookup
from spinney.runtime import checkpoint

# The graph is contracted until it has at most this many edges, then solved in a single task.
TASK_EDGES = 1_000_000


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node 0 .. n_nodes - 1 of an in-memory graph with the smallest node ID in its component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) and its ``component``, the smallest reachable node ID.

    Self-loops and edges with a null endpoint are ignored. The result is checkpointed.
    """
    return _compute_components(raw_edges, 0)


def _compute_components(raw_edges: DataFrame, step: int) -> DataFrame:
    edges = checkpoint(
        raw_edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= TASK_EDGES:
        return checkpoint(
            map_batches(
                edges.coalesce(1),
                _resolve_components_locally,
                "node bigint, component bigint",
            )
        )

    # Each node's leader is the node with the lowest hash among itself and its neighbors. Ordering by hash
    # instead of ID shrinks even a chain of sorted IDs by a constant factor at every step.
    neighbors = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    min_hash_expr = f"least(struct(xxhash64(node, {step}), node AS id), struct(xxhash64(other, {step}), other AS id))"
    leaders = checkpoint(
        neighbors.groupBy("node").agg(expr(f"min({min_hash_expr}).id AS leader"))
    )
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges, leaders.withColumnRenamed("node", endpoint), endpoint, salt_by="a, b"
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    leader_labels = _compute_components(edges, step + 1).selectExpr(
        "node AS leader", "component AS label"
    )
    node_labels = join_lookup(
        leaders, leader_labels, "leader", salt_by="node", how="left"
    )
    node_labels = checkpoint(
        node_labels.selectExpr("node", "coalesce(label, leader) AS label")
    )
    component_ids = node_labels.groupBy("label").agg(F.min("node").alias("component"))
    return checkpoint(
        join_lookup(node_labels, component_ids, "label", salt_by="node").select(
            "node", "component"
        )
    )


def _resolve_components_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        yield {
            "node": nodes,
            "component": nodes[
                local_connected_components(len(nodes), *endpoints.reshape(2, -1))
            ],
        }
