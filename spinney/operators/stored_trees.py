"""Operators on stored node tables: validation, export and per-node row counts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spinney.functions.arrow import Columns, arrow_schema, row_to_columns, to_batch
from spinney.functions.forest import Forest
from spinney.functions.numbers import gini_gain, sum_columns
from spinney.operators.scoring import Ensembles
from spinney.operators.training_set import TrainingSet

TREE_KEY = ["ensemble_id", "model_no"]
NODE_KEY = [*TREE_KEY, "node_no"]

_DEPTH_EXPR = "length(bin(node_no)) - 1"
_RECORD_SCHEMA = (
    "ensemble_id bigint, model_no int, feat array<int>, thr array<double>, "
    "left_child array<int>, right_child array<int>, prob array<double>"
)


def members(nodes: DataFrame) -> DataFrame:
    """Return the trees that have a root, with their zero-based ``position`` in their ensemble."""
    position_expr = (
        "row_number() OVER (PARTITION BY ensemble_id ORDER BY model_no) - 1 AS position"
    )
    return nodes.where("node_no = 1").selectExpr(*TREE_KEY, position_expr)


def build_tree_records(nodes: DataFrame) -> DataFrame:
    """Build one record per rooted tree, with arrays over its reachable nodes and -1 for missing values."""
    schema = arrow_schema(_RECORD_SCHEMA)

    def build_record(tree: pa.Table) -> pa.Table:
        forest = Forest(tree)
        reachable = forest.reachable()
        children = forest.children[reachable]
        has_rule = forest.has_rule[reachable]
        children = np.where(children < 0, -1, np.searchsorted(reachable, children))
        record = {
            **{name: tree[name][0].as_py() for name in TREE_KEY},
            "feat": np.where(has_rule, forest.column[reachable] + 1, -1).tolist(),
            "thr": np.where(has_rule, forest.threshold[reachable], 0.0),
            "left_child": children[:, 0].tolist(),
            "right_child": children[:, 1].tolist(),
            "prob": forest.prob[reachable],
        }
        return pa.Table.from_batches([to_batch(row_to_columns(record), schema)])

    return members(nodes).join(
        nodes.groupBy(*TREE_KEY).applyInArrow(build_record, _RECORD_SCHEMA), TREE_KEY
    )


def audit_trees(nodes: DataFrame) -> DataFrame:
    """Compute ``n_nodes``, ``has_root``, ``n_leaves``, ``depth`` and ``n_broken`` splits for each tree.

    A split is broken if its threshold or a child is missing. All stored nodes are counted, reachable or not.
    """
    child_counts = nodes.groupBy(
        *TREE_KEY, expr("shiftright(node_no, 1) AS node_no")
    ).agg(expr("count(*) AS n_children"))
    return (
        nodes.join(child_counts, NODE_KEY, "left")
        .groupBy(*TREE_KEY)
        .agg(
            expr("count(*) AS n_nodes"),
            expr("bool_or(node_no = 1) AS has_root"),
            expr("count_if(feature IS NULL) AS n_leaves"),
            expr(f"max({_DEPTH_EXPR}) AS depth"),
            expr(
                "count_if(feature IS NOT NULL AND (threshold IS NULL OR NOT n_children <=> 2)) AS n_broken"
            ),
        )
    )


def count_terminal_rows(ensembles: Ensembles, rows: DataFrame) -> DataFrame:
    """Route every row through every tree and return ``n_rows`` and ``n_positive`` per terminal node."""
    return _aggregate_terminal_counts(ensembles, ensembles.spread(rows))


class _RoundRobinForest(Forest):
    """A subset of an ensemble's trees, each with its round-robin position in the full ensemble."""

    def __init__(self, nodes: pa.Table) -> None:
        super().__init__(nodes)
        roots = nodes.filter(nodes["node_no"].to_numpy() == 1).sort_by("model_no")
        self._turns = roots["position"].to_numpy()
        self._n_trees = roots["n_trees"][0].as_py()

    def entering(self, batch: pa.RecordBatch) -> np.ndarray:
        return self._turns[:, None] == batch["row_idx"].to_numpy() % self._n_trees


def dealt_stop_counts(ensembles: Ensembles, data: TrainingSet) -> DataFrame:
    """Like `count_terminal_rows`, but assign rows to each ensemble's trees round-robin, as disjoint bagging does."""
    positions = members(ensembles.models).selectExpr(
        "*", "count(*) OVER (PARTITION BY ensemble_id) AS n_trees"
    )
    round_robin_ensembles = replace(
        ensembles,
        models=ensembles.models.join(positions, TREE_KEY),
        load=_RoundRobinForest,
    )
    return _aggregate_terminal_counts(
        round_robin_ensembles,
        data.numbering.apply(data.rows, "row_idx"),
        _RoundRobinForest.entering,
    )


def _aggregate_terminal_counts(
    ensembles: Ensembles, rows: DataFrame, get_row_mask: Callable | None = None
) -> DataFrame:
    def count_batch(
        forest: Forest, batch: pa.RecordBatch, columns: np.ndarray
    ) -> Columns:
        row_mask = True if get_row_mask is None else get_row_mask(forest, batch)
        n_rows, n_positive = forest.exit_counts(
            columns, batch["label"].to_numpy(), row_mask
        )
        nonzero_idx = np.flatnonzero(n_rows)
        return {
            "model_no": forest.model_no[forest.exits[nonzero_idx]],
            "node_no": forest.node_no[forest.exits[nonzero_idx]],
            "n_rows": n_rows[nonzero_idx],
            "n_positive": n_positive[nonzero_idx],
        }

    schema = "model_no int, node_no bigint, n_rows bigint, n_positive bigint"
    partial_counts = ensembles.scan(rows, count_batch, schema, divisible=True)
    return partial_counts.groupBy(*NODE_KEY).agg(*sum_columns("n_rows", "n_positive"))


def with_visit_counts(nodes: DataFrame, terminal_counts: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``n_positive`` and ``n_stopped``. A row visits its terminal node and all of that node's ancestors."""
    visit_counts = (
        terminal_counts.selectExpr("*", f"explode(sequence(0, {_DEPTH_EXPR})) AS above")
        .groupBy(*TREE_KEY, expr("shiftright(node_no, above) AS node_no"))
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_positive) AS n_positive"),
            expr("sum(IF(above = 0, n_rows, 0)) AS n_stopped"),
        )
    )
    return nodes.join(visit_counts, NODE_KEY, "left").fillna(
        0, ["n_rows", "n_positive", "n_stopped"]
    )


def filter_rooted_trees(nodes: DataFrame) -> DataFrame:
    """Keep only the nodes of trees that have a root."""
    return nodes.join(
        nodes.where("node_no = 1").select(*TREE_KEY), TREE_KEY, "left_semi"
    )


def compute_split_gains(node_counts: DataFrame) -> DataFrame:
    """Return the ``feature`` and Gini ``gain`` of each split with both children, given the output of `with_visit_counts`."""
    is_split_node = "node_no = split_no"
    is_left_child = "node_no - split_no = split_no"
    return (
        node_counts.selectExpr(
            "*", "explode(array(node_no, shiftright(node_no, 1))) AS split_no"
        )
        .groupBy(*TREE_KEY, "split_no")
        .agg(
            expr("count(*) AS n_parts"),
            expr(
                f"max(feature) FILTER (WHERE {is_split_node} AND threshold IS NOT NULL) AS feature"
            ),
            expr(f"max(n_rows) FILTER (WHERE {is_split_node}) AS n_rows"),
            expr(f"max(n_positive) FILTER (WHERE {is_split_node}) AS n_positive"),
            expr(f"max(n_rows) FILTER (WHERE {is_left_child}) AS n_left"),
            expr(f"max(n_positive) FILTER (WHERE {is_left_child}) AS positive_left"),
        )
        .where("n_parts = 3 AND feature IS NOT NULL")
        .select(*TREE_KEY, "split_no", "feature", gini_gain().alias("gain"))
    )
