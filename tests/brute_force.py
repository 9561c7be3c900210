"""Single-machine reference implementations of loading, tree growth, scoring and metrics, used to verify the jobs."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from spinney.designs import MAJORITY_VOTE
from spinney.operators.bagging import assign_batch_to_bags
from spinney.sources.tables import N_FEATURES, feature_names, table_path


class Node(NamedTuple):
    feature: int | None
    threshold: float | None
    prob: float
    n_rows: int = 0
    n_positive: int = 0


def read_usable_rows(folder, table="train_rows"):
    """Read the usable rows, sorted by ``row_id`` and indexed by rank."""
    df = pd.read_parquet(table_path(folder, table))
    df = df[
        np.trunc(df.label).isin([0, 1]) & np.isfinite(df[feature_names()]).all(axis=1)
    ]
    return df.astype({"label": int}).sort_values("row_id").reset_index(drop=True)


def get_feature_matrix(df):
    return df[feature_names()].to_numpy()


def compute_sample_counts(bagging, row_ids):
    """Return how many times each row is sampled into each bag, indexed by bag and row."""
    sample_counts = np.zeros((bagging.num_models, len(row_ids)), int)
    for assignment in assign_batch_to_bags(
        bagging, pa.record_batch({"row_id": row_ids})
    ):
        sample_counts[assignment.bags - bagging.first_model, assignment.rows] = (
            assignment.copies
        )
    return sample_counts


def bags(df, bagging):
    """Return the rows of each non-empty bag, repeated according to their sample counts."""
    if bagging.is_disjoint:
        bag_dfs = [
            df[offset :: bagging.num_models] for offset in range(bagging.num_models)
        ]
    else:
        bag_dfs = [
            df.loc[df.index.repeat(counts)]
            for counts in compute_sample_counts(bagging, df.row_id.to_numpy())
        ]
    return {bag_id: bag for bag_id, bag in enumerate(bag_dfs) if len(bag)}


def weighted_gini_impurity(n_rows, n_positive):
    return Fraction(2 * int(n_positive) * int(n_rows - n_positive), int(n_rows))


def find_best_split(features, labels, node_size):
    """Return ``(gain, feature, threshold)`` for the best split over all thresholds, or None."""
    n_rows, n_positive = len(labels), labels.sum()
    order = np.argsort(features.T, axis=1)
    values = np.take_along_axis(features.T, order, axis=1)
    n_left = np.arange(1, n_rows)
    pos_left = labels[order].cumsum(axis=1)[:, :-1]
    n_right = n_rows - n_left
    pos_right = n_positive - pos_left
    impurity = (
        pos_left * (n_left - pos_left) / n_left
        + pos_right * (n_right - pos_right) / n_right
    )
    is_valid = (values[:, :-1] < values[:, 1:]) & (
        np.minimum(n_left, n_right) >= node_size
    )
    is_near_best = is_valid & (
        impurity <= impurity[is_valid].min(initial=np.inf) + 1e-9
    )
    splits = []
    for column, i in np.argwhere(is_near_best):
        child_impurity = weighted_gini_impurity(
            n_left[i], pos_left[column, i]
        ) + weighted_gini_impurity(n_right[i], pos_right[column, i])
        splits.append(
            (
                weighted_gini_impurity(n_rows, n_positive) - child_impurity,
                column + 1,
                values[column, i],
            )
        )
    return max(
        (split for split in splits if split[0] > 0),
        key=lambda split: split[0],
        default=None,
    )


def grow_tree(bag, limits, sample_columns=lambda: np.arange(N_FEATURES)):
    """Grow a tree best-first, splitting on columns drawn by ``sample_columns``, and return its nodes by number."""
    features = get_feature_matrix(bag)
    labels = bag.label.to_numpy()
    nodes, splittable_leaves = {}, {}

    def add_leaf(node_no, row_indices):
        nodes[node_no] = Node(
            None,
            None,
            labels[row_indices].mean(),
            len(row_indices),
            labels[row_indices].sum(),
        )
        columns = sample_columns()
        node_size = limits.node_size
        if node_no < 2 ** limits.max_depth and (
            split := find_best_split(
                features[row_indices][:, columns], labels[row_indices], node_size
            )
        ):
            gain, column_no, threshold = split
            splittable_leaves[node_no] = (
                gain,
                columns[column_no - 1] + 1,
                threshold,
                row_indices,
            )

    add_leaf(1, np.arange(len(bag)))
    while splittable_leaves and (len(nodes) + 1) // 2 < limits.max_nodes:
        node_no = max(
            sorted(splittable_leaves), key=lambda leaf: splittable_leaves[leaf][0]
        )
        _, feature, threshold, row_indices = splittable_leaves.pop(node_no)
        nodes[node_no] = nodes[node_no]._replace(feature=feature, threshold=threshold)
        left_mask = features[row_indices, feature - 1] <= threshold
        add_leaf(2 * node_no, row_indices[left_mask])
        add_leaf(2 * node_no + 1, row_indices[~left_mask])
    return nodes


def collect_trees(nodes_df, key_column):
    """Collect a DataFrame of nodes into a dict of trees keyed by ``key_column``."""
    trees = {}
    for row in nodes_df.collect():
        trees.setdefault(row[key_column], {})[row.node_no] = Node(
            *(row[name] for name in Node._fields)
        )
    return trees


def path(nodes, feature_values):
    """Return the node numbers on the decision path of one row."""
    visited = [1]
    while (
        node := nodes[visited[-1]]
    ).feature is not None and node.threshold is not None:
        child = 2 * visited[-1] + int(feature_values[node.feature - 1] > node.threshold)
        if child not in nodes:
            break
        visited.append(child)
    return visited


def probabilities(trees, features):
    """Return the predicted probability of label 1, indexed by tree and row."""

    def predict_subtree(nodes, node_no):
        node = nodes[node_no]
        if node.feature is None or node.threshold is None:
            return np.full(len(features), node.prob)
        child_probs = (
            predict_subtree(nodes, child) if child in nodes else node.prob
            for child in (2 * node_no, 2 * node_no + 1)
        )
        return np.where(features[:, node.feature - 1] <= node.threshold, *child_probs)

    return np.array([predict_subtree(nodes, 1) for nodes in trees])


def total_impurity_decrease(trees):
    def get_impurity(node):
        return weighted_gini_impurity(node.n_rows, node.n_positive)

    return sum(
        get_impurity(nodes[1])
        - sum(get_impurity(node) for node in nodes.values() if node.feature is None)
        for nodes in trees
    )


def compute_pairwise_concordance(scores, labels):
    """For each positive-negative pair, return 1 if the positive scores higher, 0.5 for a tie and 0 otherwise."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2


def auc(scores, labels):
    return compute_pairwise_concordance(scores, labels).mean()


def quality(trees, test_df, aggregation):
    """Return the accuracy and AUC of an ensemble."""
    probs = probabilities(trees, get_feature_matrix(test_df))
    scores = (probs >= 0.5 if aggregation == MAJORITY_VOTE else probs).mean(axis=0)
    return ((scores >= 0.5) == test_df.label).mean(), auc(scores, test_df.label)


def metric_tolerance(test_df):
    """Return the tolerance for comparing a metric with brute-force trees, allowing for binning and sampling noise."""
    return 0.03 + 1.5 / np.sqrt(len(test_df))
