"""Vectorized traversal of an ensemble's trees for a batch of rows.

Row sets are stored as bitmasks, so one machine word routes 64 rows through a split. Split rules shared
by several trees are evaluated once. The input ``columns`` is a matrix of shape (n_features, n_rows).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _pack_bitmasks(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


class Forest:
    """The trees of one ensemble as flat arrays, sorted by ``model_no`` and ``node_no``.

    Trees without a root (node 1) are ignored. Traversal stops at a node that is missing its feature,
    its threshold or the child the row would move to. ``exits`` holds the node index of each such exit.
    """

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by([("model_no", "ascending"), ("node_no", "ascending")])
        self.model_no = nodes["model_no"].to_numpy()
        self.node_no = nodes["node_no"].to_numpy()
        self.prob = nodes["prob"].to_numpy()
        self.column = nodes["feature"].fill_null(1).to_numpy() - 1
        self.threshold = nodes["threshold"].fill_null(0.0).to_numpy()
        self.has_rule = (
            nodes["feature"].is_valid().to_numpy()
            & nodes["threshold"].is_valid().to_numpy()
        )
        self.roots = np.flatnonzero(self.node_no == 1)
        self.members = self.model_no[self.roots]
        self.children = self._link_children()
        self._thresholds, node_rule_ids = self._number_rules()
        self._levels, self.exits = self._lay_out_levels(node_rule_ids)

    def _link_children(self) -> np.ndarray:
        """Return each node's left and right child indices, or -1 if the child or the split rule is missing."""
        children = np.full((len(self.node_no), 2), -1)
        for root, stop in zip(
            self.roots,
            np.searchsorted(self.model_no, self.members, "right"),
            strict=True,
        ):
            node_numbers = self.node_no[root:stop]
            parents = root + np.searchsorted(node_numbers, node_numbers // 2)
            child_offsets = np.flatnonzero(
                (self.node_no[parents] == node_numbers // 2) & self.has_rule[parents]
            )
            children[parents[child_offsets], node_numbers[child_offsets] % 2] = (
                root + child_offsets
            )
        return children

    def _number_rules(self) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """Deduplicate split rules, returning the distinct thresholds per column and each node's global rule id."""
        thresholds = {}
        node_rule_ids = np.zeros(len(self.node_no), np.intp)
        for column in np.unique(self.column):
            split_nodes = np.flatnonzero(self.has_rule & (self.column == column))
            unique_thresholds, inverse = np.unique(
                self.threshold[split_nodes], return_inverse=True
            )
            node_rule_ids[split_nodes] = sum(map(len, thresholds.values())) + inverse
            thresholds[column] = unique_thresholds[:, None]
        return thresholds, node_rule_ids

    def _lay_out_levels(
        self, node_rule_ids: np.ndarray
    ) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Return the split mask and rule ids for each depth, and the node index of every exit."""
        levels, exits = [], [self.roots[:0]]
        nodes = self.roots
        is_split = self.has_rule[self.roots]
        while len(nodes):
            split_nodes = nodes[is_split]
            levels.append((is_split, node_rule_ids[split_nodes]))
            exits.append(nodes[~is_split])
            children = self.children[split_nodes].T.ravel()
            nodes = np.where(children >= 0, children, np.tile(split_nodes, 2))
            is_split = (children >= 0) & self.has_rule[nodes]
        return levels, np.concatenate(exits)

    def _route(
        self, columns: np.ndarray, row_mask: np.ndarray | bool = True
    ) -> np.ndarray:
        """Return a bitmask of the rows that reach each of the ``exits``."""
        goes_left = np.concatenate(
            [
                _pack_bitmasks(columns[i] <= values)
                for i, values in self._thresholds.items()
            ]
        )
        masks = _pack_bitmasks(np.full((len(self.roots), columns.shape[1]), row_mask))
        exit_masks = []
        for is_split, rule_ids in self._levels:
            exit_masks.append(masks[~is_split])
            split_masks = masks[is_split]
            left_masks = split_masks & goes_left[rule_ids]
            masks = np.concatenate([left_masks, split_masks ^ left_masks])
        return np.concatenate(exit_masks)

    def exit_counts(
        self,
        columns: np.ndarray,
        labels: np.ndarray,
        row_mask: np.ndarray | bool = True,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count rows and positives per exit. ``row_mask``, indexed by tree and row, selects each tree's input."""
        masks = self._route(columns, row_mask)
        return np.bitwise_count(masks).sum(axis=1), np.bitwise_count(
            masks & _pack_bitmasks(labels == 1)
        ).sum(axis=1)

    def probabilities(self, columns: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 as a matrix of shape (n_trees, n_rows).

        Exits are numbered within each tree, and each row's exit id is reconstructed one bit at a time.
        """
        masks = self._route(columns)
        exit_order = np.argsort(self.exits, kind="stable")
        trees = np.searchsorted(self.roots, self.exits[exit_order], "right") - 1
        first_exits = np.flatnonzero(np.diff(trees, prepend=-1))
        exit_ids = np.arange(len(trees)) - first_exits[trees]
        row_exit_ids = np.zeros(
            (len(self.roots), columns.shape[1]), np.min_scalar_type(exit_ids.max())
        )
        for bit in range(int(exit_ids.max()).bit_length()):
            exits_with_bit = np.flatnonzero(exit_ids >> bit & 1)
            starts = np.flatnonzero(np.diff(trees[exits_with_bit], prepend=-1))
            union_masks = np.bitwise_or.reduceat(
                masks[exit_order[exits_with_bit]], starts
            )
            flags = np.unpackbits(
                union_masks.view(np.uint8),
                axis=1,
                count=columns.shape[1],
                bitorder="little",
            )
            row_exit_ids[
                trees[exits_with_bit[starts]]
            ] += flags * row_exit_ids.dtype.type(1 << bit)
        probs = np.empty(row_exit_ids.shape)
        for tree, exit_probs in enumerate(
            np.split(self.prob[self.exits[exit_order]], first_exits[1:])
        ):
            probs[tree] = exit_probs.take(row_exit_ids[tree])
        return probs

    def reachable(self) -> np.ndarray:
        """Return the indices of all nodes reachable from a root, in ascending order."""
        levels = [self.roots]
        while len(levels[-1]):
            children = self.children[levels[-1]].ravel()
            levels.append(children[children >= 0])
        return np.sort(np.concatenate(levels))
