"""State for growing a tree one level per pass, with the same result as best-first growth.

Best-first growth applies the highest-gain split, one at a time, until it reaches the leaf limit,
which would cost one pass over the data per leaf. Instead, each pass searches the children of every
split currently within the limit. Splits found later can displace earlier ones but never restore
them, so after at most one pass per level the selected splits are exactly the best-first ones.
Multiple `TreeLimits` with the same ``node_size`` can share these passes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from spinney.designs import TreeLimits
from spinney.functions.arrow import Columns
from spinney.functions.gini import gain_terms

ROOT = 1
# Node n has children 2n and 2n + 1, so this is the greatest depth whose node numbers fit in a bigint.
MAX_TREE_DEPTH = 62

NODE_SCHEMA = (
    "node_no bigint, feature int, threshold double, n_rows bigint, n_positive bigint"
)
SPLIT_SCHEMA = f"{NODE_SCHEMA}, n_left bigint, positive_left bigint"
TREE_STATE_SCHEMA = (
    f"splits array<struct<{SPLIT_SCHEMA}>>, pending array<bigint>, done boolean"
)
INITIAL_TREE_STATE = {"splits": [], "pending": [ROOT], "done": False}


class Split(NamedTuple):
    """A node's best split. ``feature`` is 1-based, and rows at or below the threshold go left."""

    node_no: int
    feature: int
    threshold: float
    n_rows: int
    n_positive: int
    n_left: int
    positive_left: int

    @property
    def gain(self) -> float:
        """The Gini gain, computed with a single division of exact integers so that equal gains compare equal."""
        numerator, denominator = gain_terms(
            self.n_rows, self.n_positive, self.n_left, self.positive_left
        )
        return numerator / denominator

    @property
    def children(self) -> tuple[tuple[int, int, int], ...]:
        """The ``(node_no, n_rows, n_positive)`` tuples of the left and right child."""
        return (
            (2 * self.node_no, self.n_left, self.positive_left),
            (
                2 * self.node_no + 1,
                self.n_rows - self.n_left,
                self.n_positive - self.positive_left,
            ),
        )


class GrowingTree:
    """Training state of one bag's tree: the splits found so far and the ``pending`` nodes to search next."""

    def __init__(self, n_rows: int, n_positive: int) -> None:
        self.n_rows = n_rows
        self.n_positive = n_positive
        self.pending = [ROOT]
        self.splits: dict[int, Split] = {}
        self._ranks: dict[int, tuple[float, int, int]] = {}

    @classmethod
    def from_state(cls, state: Mapping) -> GrowingTree:
        """Restore a tree from its bag's ``n_rows`` and ``n_positive`` and the columns of `to_state`."""
        tree = cls(state["n_rows"], state["n_positive"])
        tree.pending = state["pending"]
        tree._record(Split(**split) for split in state["splits"])
        return tree

    def to_state(self) -> dict:
        """Serialize the tree to a dict matching ``TREE_STATE_SCHEMA``."""
        splits = [split._asdict() for split in self.splits.values()]
        return {"splits": splits, "pending": self.pending, "done": not self.pending}

    def _record(self, candidates: Iterable[Split]) -> None:
        """Keep the best split for each node, breaking ties by lowest feature index."""
        for split in candidates:
            rank = (-split.gain, split.node_no, split.feature)
            if rank <= self._ranks.get(split.node_no, rank):
                self.splits[split.node_no], self._ranks[split.node_no] = split, rank

    def smaller_siblings(self) -> list[int]:
        """Return the child with fewer rows for each parent of a pending node, or the root on the first pass."""
        if self.pending == [ROOT]:
            return [ROOT]
        parents = (
            self.splits[node_no]
            for node_no in dict.fromkeys(child // 2 for child in self.pending)
        )
        return [
            2 * split.node_no + (2 * split.n_left > split.n_rows) for split in parents
        ]

    def chosen(self, limits: TreeLimits) -> list[int]:
        """Return the nodes selected for splitting so far, in best-first order, breaking ties by lowest node number."""
        split_nodes = []
        heap = [self._ranks[ROOT]] if ROOT in self._ranks else []
        while heap and len(split_nodes) + 1 < limits.max_nodes:
            node_no = heapq.heappop(heap)[1]
            if node_no.bit_length() > MAX_TREE_DEPTH:
                raise OverflowError(
                    f"a tree would grow below depth {MAX_TREE_DEPTH}, where node numbers end; lower max_depth"
                )
            split_nodes.append(node_no)
            for child in (2 * node_no, 2 * node_no + 1):
                if child.bit_length() <= limits.max_depth and child in self._ranks:
                    heapq.heappush(heap, self._ranks[child])
        return split_nodes

    def extend(
        self, candidates: Iterable[Split], all_limits: Sequence[TreeLimits]
    ) -> None:
        """Record the splits found for the pending nodes and advance to the next level."""
        depth = self.pending[0].bit_length()
        self._record(candidates)
        # Skip the split that reaches the leaf limit, since its children cannot be split further.
        parents = {
            node_no
            for limits in all_limits
            if depth < limits.max_depth
            for node_no in self.chosen(limits)[: limits.max_nodes - 2]
        }
        self.pending = [
            child
            for node_no in self.pending
            if node_no in parents
            for child, n_rows, n_positive in self.splits[node_no].children
            if n_rows >= 2 * all_limits[0].node_size and 0 < n_positive < n_rows
        ]

    def nodes(self, limits: TreeLimits) -> Columns:
        """Return the final tree under ``limits`` as ``NODE_SCHEMA`` columns, with one row per node."""
        selected_splits = {
            node_no: self.splits[node_no] for node_no in self.chosen(limits)
        }
        nodes = [(ROOT, self.n_rows, self.n_positive)]
        nodes += [
            child for split in selected_splits.values() for child in split.children
        ]
        node_numbers, n_rows, n_positive = zip(*nodes, strict=True)
        return {
            "node_no": node_numbers,
            "feature": [
                selected_splits[n].feature if n in selected_splits else None
                for n in node_numbers
            ],
            "threshold": [
                selected_splits[n].threshold if n in selected_splits else None
                for n in node_numbers
            ],
            "n_rows": n_rows,
            "n_positive": n_positive,
        }
