"""Training one Gini decision tree per bag, for all bags and tree limits together, one level per pass.

Trees are stored as node tables. The root is node 1; rows whose feature is at or below the threshold go
from node n to node 2n, the others to 2n + 1. A tree does not depend on how its bag is sharded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from spinney.designs import TreeLimits
from spinney.functions.arrow import Columns, row_to_columns
from spinney.functions.chunks import BAG_SCHEMA, BagBlock
from spinney.functions.growth import (
    MAX_TREE_DEPTH,
    NODE_SCHEMA,
    INITIAL_TREE_STATE,
    TREE_STATE_SCHEMA,
    GrowingTree,
    Split,
)
from spinney.functions.lookups import array_literal
from spinney.functions.node_rows import (
    BinnedRows,
    NodeRows,
    splits_at_edges,
    derive_sibling_histograms,
)
from spinney.operators.binning import DEFAULT_BINS, binned
from spinney.operators.learners import (
    MemberSpec,
    MemberLookup,
    TrainingSpec,
    build_member_lookup,
    pack_bags,
)
from spinney.operators.packing import pack_preassigned_bags
from spinney.operators.passes import Bags, State, FitStep, map_states, repeat_until_done
from spinney.operators.scoring import NODE_BYTES, Ensembles
from spinney.operators.splits import NARROWING_BINS, search_shards
from spinney.operators.training_set import TrainingSet
from spinney.runtime import BROADCAST_BYTES, checkpoint, get_size_setting

_TREE_SCHEMA = f"ensemble_id bigint, model_no int, {NODE_SCHEMA}"

# Finds splits of a tree's pending nodes that leave at least the given number of rows in each child.
SplitSearch = Callable[[int], Iterable[Split]]


def fit_trees(
    data: TrainingSet,
    trainings: Sequence[TrainingSpec],
    bins: int | np.ndarray = DEFAULT_BINS,
) -> Ensembles:
    """Fit best-first trees that split at bin edges (the default learner). ``bins`` is a bin count or explicit edges."""
    trainings = _split_by_node_size(trainings)
    edges, rows = (
        data.binned(bins) if np.isscalar(bins) else (bins, binned(data.rows, bins))
    )
    bags = pack_bags(data, trainings, rows, np.min_scalar_type(edges.shape[1]))
    nodes = _grow_binned_trees(
        bags, build_member_lookup(trainings), bins=edges.shape[1] + 1
    )
    nodes = nodes.withColumn("edges", array_literal(edges.tolist(), "array<double>"))
    nodes = nodes.withColumn(
        "threshold", expr("edges[feature - 1][int(threshold)]")
    ).drop("edges")
    return _build_ensembles(nodes, trainings)


def fit_exact_trees(
    data: TrainingSet, trainings: Sequence[TrainingSpec], slack: float = 0
) -> Ensembles:
    """Fit best-first trees that may split at any feature value in a node.

    A split's gain per row may be up to ``slack`` below the best, which skips most of the search in large bags.
    """
    trainings = _split_by_node_size(trainings)
    bags = pack_bags(data, trainings, data.rows)
    return _build_ensembles(
        _grow_unbinned_trees(bags, build_member_lookup(trainings), data, slack),
        trainings,
    )


def fit_independent_trees(
    data: TrainingSet, rows: DataFrame, limits: TreeLimits, bag_sizes: DataFrame
) -> DataFrame:
    """Fit one tree per ``bag`` and return the nodes. Splits are exact, so no tree depends on another bag's rows.

    ``rows`` is a subset of ``data`` with each row's bag size in ``bag_rows``; ``bag_sizes`` lists that size once per bag.
    """
    bags = pack_preassigned_bags(rows, bag_sizes, data.n_features)
    nodes = _grow_unbinned_trees(bags, lambda bag: [MemberSpec(bag, 0, limits)], data)
    return nodes.withColumnRenamed("ensemble_id", "bag").drop("model_no")


def count_training_samples(ensembles: Ensembles) -> dict[int, tuple[int, int]]:
    """Return the total and positive sample counts over all leaves of each tree ensemble, including repeated rows."""
    totals = (
        ensembles.models.where("feature IS NULL")
        .groupBy("ensemble_id")
        .sum("n_rows", "n_positive")
    )
    return defaultdict(
        lambda: (0, 0),
        {ensemble_id: tuple(counts) for ensemble_id, *counts in totals.collect()},
    )


def _grow_unbinned_trees(
    bags: Bags, get_members: MemberLookup, data: TrainingSet, slack: float = 0
) -> DataFrame:
    """Grow trees on unbinned bags. The bin edges of ``data`` are only used to narrow the split search in sharded bags."""

    def get_node_size(bag: int) -> int:
        return _get_tree_limits(get_members, bag)[0].node_size

    def build_search(block: BagBlock, tree: GrowingTree) -> SplitSearch:
        return NodeRows(block, tree).splits_at_values

    def apply_splits(state: State) -> Iterator[Columns]:
        tree = GrowingTree.from_state(state)
        tree.extend(
            (Split(**split) for split in state["found"] or []),
            _get_tree_limits(get_members, state["bag"]),
        )
        yield row_to_columns({**state, **tree.to_state()})

    def grow_level(
        sharded_bags: Bags, edges: np.ndarray, trees: DataFrame
    ) -> DataFrame:
        splits = search_shards(sharded_bags, trees, get_node_size, edges, slack=slack)
        splits_by_bag = splits.groupBy("bag").agg(
            collect_list(struct(*Split._fields)).alias("found")
        )
        return map_states(
            trees.join(splits_by_bag, "bag", "left"),
            apply_splits,
            f"{BAG_SCHEMA}, {TREE_STATE_SCHEMA}",
        )

    def grow_sharded(sharded_bags: Bags) -> DataFrame:
        initial_states = sharded_bags.start(INITIAL_TREE_STATE, TREE_STATE_SCHEMA)
        return repeat_until_done(
            initial_states,
            partial(grow_level, sharded_bags, data.edges(NARROWING_BINS)),
        )

    return _grow(bags, get_members, build_search, grow_sharded)


def _grow(
    bags: Bags,
    get_members: MemberLookup,
    build_search: Callable[[BagBlock, GrowingTree], SplitSearch],
    grow_sharded: Callable[[Bags], DataFrame],
) -> DataFrame:
    """Grow trees level by level, using ``build_search`` for bags that fit in one task and ``grow_sharded`` for the rest."""

    def emit_nodes(bag: int, tree: GrowingTree) -> Iterator[Columns]:
        for ensemble_id, model_no, limits in get_members(bag):
            yield {
                "ensemble_id": ensemble_id,
                "model_no": model_no,
                **tree.nodes(limits),
            }

    def fit_in_task(state: State, block: BagBlock) -> Iterator[Columns]:
        limits = _get_tree_limits(get_members, state["bag"])
        tree = GrowingTree(state["n_rows"], state["n_positive"])
        find_splits = build_search(block, tree)
        while tree.pending:
            tree.extend(find_splits(limits[0].node_size), limits)
        return emit_nodes(state["bag"], tree)

    def fit_sharded(sharded_bags: Bags) -> DataFrame:
        states = grow_sharded(sharded_bags)
        return map_states(
            states,
            lambda state: emit_nodes(state["bag"], GrowingTree.from_state(state)),
            _TREE_SCHEMA,
        )

    return bags.fit(fit_in_task, fit_sharded, _TREE_SCHEMA).selectExpr(
        "*", "n_positive / n_rows AS prob"
    )


def _grow_binned_trees(bags: Bags, get_members: MemberLookup, bins: int) -> DataFrame:
    """Grow trees on binned bags. Thresholds are returned as bin edge indices."""

    def build_search(block: BagBlock, tree: GrowingTree) -> SplitSearch:
        return BinnedRows(block, tree, block.columns, bins).splits_at_edges

    def compute_histogram(state: State, block: BagBlock) -> np.ndarray:
        tree = GrowingTree.from_state(state)
        return BinnedRows(block, tree, block.columns, bins).histogram(
            tree.smaller_siblings()
        )

    def update_state(state: State, counts: np.ndarray) -> State:
        tree = GrowingTree.from_state(state)
        limits = _get_tree_limits(get_members, state["bag"])
        parent_histogram = np.frombuffer(state["histogram"]).reshape(
            2, len(state["parents"]), *counts.shape[2:]
        )
        histogram = derive_sibling_histograms(
            tree, counts, state["parents"], parent_histogram
        )
        tree.extend(
            splits_at_edges(tree.pending, histogram, limits[0].node_size), limits
        )
        return {
            **tree.to_state(),
            "parents": state["pending"],
            "histogram": histogram.tobytes(),
        }

    initial_state = {**INITIAL_TREE_STATE, "parents": [], "histogram": b""}
    level_step = FitStep(
        f"{TREE_STATE_SCHEMA}, parents array<bigint>, histogram binary",
        compute_histogram,
        update_state,
        ("histogram",),
    )
    return _grow(
        bags,
        get_members,
        build_search,
        lambda sharded_bags: sharded_bags.converge(initial_state, level_step),
    )


def _get_tree_limits(get_members: MemberLookup, bag: int) -> list[TreeLimits]:
    return [member.settings for member in get_members(bag)]


def _split_by_node_size(trainings: Sequence[TrainingSpec]) -> list[TrainingSpec]:
    """Split training specs by ``node_size``, since only trees with the same value can share a split search."""
    return [
        TrainingSpec(
            bagging,
            {
                key: limits
                for key, limits in ensembles.items()
                if limits.node_size == node_size
            },
        )
        for bagging, ensembles in trainings
        for node_size in sorted({limits.node_size for limits in ensembles.values()})
    ]


def _build_ensembles(nodes: DataFrame, trainings: Sequence[TrainingSpec]) -> Ensembles:
    """Bound the model size from the tree limits; if that exceeds the broadcast limit, checkpoint and count the nodes."""
    max_nodes = sum(
        bagging.num_models
        * 2
        * min(limits.max_nodes, 1 << min(limits.max_depth, MAX_TREE_DEPTH))
        for bagging, ensembles in trainings
        for limits in ensembles.values()
    )
    if max_nodes * NODE_BYTES > get_size_setting(nodes.sparkSession, BROADCAST_BYTES):
        nodes = checkpoint(nodes)
        max_nodes = nodes.count()
    return Ensembles(nodes, max_nodes * NODE_BYTES)
