"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Distinct vectors are hash-partitioned into shards, and each shard is indexed once. Each pair of shards is
then searched in a task, where each queries the other's index with a beam that is widened until it passes
a recall audit against brute force. A match is lost only if both directions miss it.

A beam cannot hold a large group of near-duplicates. Close neighbours in a graph are therefore grouped
into *clusters*, and when a query hits a cluster, its own cluster is verified against every member.
Tasks return match counts and a spanning forest, never the matching pairs.

Shard pairs are searched in *rounds* of a few partners per shard. Each round is aggregated to one row per
matched vector and its shuffle files are released before the next starts, so disk use stays a fixed
multiple of the input, and losing an executor only requires recomputing part of one round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, explode, expr, lit

from spinney.functions.arrow import arrow_schema, as_matrix
from spinney.llm.arrays import Groups, expand_ranges, sizes_to_offsets, run_offsets
from spinney.llm.components import connected_components, local_connected_components
from spinney.llm.hnsw import DEGREE, Graph, layer_sizes
from spinney.operators.joins import join_lookup
from spinney.runtime import (
    MAX_TASKS,
    checkpoint,
    session_settings,
    get_size_setting,
    compute_task_count,
)

_MIN_SHARDS = 4
# Each round pairs a shard with this many shards on either side in the ring, or more if cores would be idle.
_DISTANCES_PER_ROUND = 2
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_INITIAL_BEAM_WIDTH = 8
_AUDIT_QUERIES = 512
_COSINES_PER_BATCH = 1 << 20
# Angular radius for clustering and search candidates, as a multiple of the match threshold's angle.
_REACH = 1.5
_MATCHES_SCHEMA = "node bigint, n_links bigint, root bigint, beam int, recall double"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    shard_values: int = 1 << 22,
) -> DataFrame:
    """Match vectors whose double-precision cosine similarity is at least ``threshold``, and group them.

    Reads ``vec_id`` and ``embedding``. Every vector is indexed and queried against every shard. ``recall``
    is the audit target for each direction of each search. ``shard_values`` bounds the number of vector
    elements per shard, each of which needs about 60 bytes of task memory. Cost grows with vectors times
    shards, so make shards as large as task memory allows. For each row, returns ``vec_id``, ``n_links``
    (the number of other rows matched directly), ``component_id`` (the smallest id in its connected
    component), ``kept`` (whether that id is its own) and ``audited_recall`` (the lowest audited recall
    among the searches that found its matches, or null).

    A vector that is null, empty or zero, or has a null or non-finite element, has no matches. Neither
    does a row without an id, whose component is null. Vectors of different lengths never match.
    Duplicate rows are all returned and match each other. Empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1 and shard_values > 0):
        raise ValueError(
            "threshold and recall must be above 0 and at most 1, and shard_values positive"
        )
    is_valid = (
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) "
        "AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    )
    hashed = vectors.selectExpr(
        "bigint(vec_id)",
        "embedding",
        f"if({is_valid}, unhex(sha2(string(embedding), 256)), NULL) AS digest",
    )
    distinct = checkpoint(
        hashed.where(is_valid)
        .groupBy("digest")
        .agg(
            expr("min(vec_id) AS node"),
            expr("count(*) AS copies"),
            expr("first(embedding) AS embedding"),
        )
    )
    totals = vectors.sparkSession.createDataFrame(
        [], "node bigint, found bigint, audited_recall double"
    ).limit(0)
    components = totals.selectExpr("node", "node AS component")
    for matches in _search_all_shards(
        distinct.drop("digest"), _ShardPairSearch(threshold, recall), shard_values
    ):
        components = connected_components(
            matches.selectExpr("node AS a", "root AS b").union(components)
        )
        by_node = totals.union(matches.select("node", "n_links", "recall")).groupBy(
            "node"
        )
        totals = checkpoint(
            by_node.agg(
                expr("sum(found) AS found"),
                expr("min(audited_recall) AS audited_recall"),
            )
        )
    duplicates = (
        distinct.drop("embedding")
        .join(totals.join(components, "node", "left"), "node", "left")
        .withColumn("n_links", expr("copies - 1 + coalesce(found, 0)"))
        .selectExpr(
            "digest", "n_links", "coalesce(component, node) AS root", "audited_recall"
        )
        .where("n_links > 0")
    )
    return join_lookup(
        hashed.drop("embedding"),
        checkpoint(duplicates),
        "digest",
        salt_by="vec_id",
        how="left",
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "vec_id <=> coalesce(root, vec_id) AS kept",
        "audited_recall",
    )


def _search_all_shards(
    nodes: DataFrame, search: _ShardPairSearch, shard_values: int
) -> Iterator[DataFrame]:
    """Index each shard, search all shard pairs, and yield each round's matched nodes as `_MATCHES_SCHEMA` rows."""
    n_values = nodes.agg(F.sum(F.size("embedding") + DEGREE)).first()[0] or 0
    n_shards = max(_MIN_SHARDS, math.ceil(n_values / shard_values))
    max_tasks = get_size_setting(nodes.sparkSession, MAX_TASKS)
    sharded = nodes.selectExpr(
        "*",
        "size(embedding) AS width",
        "xxhash64(node) AS lot",
        f"int(pmod(hash(node), {n_shards})) AS shard",
    )
    index_template = sharded.withColumn("place", lit(0)).withColumn(
        "neighbours", lit(None).cast("array<int>")
    )
    indexed = (
        sharded.repartitionById(min(n_shards, max_tasks), "shard")
        .groupBy("shard", "width")
        .applyInArrow(_build_shard_index, index_template.schema)
    )
    distances_per_round = max(
        _DISTANCES_PER_ROUND,
        math.ceil(compute_task_count(nodes.sparkSession) / n_shards),
    )
    rounds = schedule_ring_rounds(n_shards, distances_per_round)
    if len(rounds) > 1:
        indexed = checkpoint(indexed)
    for offsets in rounds:
        with session_settings(nodes.sparkSession, _SHUFFLE_CLEANUP_CONF):
            matches = checkpoint(
                _search_shard_pairs(indexed.drop("lot"), search, n_shards, offsets)
            )
        yield matches


def schedule_ring_rounds(n_shards: int, distances_per_round: int) -> list[list[int]]:
    """Return the ring offsets from a shard to its partner shards for each round.

    An offset and its inverse share a round. Offsets of zero and half the ring are their own inverses.
    """
    offsets = sorted(
        range(n_shards), key=lambda offset: min(offset, n_shards - offset) or n_shards
    )
    return [
        offsets[start : start + 2 * distances_per_round]
        for start in range(0, n_shards, 2 * distances_per_round)
    ]


def _search_shard_pairs(
    indexed: DataFrame, search: _ShardPairSearch, n_shards: int, offsets: list[int]
) -> DataFrame:
    """Return one round's `_MATCHES_SCHEMA` rows. Shard pairs are keyed by ring distance and starting shard."""
    distances = sorted({min(offset, n_shards - offset) for offset in offsets})
    n_tasks = min(
        n_shards * len(distances), get_size_setting(indexed.sparkSession, MAX_TASKS)
    )
    distance_idx = (
        array_position(lit(distances), expr(f"least(step, {n_shards} - step)")) - 1
    )
    start_shard = f"CASE sign(2 * step - {n_shards}) WHEN -1 THEN shard WHEN 1 THEN met ELSE least(shard, met) END"
    schema = arrow_schema(_MATCHES_SCHEMA)
    return (
        indexed.withColumn("step", explode(lit(offsets)))
        .withColumn("met", expr(f"(shard + step) % {n_shards}"))
        .withColumn("meeting", distance_idx * n_shards + expr(start_shard))
        .withColumn("task", expr(f"int(meeting % {n_tasks})"))
        .drop("step")
        .repartitionById(n_tasks, "task")
        .groupBy("task", "meeting", "width")
        .applyInArrow(lambda rows: pa.table(search.meet(rows), schema), _MATCHES_SCHEMA)
    )


def _unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    vectors = as_matrix(column).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return _l2_normalise(vectors)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def _build_shard_index(rows: pa.Table) -> pa.Table:
    """Build a shard's HNSW graph and append each row's node index and its neighbours, concatenated by layer."""
    rows = rows.sort_by("lot")
    layers = Graph.build(_unit_vectors(rows["embedding"]).astype(np.float32)).layers
    node_idx = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency = np.concatenate(layers)[np.argsort(node_idx, kind="stable")].ravel()
    neighbours = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(node_idx) * DEGREE), adjacency
    )
    return rows.append_column(
        "place", pa.array(range(len(rows)), pa.int32())
    ).append_column("neighbours", neighbours)


class _Shard:
    """An indexed shard loaded into task memory, with its HNSW graph and clusters (``pockets``)."""

    def __init__(self, rows: pa.Table, candidate_threshold: float) -> None:
        rows = rows.sort_by("place")
        self.nodes = rows["node"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.vectors = _unit_vectors(rows["embedding"])
        adjacency = np.asarray(pc.list_flatten(rows["neighbours"])).reshape(-1, DEGREE)
        node_offsets = sizes_to_offsets(
            pc.list_value_length(rows["neighbours"]).to_numpy() // DEGREE
        )
        layers = [
            adjacency[node_offsets[:size] + level]
            for level, size in enumerate(layer_sizes(len(rows)))
        ]
        self.graph = Graph(self.vectors.astype(np.float32), layers)
        vectors_f32 = self.graph.vectors
        cosines = np.stack(
            [
                np.einsum("ij,ij->i", vectors_f32, vectors_f32[column])
                for column in layers[0].T
            ],
            axis=1,
        )
        sources, slots = np.nonzero((cosines >= candidate_threshold) & (layers[0] >= 0))
        self.pockets = Groups.by(
            local_connected_components(len(rows), sources, layers[0][sources, slots])
        )
        self.pocket_of = self.pockets.numbers()

    def members(self, cluster_ids: np.ndarray) -> np.ndarray:
        starts = self.pockets.offsets[cluster_ids]
        return self.pockets.order[
            expand_ranges(starts, self.pockets.offsets[cluster_ids + 1] - starts)
        ]


@dataclass(frozen=True)
class _ShardPairSearch:
    """Similarity search between a pair of shards."""

    threshold: float
    recall: float

    @property
    def _reach(self) -> float:
        """The minimum cosine similarity for a candidate, less a margin for float32 rounding."""
        return math.cos(_REACH * math.acos(self.threshold)) - 1e-5

    def meet(self, rows: pa.Table) -> list:
        """Search a shard pair, or one shard against itself, and return the `_MATCHES_SCHEMA` columns."""
        shard_ids = rows["shard"].to_numpy()
        shards = [
            _Shard(rows.filter(shard_ids == shard_id), self._reach)
            for shard_id in np.unique(shard_ids)
        ]
        left, right = shards[0], shards[-1]
        if left is right and rows["met"][0].as_py() != shard_ids[0]:
            return [[]] * 5
        src, dst, beam_width, recall = self._touching_pockets(left, right)
        if left is right:
            self_pairs, src, dst = (
                np.flatnonzero(left.pockets.sizes > 1),
                src[src != dst],
                dst[src != dst],
            )
            src, dst = np.concatenate([self_pairs, src, dst]), np.concatenate(
                [self_pairs, dst, src]
            )
        else:
            reverse_dst, reverse_src, reverse_beam_width, reverse_recall = (
                self._touching_pockets(right, left)
            )
            src = np.append(src, reverse_src)
            dst = np.append(dst, reverse_dst)
            beam_width = max(beam_width, reverse_beam_width)
            recall = min(recall, reverse_recall)

        nodes = np.concatenate([shard.nodes for shard in shards])
        right_offset = len(nodes) - len(right.nodes)
        n_links = np.zeros(len(nodes), np.int64)
        forest = [np.zeros((2, 0), np.int64)]
        for left_idx, right_idx, is_match in self._verified(left, right, src, dst):
            n_links[left_idx] += is_match @ right.copies[right_idx]
            if left is not right:
                n_links[right_idx + right_offset] += left.copies[left_idx] @ is_match
            batch_nodes, (match_rows, match_cols) = np.append(
                left_idx, right_idx + right_offset
            ), np.nonzero(is_match)
            roots = batch_nodes[
                local_connected_components(
                    len(batch_nodes), match_rows, match_cols + len(left_idx)
                )
            ]
            forest.append(np.stack([batch_nodes, roots])[:, batch_nodes != roots])
        roots = local_connected_components(len(nodes), *np.hstack(forest))
        matched = np.flatnonzero(n_links)
        return [
            nodes[matched],
            n_links[matched],
            nodes[roots[matched]],
            [beam_width] * len(matched),
            [recall] * len(matched),
        ]

    def _touching_pockets(
        self, query_shard: _Shard, index_shard: _Shard
    ) -> tuple[np.ndarray, np.ndarray, int, float]:
        """Return candidate pairs as query and hit cluster ids, plus the audited beam width and measured recall.

        Falls back to a brute-force scan if the audit still fails once the beam is as wide as the shard.
        """
        beam_width = _INITIAL_BEAM_WIDTH
        audit = _RecallAudit(query_shard, index_shard, self.threshold, self._reach)
        while (recall := audit.recall(beam_width)) < self.recall and beam_width < len(
            index_shard.nodes
        ):
            beam_width *= 2
        pairs = [np.zeros(0, np.int64)]
        batch_size = max(1, _COSINES_PER_BATCH // beam_width)
        for start in range(0, len(query_shard.nodes), batch_size):
            batch = query_shard.graph.vectors[start : start + batch_size]
            if recall >= self.recall:
                queries, hits = index_shard.graph.search(batch, beam_width, self._reach)
            else:
                queries, hits = np.nonzero(
                    batch @ index_shard.graph.vectors.T >= self._reach
                )
            pairs.append(
                np.unique(
                    query_shard.pocket_of[start + queries] * len(index_shard.pockets)
                    + index_shard.pocket_of[hits]
                )
            )
        return (
            *np.divmod(np.concatenate(pairs), len(index_shard.pockets)),
            beam_width,
            recall if recall >= self.recall else 1.0,
        )

    def _verified(
        self, left: _Shard, right: _Shard, src: np.ndarray, dst: np.ndarray
    ) -> Iterator[tuple]:
        """Verify the (``src``, ``dst``) cluster pairs, yielding (left indices, right indices, match mask) batches."""
        distinct_idx = Groups.by(src, dst).examples
        src, dst = src[distinct_idx], dst[distinct_idx]
        offsets = run_offsets(src)
        for start, end in zip(offsets[:-1], offsets[1:]):
            left_idx = left.members(src[start : start + 1])
            right_idx = right.members(dst[start:end])
            batch_size = max(1, _COSINES_PER_BATCH // len(right_idx))
            targets = right.vectors[right_idx].T
            for batch_start in range(0, len(left_idx), batch_size):
                batch_idx = left_idx[batch_start : batch_start + batch_size]
                is_match = left.vectors[batch_idx] @ targets >= self.threshold
                yield batch_idx, right_idx, (
                    is_match & (batch_idx[:, None] != right_idx)
                    if left is right
                    else is_match
                )


class _RecallAudit:
    """Ground truth for measuring recall: brute-force results for sampled queries, plus synthetic probes.

    Real matches can be too rare to appear in a sample. Each probe is an indexed vector rotated in a random
    direction until its similarity equals the threshold, which is the hardest match to find.
    """

    def __init__(
        self,
        query_shard: _Shard,
        index_shard: _Shard,
        threshold: float,
        candidate_threshold: float,
    ) -> None:
        self._asked = index_shard
        self._reach = candidate_threshold
        rng = np.random.default_rng(0)
        indexed = index_shard.graph.vectors
        sampled = rng.permutation(len(query_shard.nodes))[:_AUDIT_QUERIES]
        ground_truth = []
        for sample_idx, query in enumerate(sampled):
            matches = np.flatnonzero(
                indexed @ query_shard.graph.vectors[query] >= threshold
            )
            matches = (
                matches[matches != query] if query_shard is index_shard else matches
            )
            ground_truth.append(
                np.unique(self._keys(sample_idx, matches), return_counts=True)
            )
        targets = rng.integers(len(indexed), size=_AUDIT_QUERIES)
        noise = rng.standard_normal((len(targets), indexed.shape[1]), np.float32)
        noise = _l2_normalise(
            noise
            - indexed[targets] * np.sum(noise * indexed[targets], axis=1, keepdims=True)
        )
        probes = _l2_normalise(
            threshold * indexed[targets] + math.sqrt(1 - threshold**2) * noise
        )
        self._cases = (
            (
                query_shard.graph.vectors[sampled],
                *map(np.concatenate, zip(*ground_truth)),
            ),
            (
                probes,
                self._keys(np.arange(len(targets)), targets),
                np.ones(len(targets)),
            ),
        )

    def _keys(self, queries: np.ndarray | int, nodes: np.ndarray) -> np.ndarray:
        return queries * len(self._asked.pockets) + self._asked.pocket_of[nodes]

    def recall(self, beam_width: int) -> float:
        """Return the fraction of true matches whose cluster is hit, taking the lower of the sample and the probes."""
        recalls = (
            np.average(
                np.isin(
                    keys,
                    self._keys(
                        *self._asked.graph.search(queries, beam_width, self._reach)
                    ),
                ),
                weights=counts,
            )
            for queries, keys, counts in self._cases
            if len(keys)
        )
        return float(min(recalls))
