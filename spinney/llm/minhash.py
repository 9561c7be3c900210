"""Near-duplicate detection using an inverted index of MinHash signature coordinates.

A *token* is a signature coordinate combined with its value. Two documents share a given token with
probability equal to their Jaccard similarity, so similar documents share at least a threshold number.
They must then also share one of their rarest tokens, so only that *prefix* is indexed (prefix
filtering). Signature collisions are counted between the documents in each posting list, and candidate
pairs that reach the threshold are verified against their full shingle sets.

Only connected components are needed, so clusters are never expanded into all pairs. Identical shingle
sets are indexed once. A seed pass links each document to its best match in a few small posting list
chunks, which connects most of each cluster. An exhaustive pass then scans every list, skipping pairs
that are already connected. To avoid shuffling text per pair, each probe document (``is_guest``) is sent
once to a *cell*: a bucket of similar documents that forms the build side of the verification join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, sort_array

from spinney.functions.arrow import (
    Columns,
    arrow_schema,
    as_binary_array,
    map_batches,
    find_run_starts,
)
from spinney.llm.arrays import (
    Groups,
    expand_ranges,
    mix,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    stretches,
)
from spinney.llm.blocks import Block, Blocks, decompress_texts
from spinney.llm.components import connected_components
from spinney.llm.exchange import MESSAGE_SCHEMA, GlobalKeyCounter
from spinney.llm.texts import TEXT_CHUNK_BYTES, Texts, ngram_hashes, iter_text_chunks
from spinney.operators.joins import join_lookup
from spinney.runtime import checkpoint

NUM_PERMUTATIONS = 128
# Approximate documents per posting list chunk in the seed pass and the exhaustive pass, respectively.
SEED_PIECE, LIST_PIECE = 32, 2048
# Approximate number of build-side documents per cell, and of probe documents verified against it at a time.
CELL_DOCUMENTS = 256

_SEED_LISTS = 3
_NUM_WITNESS_TOKENS = 8
_PAIRS_PER_BATCH = 1 << 16
_SHINGLES_PER_BATCH = 1 << 15
_MERGE_STRIDE = 64
_MULTIPLIERS = mix(np.arange(NUM_PERMUTATIONS)) | np.uint64(1)
_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, sketch binary, prefix array<bigint>, packed binary, "
    "centrality bigint"
)
_TILE_KEYS = ("token", "piece", "other_piece")
_LANE_KEYS = ("cell", "lane")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss_rate: float = 1e-6
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent / 100``.

    Reads ``doc_id`` and ``text``. A shingle is ``shingle_words`` consecutive words with ASCII letters
    lowercased; a shorter text forms one shingle. Every edge is verified against the full sets, and the false
    negative rate for a pair at the threshold is below ``miss_rate``. For each input row, returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    ``doc_id`` equals ``component_id``).

    Null texts and texts without words have no shingles or edges. Long texts are not truncated. Rows with
    duplicate ids are all returned and count as one node. A row with a null id matches nothing, has a null
    component and is kept. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError(
            "shingle_words must be positive, percent in 1..100 and miss_rate between 0 and 1"
        )
    blocks = Blocks(docs, row_bytes=8 * NUM_PERMUTATIONS)
    threshold = match_threshold(percent / 100, miss_rate)
    job = _SimilarityJoin(
        shingle_words,
        percent,
        threshold,
        GlobalKeyCounter(blocks.route),
        arrow_schema(_SKETCH_SCHEMA),
    )
    token_counts = job.census.answers(blocks.visit(job.count_tokens, MESSAGE_SCHEMA))
    sketches = checkpoint(blocks.visit(job.sketch, _SKETCH_SCHEMA, token_counts))

    by_digest = sketches.where("digest IS NOT NULL").groupBy("digest")
    duplicate_sets = by_digest.agg(
        expr("min(doc_id) AS node"), expr("count(*) AS copies")
    ).where("copies > 1")
    sketches = join_lookup(
        sketches,
        checkpoint(duplicate_sets.drop("copies")),
        "digest",
        salt_by="doc_id",
        how="left",
    )
    sketches = sketches.withColumn("node", coalesce("node", "doc_id"))
    indexed = sketches.where("doc_id = node AND size(prefix) > 0").withColumn(
        "prefix", sort_array("prefix")
    )
    indexed = checkpoint(
        indexed.select("node", "sketch", "prefix", "packed", "centrality")
    )

    singletons = indexed.selectExpr(
        "* EXCEPT (centrality)",
        "centrality AS weight",
        "node AS component",
        "node AS cell",
    )
    components = connected_components(
        _find_verified_edges(
            job, _build_seed_tiles(singletons), singletons, best_only=True
        )
    )
    clustered = _assign_cells(indexed.drop("centrality"), components)
    new_edges = checkpoint(
        _find_verified_edges(
            job, _build_exhaustive_tiles(clustered), clustered, best_only=False
        )
    )
    if not new_edges.isEmpty():
        components = connected_components(new_edges.union(components))
    return (
        join_lookup(
            sketches.select("doc_id", "n_shingles", "node"),
            components,
            "node",
            salt_by="doc_id",
            how="left",
        )
        .selectExpr("doc_id", "n_shingles", "coalesce(component, node) AS component_id")
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs`` using `find_near_duplicates`, keeping all columns and at most one row per non-null id."""
    duplicate_ids = (
        find_near_duplicates(docs, shingle_words, percent)
        .where("NOT kept")
        .select("doc_id")
    )
    deduped = (
        docs.where("doc_id IS NOT NULL")
        .join(duplicate_ids, "doc_id", "left_anti")
        .dropDuplicates(["doc_id"])
    )
    return docs.where("doc_id IS NULL").unionByName(deduped)


def match_threshold(similarity: float, miss_rate: float) -> int:
    """Return the highest collision threshold whose false negative rate at ``similarity`` is at most ``miss_rate``.

    The result is always at least 1.
    """
    binomial_pmf = (
        math.comb(NUM_PERMUTATIONS, count)
        * similarity**count
        * (1 - similarity) ** (NUM_PERMUTATIONS - count)
        for count in range(NUM_PERMUTATIONS)
    )
    return max(1, sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)))


def _assign_cells(indexed: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``, ``cell`` and ``weight`` columns to the indexed documents.

    Components with the same minimum token are similar and receive the same probe documents, so they are
    pooled and each pool is hash-partitioned into cells. A document's ``weight`` is the size of its pool.
    """
    members = indexed.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members = checkpoint(members)
    component_stats = members.groupBy("component").agg(
        expr("min(prefix[0]) AS pool"), expr("count(*) AS size")
    )
    component_stats = checkpoint(component_stats)
    pool_sizes = component_stats.groupBy("pool").agg(expr("sum(size) AS weight"))
    component_pools = join_lookup(
        component_stats.drop("size"), pool_sizes, "pool", salt_by="component"
    )
    cell_expr = (
        f"xxhash64(pool, pmod(xxhash64(node), ceil(weight / {CELL_DOCUMENTS}))) AS cell"
    )
    return join_lookup(
        members, checkpoint(component_pools), "component", salt_by="node"
    ).selectExpr("* EXCEPT (pool)", cell_expr)


def _build_postings(members: DataFrame, n_lists: int) -> DataFrame:
    """Explode each document into one posting for each of its ``n_lists`` lowest prefix tokens.

    Each posting carries the document's lowest tokens in ``witnesses`` to identify other lists that contain it.
    """
    return members.selectExpr(
        f"explode(slice(prefix, 1, {n_lists})) AS token",
        f"slice(prefix, 1, {_NUM_WITNESS_TOKENS}) AS witnesses",
        "* EXCEPT (prefix, packed)",
    )


def _build_seed_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to a small chunk of the posting list for each of its lowest few tokens.

    Similar documents tend to share their lowest tokens. Near-duplicates are often closer to their original
    than to each other, so the highest-weight document in a list is replicated to all of its chunks.
    """
    postings = _build_postings(members, _SEED_LISTS)
    long_lists = checkpoint(
        postings.groupBy("token")
        .agg(
            expr(f"ceil(count(*) / {SEED_PIECE}) AS n_pieces"),
            expr("max(struct(weight, node)).node AS hub"),
        )
        .where("n_pieces > 1")
    )
    chunks_expr = "if(node = hub, sequence(0L, n_pieces - 1), array(pmod(xxhash64(node, token), coalesce(n_pieces, 1))))"
    return (
        join_lookup(postings, long_lists, "token", salt_by="node", how="left")
        .withColumn("piece", expr(f"explode({chunks_expr})"))
        .selectExpr(
            *postings.columns, "piece", "piece AS other_piece", "false AS is_other"
        )
    )


def _build_exhaustive_tiles(members: DataFrame) -> DataFrame:
    """Build tiles (pairs of posting list chunks) that cover every cross-component pair in each list.

    The largest component in a list gets dedicated chunks, which are never paired with each other.
    """
    postings = _build_postings(members, NUM_PERMUTATIONS)
    list_stats = (
        postings.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            expr("sum(count) AS total"), expr("max(struct(count, component)) AS major")
        )
        .where("total > major.count")
        .selectExpr(
            "token",
            "major.component AS major",
            f"ceil((total - major.count) / {LIST_PIECE}) AS n_minor",
            f"ceil(major.count / {LIST_PIECE}) AS n_major",
        )
    )
    hash_expr = "xxhash64(node, token)"
    return (
        join_lookup(postings, checkpoint(list_stats), "token", salt_by="node")
        .withColumn(
            "own",
            expr(
                f"if(component = major, n_minor + pmod({hash_expr}, n_major), pmod({hash_expr}, n_minor))"
            ),
        )
        .withColumn(
            "met",
            expr(
                "explode(sequence(0L, n_minor + if(component = major, 0, n_major) - 1))"
            ),
        )
        .withColumn("is_other", expr("own > met"))
        .selectExpr(
            *postings.columns,
            "least(own, met) AS piece",
            "greatest(own, met) AS other_piece",
            "is_other",
        )
    )


def _find_verified_edges(
    job: _SimilarityJoin, tiles: DataFrame, members: DataFrame, best_only: bool
) -> DataFrame:
    """Return verified edges (``a``, ``b``) that preserve the connectivity of the tiles' matching pairs."""
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "is_other", "weight", "component", "node"
    )
    candidates = map_batches(
        sorted_tiles,
        lambda batches: (
            job.merge(batch, best_only) for batch in _rebatch_by_tile(batches)
        ),
        "cell bigint, node bigint",
    )
    candidates = checkpoint(candidates.distinct())
    texts = members.select("node", "component", "packed", "cell")

    # Salt cells that have many probe documents, replicating the build side for each salt value (`lane`).
    salt_counts = checkpoint(
        candidates.groupBy("cell").agg(
            expr(f"ceil(count(*) / {CELL_DOCUMENTS}) AS n_lanes")
        )
    )
    build_side = texts.join(salt_counts, "cell").selectExpr(
        "*", "explode(sequence(0L, n_lanes - 1)) AS lane", "false AS is_guest"
    )
    probe_side = (
        join_lookup(
            candidates,
            salt_counts.where("n_lanes > 1"),
            "cell",
            salt_by="node",
            how="left",
        )
        .join(texts.drop("cell"), "node")
        .selectExpr(
            "*", "pmod(hash(node), coalesce(n_lanes, 1)) AS lane", "true AS is_guest"
        )
    )
    build_then_probe = (
        build_side.unionByName(probe_side)
        .repartition(*_LANE_KEYS)
        .sortWithinPartitions(*_LANE_KEYS, "is_guest")
    )
    return map_batches(build_then_probe, job.confirm, "a bigint, b bigint")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = find_run_starts(batch, _TILE_KEYS)[-1]
        pending = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from pending


@dataclass(frozen=True)
class _SimilarityJoin:
    """Parameters and executor-side steps of the similarity join."""

    shingle_words: int
    percent: int
    threshold: int
    census: GlobalKeyCounter
    schema: pa.Schema

    def _shingles(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes, including duplicates, and their per-text offsets."""
        words, offsets = texts.lowered().word_hashes()
        sizes = np.diff(offsets)
        padding = np.maximum(self.shingle_words - sizes, 0) * (sizes > 0)
        words = np.insert(words, np.repeat(offsets[1:], padding), 0)
        return ngram_hashes(
            words, sizes_to_offsets(sizes + padding), self.shingle_words
        )

    def count_tokens(self, block: Block) -> pa.Table:
        tokens, counts = np.unique(
            _compute_signatures(*self._shingles(block.texts)), return_counts=True
        )
        return self.census.ask(block.number, [tokens], counts)

    def sketch(self, block: Block, token_counts: pa.Table) -> pa.Table:
        """Build one sketch row per document.

        A document with no shared prefix tokens cannot match, so its text is omitted. ``centrality`` increases
        with the document frequency of a document's tokens, so it peaks at the original in each cluster.
        """
        shingles, offsets = self._shingles(block.texts)
        signatures = _compute_signatures(shingles, offsets)
        shingle_sets = _build_shingle_sets(shingles, offsets)
        token_groups = Groups.by(signatures.ravel())
        (global_counts,) = self.census.read(
            [signatures.ravel()[token_groups.examples]], token_counts
        )
        doc_freqs = token_groups.spread(global_counts).reshape(signatures.shape)
        prefix_indices = np.argsort(doc_freqs, axis=1, kind="stable")[
            :, : NUM_PERMUTATIONS - self.threshold + 1
        ]
        is_eligible = (np.diff(offsets) > 0) & block.rows[
            "doc_id"
        ].is_valid().to_numpy()
        is_shared = (
            np.take_along_axis(doc_freqs, prefix_indices, 1) > 1
        ) & is_eligible[:, None]
        prefixes = np.take_along_axis(signatures, prefix_indices, 1)[is_shared].view(
            np.int64
        )
        indexed_rows = pa.array(
            np.arange(len(shingle_sets)), mask=~is_shared.any(axis=1)
        )
        columns = [
            block.rows["doc_id"],
            list(map(len, shingle_sets)),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()).take(
                indexed_rows
            ),
            as_binary_array(signatures.astype(np.uint8)).take(indexed_rows),
            pa.ListArray.from_arrays(sizes_to_offsets(is_shared.sum(axis=1)), prefixes),
            block.rows["packed"].take(indexed_rows),
            np.rint(np.log2(doc_freqs) * 16).sum(axis=1, dtype=np.int64),
        ]
        return pa.table(columns, self.schema)

    def merge(self, batch: pa.RecordBatch, best_only: bool) -> Columns:
        """For each pair that reaches the collision threshold, route the lower-weight document to the other's cell.

        Each document is compared with those after it in its tile, skipping its own component and, in a tile
        of two chunks, its own chunk. The exhaustive pass also skips pairs whose ``witnesses`` show that they
        co-occur in the posting list of a lower token.
        """
        token, chunk, other_chunk, is_other, weight, component, cell, node = (
            np.asarray(batch[name])
            for name in (*_TILE_KEYS, "is_other", "weight", "component", "cell", "node")
        )
        sketches = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), np.uint8
        ).reshape(len(batch), -1)
        strides = [
            sketches[:, i : i + _MERGE_STRIDE].copy()
            for i in range(0, NUM_PERMUTATIONS, _MERGE_STRIDE)
        ]
        tile_offsets = run_offsets(token, chunk, other_chunk)
        segment_offsets = run_offsets(
            token, chunk, other_chunk, is_other, component * (chunk == other_chunk)
        )
        right_starts = segment_offsets[1:][offsets_to_segment_ids(segment_offsets)]
        pair_counts = (
            tile_offsets[1:][offsets_to_segment_ids(tile_offsets)] - right_starts
        )
        cell_groups = Groups.by(weight, cell)
        node_groups = Groups.by(node)
        cell_codes = cell_groups.numbers()
        node_codes = node_groups.numbers()
        witness_masks = (
            np.zeros_like(token)
            if best_only
            else _lower_witness_masks(
                batch["witnesses"], token, offsets_to_segment_ids(tile_offsets)
            )
        )

        candidate_keys = [np.zeros(0, np.int64)]
        for rows in stretches(pair_counts, _PAIRS_PER_BATCH):
            left = np.repeat(np.arange(rows.start, rows.stop), pair_counts[rows])
            right = expand_ranges(right_starts[rows], pair_counts[rows])
            is_new_pair = (component[left] != component[right]) & (
                witness_masks[left] & witness_masks[right] == 0
            )
            left, right, collisions = self._colliding(
                strides, left[is_new_pair], right[is_new_pair]
            )
            if best_only:
                best = np.lexsort((collisions, left))[run_offsets(left)[1:] - 1]
                left, right = left[best], right[best]
            build_rows = np.where(cell_codes[left] > cell_codes[right], left, right)
            candidate_keys.append(
                _sorted_unique(
                    cell_codes[build_rows] * len(node_groups)
                    + node_codes[left + right - build_rows]
                )
            )
        target_cells, probe_nodes = np.divmod(
            _sorted_unique(np.concatenate(candidate_keys)), len(node_groups)
        )
        return {
            "cell": cell[cell_groups.examples[target_cells]],
            "node": node[node_groups.examples[probe_nodes]],
        }

    def _colliding(
        self, strides: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pairs that reach the threshold and their collision counts, pruning other pairs early.

        Sketches store only one byte per signature value, which can overcount collisions but never undercount them.
        """
        mismatches = np.zeros(len(left), np.int64)
        for stride in strides:
            mismatch_bits = np.packbits(
                stride.take(left, axis=0) != stride.take(right, axis=0)
            )
            mismatches += np.bitwise_count(mismatch_bits.view(np.uint64))
            remaining = np.flatnonzero(mismatches <= NUM_PERMUTATIONS - self.threshold)
            left = left[remaining]
            right = right[remaining]
            mismatches = mismatches[remaining]
        return left, right, NUM_PERMUTATIONS - mismatches

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Match probe documents to the build side by exact Jaccard similarity and yield edges between components."""
        current_key, build_rows, index = None, [], None
        for batch in (
            source[rows]
            for source in batches
            for rows in iter_text_chunks(source["packed"], TEXT_CHUNK_BYTES)
        ):
            rows = zip(
                *(
                    batch[name].to_pylist()
                    for name in (*_LANE_KEYS, "is_guest", "component")
                )
            )
            shingle_sets, edges = (
                _build_shingle_sets(*self._shingles(decompress_texts(batch["packed"]))),
                set(),
            )
            for (*salted_key, is_probe, component), shingles in zip(rows, shingle_sets):
                if salted_key != current_key:
                    current_key, build_rows, index = salted_key, [], None
                if is_probe:
                    index = index or _InvertedIndex(*zip(*build_rows))
                    edges.update(
                        (component, other)
                        for other in index.names_near(shingles, self.percent)
                    )
                else:
                    build_rows.append((component, shingles))
            yield dict(
                zip(
                    "ab",
                    np.array([(a, b) for a, b in edges if a != b], np.int64)
                    .reshape(-1, 2)
                    .T,
                )
            )


class _InvertedIndex:
    """Inverted index for intersecting a query set with all indexed sets at once."""

    def __init__(self, set_ids: Sequence[int], sets: Sequence[np.ndarray]) -> None:
        self._names = np.array(set_ids)
        self._sizes = np.array(list(map(len, sets)))
        members = np.concatenate(sets)
        order = np.argsort(members)
        self._members, self._holders = (
            members[order],
            np.repeat(np.arange(len(sets)), self._sizes)[order],
        )

    def names_near(self, query: np.ndarray, percent: int) -> list[int]:
        """Return the ids of the sets whose Jaccard similarity with ``query`` is at least ``percent / 100``."""
        starts, ends = (
            np.searchsorted(self._members, query, side) for side in ("left", "right")
        )
        overlap = np.bincount(
            self._holders[expand_ranges(starts, ends - starts)],
            minlength=len(self._sizes),
        )
        return _sorted_unique(
            self._names[100 * overlap >= percent * (self._sizes + len(query) - overlap)]
        ).tolist()


def _lower_witness_masks(
    witnesses: pa.Array, tokens: np.ndarray, tile_ids: np.ndarray
) -> np.ndarray:
    """Return a bitmask for each posting that marks its ``witnesses`` lower than its own token.

    Only the 64 most frequent such tokens in each tile are assigned a bit.
    """
    rows = pc.list_parent_indices(witnesses).to_numpy()
    values = witnesses.flatten().to_numpy()
    rows, values = rows[values < tokens[rows]], values[values < tokens[rows]]
    groups = Groups.by(tile_ids[rows], values)
    group_tiles = tile_ids[rows[groups.examples]]
    ranks = np.argsort(np.lexsort((-groups.sizes, group_tiles))) - np.searchsorted(
        group_tiles, group_tiles
    )
    masks = np.zeros(len(tokens), np.uint64)
    np.bitwise_or.at(
        masks,
        rows,
        groups.spread((ranks < 64).astype(np.uint64) << (ranks % 64).astype(np.uint64)),
    )
    return masks


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def _build_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [
        _sorted_unique(shingles[start:end])
        for start, end in zip(offsets[:-1], offsets[1:])
    ]


def _compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature per text. Each token is one permutation's minimum, hashed with its coordinate."""
    sizes = np.diff(offsets)
    non_empty = np.flatnonzero(sizes)
    min_hashes = np.zeros((NUM_PERMUTATIONS, len(sizes)), np.uint64)
    for batch_slice in stretches(sizes[non_empty], _SHINGLES_PER_BATCH):
        rows = non_empty[batch_slice]
        batch_shingles, starts = (
            shingles[offsets[rows[0]] : offsets[rows[-1] + 1]],
            offsets[rows] - offsets[rows[0]],
        )
        permuted = np.empty_like(batch_shingles)
        min_hashes[:, rows] = [
            np.minimum.reduceat(
                np.multiply(batch_shingles, multiplier, out=permuted), starts
            )
            for multiplier in _MULTIPLIERS
        ]
    return mix(np.ascontiguousarray(min_hashes.T) + _MULTIPLIERS)
