"""Assign training rows to bags.

Membership depends only on ``row_id`` and the seed, never on how the rows are stored or partitioned.
A row sampled several times into the same bag appears once, with its multiplicity in ``copies``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinney.designs import Bagging
from spinney.functions.arrow import (
    Columns,
    get_ddl_fields,
    map_batches,
    coalesce_batches,
    create_small_df,
)
from spinney.functions.chunks import BagMembership
from spinney.functions.draws import poisson, random_bits
from spinney.functions.numbers import sum_columns

_SIZE_COLUMNS = ("n_rows", "n_held", "n_once", "n_copies", "n_positive")
_COUNT_BATCH_BYTES = 4 << 20
_MAX_BAGS_PER_DRAW = 1 << 20


def assign_batch_to_bags(
    bagging: Bagging, batch: pa.RecordBatch
) -> Iterator[BagMembership]:
    """Assign a batch of rows to bags: round-robin by ``row_idx`` if disjoint, otherwise sampled by ``row_id``."""
    if bagging.is_disjoint:
        bag_ids = bagging.first_model + batch["row_idx"].to_numpy() % bagging.num_models
        return iter(
            [
                BagMembership.one_each(
                    bag_ids.astype(np.min_scalar_type(bagging.bag_ids.stop))
                )
            ]
        )
    return (
        sample
        for sample in _poisson_bootstrap(bagging, batch["row_id"].to_numpy())
        if len(sample.rows)
    )


def _poisson_bootstrap(
    bagging: Bagging, row_ids: np.ndarray
) -> Iterator[BagMembership]:
    """Draw independent Poisson counts per row and bag; the cost scales with the number of copies, not bags.

    Each row draws one count for a whole group of bags, about one on average, and each copy is assigned
    to a random bag in the group. By Poisson splitting, the per-bag counts are independent and Poisson.
    """
    bag_range = bagging.bag_ids
    group_size = int(np.clip(1 / bagging.fraction, 1, _MAX_BAGS_PER_DRAW))
    row_keys = random_bits(row_ids, bagging.seed)
    for group in range(bag_range[0] // group_size, bag_range[-1] // group_size + 1):
        keys = random_bits(row_keys, group)
        totals = poisson(group_size * bagging.fraction, keys)
        if group_size == 1:
            row_indices = np.flatnonzero(totals)
            yield BagMembership(
                np.full(len(row_indices), group), row_indices, totals[row_indices]
            )
            continue
        row_indices = np.repeat(np.arange(len(keys)), totals)
        copy_no = totals.cumsum()[row_indices] - np.arange(len(row_indices))
        bag_ids = group * group_size + (
            random_bits(keys[row_indices], copy_no) % group_size
        ).astype(np.int64)
        in_range = (bag_ids >= bag_range.start) & (bag_ids < bag_range.stop)
        flat_indices, copies = np.unique(
            bag_ids[in_range] * len(keys) + row_indices[in_range], return_counts=True
        )
        yield BagMembership(*np.divmod(flat_indices, len(keys)), copies)


def assign_bags(df: DataFrame, bagging: Bagging) -> DataFrame:
    """Return one row per input row and assigned bag, with ``bag_id`` and ``copies``, without a shuffle."""
    if bagging.is_disjoint:
        round_robin_expr = f"{bagging.first_model} + row_idx % {bagging.num_models}"
        return df.selectExpr("*", f"int({round_robin_expr}) AS bag_id", "1L AS copies")

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for membership in assign_batch_to_bags(bagging, batch):
                columns = {
                    name: batch[name].take(membership.rows)
                    for name in batch.column_names
                }
                yield {
                    **columns,
                    "bag_id": membership.bags,
                    "copies": membership.copies,
                }

    return map_batches(
        df,
        assign_partition,
        ", ".join([*get_ddl_fields(df, df.columns), "bag_id int, copies bigint"]),
    )


def compute_bag_sizes(df: DataFrame, baggings: Sequence[Bagging]) -> DataFrame:
    """Compute the size of every bag, including empty ones, for all baggings in one scan without replicating rows.

    Returns one row per ``bag_set`` (the index in ``baggings``) and ``bag_id``, with ``n_rows`` (all input
    rows), ``n_held`` (in-bag rows), ``n_once`` (rows sampled exactly once), ``n_copies`` (total copies)
    and ``n_positive`` (copies with a positive label).
    """

    def compute_partial_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, _COUNT_BATCH_BYTES):
            labels = batch["label"].to_numpy()
            for bag_set, bagging in enumerate(baggings):
                sizes = np.zeros((len(_SIZE_COLUMNS), bagging.num_models), np.int64)
                sizes[0] = len(batch)
                for bag_ids, row_indices, copies in assign_batch_to_bags(
                    bagging, batch
                ):
                    weights = (None, copies == 1, copies, copies * labels[row_indices])
                    for size, weight in zip(sizes[1:], weights, strict=True):
                        size += np.bincount(
                            bag_ids - bagging.first_model, weight, len(size)
                        ).astype(np.int64)
                yield {
                    "bag_set": bag_set,
                    "bag_id": bagging.bag_ids,
                    **dict(zip(_SIZE_COLUMNS, sizes, strict=True)),
                }

    schema = ", ".join(
        ["bag_set int, bag_id int", *(f"{name} bigint" for name in _SIZE_COLUMNS)]
    )
    all_bags_df = create_small_df(
        df.sparkSession,
        [
            {"bag_set": i, "first": bagging.bag_ids[0], "last": bagging.bag_ids[-1]}
            for i, bagging in enumerate(baggings)
        ],
        "bag_set int, first int, last int",
    ).selectExpr(
        "bag_set",
        "explode(sequence(first, last)) AS bag_id",
        *(f"0L AS {name}" for name in _SIZE_COLUMNS),
    )
    return (
        map_batches(df, compute_partial_sizes, schema)
        .unionByName(all_bags_df)
        .groupBy("bag_set", "bag_id")
        .agg(*sum_columns(*_SIZE_COLUMNS))
    )
