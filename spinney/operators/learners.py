"""The extension point for base learners.

A learner is a function that takes a `TrainingSet` and a sequence of `TrainingSpec` and returns `Ensembles`.
Bagging, aggregation, evaluation and the searches depend only on this interface.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from spinney.designs import Bagging
from spinney.functions.chunks import BagMembership
from spinney.operators.bagging import assign_batch_to_bags
from spinney.operators.packing import MixedBags, PackedBags, SharedRows, PackingStats
from spinney.operators.passes import Bags
from spinney.operators.scoring import Ensembles
from spinney.operators.training_set import TrainingSet


class TrainingSpec(NamedTuple):
    """A set of bags and the learner settings of each ensemble to fit on them, keyed by ensemble id."""

    bagging: Bagging
    ensembles: Mapping[int, Hashable]


class MemberSpec(NamedTuple):
    """One model to fit on a bag."""

    ensemble_id: int
    model_no: int
    settings: Hashable


class _BagSet(NamedTuple):
    """The bags of one bagging, numbered from ``first_bag``, and the expected row count per bag."""

    bagging: Bagging
    first_bag: int
    size: float


Learner = Callable[[TrainingSet, Sequence[TrainingSpec]], Ensembles]
MemberLookup = Callable[[int], Sequence[MemberSpec]]


def _compute_bag_offsets(specs: Sequence[TrainingSpec]) -> list[int]:
    """Return the index of each spec's first bag when bags are numbered consecutively across all specs."""
    return [0, *accumulate(spec.bagging.num_models for spec in specs[:-1])]


def build_member_lookup(specs: Sequence[TrainingSpec]) -> MemberLookup:
    """Build a function that lists the models to fit on each ``bag`` from `pack_bags`."""
    offsets = _compute_bag_offsets(specs)

    def get_members(bag: int) -> list[MemberSpec]:
        spec_idx = bisect_right(offsets, bag) - 1
        bagging, ensembles = specs[spec_idx]
        model_no = bagging.bag_ids[bag - offsets[spec_idx]]
        return [
            MemberSpec(ensemble_id, model_no, settings)
            for ensemble_id, settings in ensembles.items()
        ]

    return get_members


def pack_bags(
    training_set: TrainingSet,
    specs: Sequence[TrainingSpec],
    df: DataFrame,
    dtype: type = float,
) -> Bags:
    """Pack the bags of all specs from ``df``, which holds the rows of ``training_set`` with features of ``dtype``.

    The storage layout is chosen per bag set by size, so a large set does not force extra passes on the others.
    """
    baggings = [spec.bagging for spec in specs]
    if not all(bagging.is_countable(training_set.n_rows) for bagging in baggings):
        raise OverflowError(
            "the bags would hold more copies of rows than a bigint can count"
        )
    sizes = [training_set.n_rows * bagging.row_share for bagging in baggings]
    bag_sets = list(map(_BagSet, baggings, _compute_bag_offsets(specs), sizes))

    def compute_stats(sets: Sequence[_BagSet]) -> PackingStats:
        n_bags = sum(bag_set.bagging.num_models for bag_set in sets)
        total_rows = sum(bag_set.bagging.num_models * bag_set.size for bag_set in sets)
        return PackingStats(
            dtype,
            training_set.n_features,
            n_bags,
            total_rows,
            max(bag_set.size for bag_set in sets),
        )

    def prepare_rows(sets: Sequence[_BagSet]) -> DataFrame:
        return training_set.for_bagging(df, [bag_set.bagging for bag_set in sets])

    def build_packed_bags(sets: Sequence[_BagSet]) -> PackedBags:
        sets, duplicates = (
            (sets, {})
            if compute_stats(bag_sets).has_many_bags(df.sparkSession)
            else _deduplicate_bag_sets(sets)
        )
        return replace(
            PackedBags.pack(
                prepare_rows(sets),
                partial(_assign_to_bag_sets, sets),
                compute_stats(sets),
            ),
            twins=duplicates,
        )

    layouts = []
    max_packed_rows = compute_stats(bag_sets).most_packed_rows(df.sparkSession)
    if small_sets := [
        bag_set for bag_set in bag_sets if bag_set.size <= max_packed_rows
    ]:
        layouts.append(build_packed_bags(small_sets))
    if large_sets := [
        bag_set for bag_set in bag_sets if bag_set.size > max_packed_rows
    ]:
        layouts.append(
            SharedRows.pack(
                prepare_rows(large_sets),
                training_set.n_rows,
                partial(_assign_to_bag_sets, large_sets),
                compute_stats(large_sets),
            )
        )
    return MixedBags(layouts)


def _deduplicate_bag_sets(
    bag_sets: Sequence[_BagSet],
) -> tuple[list[_BagSet], dict[int, list[int]]]:
    """Return the first bag set of each distinct bagging, and a mapping from its bags to their later duplicates."""
    unique_sets, duplicates = {}, {}
    for bag_set in bag_sets:
        if (
            canonical := unique_sets.setdefault(bag_set.bagging, bag_set)
        ) is not bag_set:
            for i in range(bag_set.bagging.num_models):
                duplicates.setdefault(canonical.first_bag + i, []).append(
                    bag_set.first_bag + i
                )
    return list(unique_sets.values()), duplicates


def _assign_to_bag_sets(
    bag_sets: Sequence[_BagSet], batch: pa.RecordBatch
) -> Iterator[tuple[BagMembership, float]]:
    for bagging, first_bag, size in bag_sets:
        for membership in assign_batch_to_bags(bagging, batch):
            yield membership._replace(
                bags=membership.bags + (first_bag - bagging.first_model)
            ), size
