"""Training rows and the statistics shared by all training runs on them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spinney.designs import Bagging
from spinney.functions.arrow import as_matrix
from spinney.functions.draws import uniform
from spinney.operators.binning import DEFAULT_BINS, binned, choose_edges, count_cells
from spinney.operators.ordering import RANGE_COLUMN, RowNumbering, RangePartitioning
from spinney.runtime import MARK_ROWS, cached, get_size_setting
from spinney.sources.labelled import select_labelled_rows, read_rows
from spinney.sources.tables import N_FEATURES, table_path

# If a class makes up a smaller fraction of the table than this, sampling requires a second scan.
_EXPECTED_CLASS_FRACTION = 0.3

_SHARED_TRAINING_SETS: ContextVar[tuple[dict, ExitStack] | None] = ContextVar(
    "shared_training_sets", default=None
)


@contextmanager
def shared_training_sets() -> Iterator[None]:
    """Share one `TrainingSet` between jobs that read the same path within a ``with`` block.

    The rows are counted and binned once and the binned rows are cached, so the data at that path must not change.
    """
    with ExitStack() as cache_stack:
        cache_stack.callback(
            _SHARED_TRAINING_SETS.reset, _SHARED_TRAINING_SETS.set(({}, cache_stack))
        )
        yield


class TrainingSet:
    """The valid ``rows`` of a ``table`` that has a unique ``row_id``, a ``label`` and features f1, f2, ...

    If ``cache_stack`` is given, binned rows stay cached until it is closed.
    """

    def __init__(
        self,
        table: DataFrame,
        n_features: int = N_FEATURES,
        cache_stack: ExitStack | None = None,
    ) -> None:
        self.table = table
        self.n_features = n_features
        self.rows = select_labelled_rows(table, n_features=n_features)
        self._binned: dict[int, tuple[np.ndarray, DataFrame]] = {}
        self._caches = cache_stack

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, n_features: int = N_FEATURES
    ) -> TrainingSet:
        training_sets, cache_stack = _SHARED_TRAINING_SETS.get() or ({}, None)
        if (key := (spark, path, n_features)) not in training_sets:
            training_sets[key] = cls(
                read_rows(spark, path, n_features), n_features, cache_stack
            )
        return training_sets[key]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> TrainingSet:
        """Read the ``train_rows`` table from ``folder``."""
        return cls.read(spark, table_path(folder, "train_rows"))

    @property
    def numbering(self) -> RowNumbering:
        """Each row's rank by ``row_id``."""
        return self._census[0]

    @property
    def n_rows(self) -> int:
        return self.numbering.n_rows

    @property
    def n_positive(self) -> int:
        return int(self._census[1][1])

    @cached_property
    def marks(self) -> list[np.ndarray]:
        """Each feature's distinct values in a class-balanced sample of about ``spark.spinney.markRows`` rows.

        Rows are sampled by a hash of ``row_id``, so the result is independent of the storage layout,
        which a quantile sketch does not guarantee.
        """
        return [np.unique(values + 0.0) for values in self._census[2].T]

    @cached_property
    def cells(self) -> list[np.ndarray]:
        """Each feature's per-class histogram over all rows, using its `marks` as cut points."""
        return count_cells(self.rows.drop("row_id"), self.marks)

    def prepare(self) -> None:
        """Precompute the row counts and histograms so that concurrent training runs do not each compute them."""
        self.edges()

    def edges(self, bins: int = DEFAULT_BINS) -> np.ndarray:
        """Compute the edges of ``bins`` bins for every feature."""
        if bins < 2:
            raise ValueError(f"there must be at least 2 bins, not {bins}")
        return np.array(
            [
                choose_edges(*feature_stats, bins)
                for feature_stats in zip(self.marks, self.cells, strict=True)
            ]
        )

    def binned(self, bins: int = DEFAULT_BINS) -> tuple[np.ndarray, DataFrame]:
        """Return the bin edges and binned rows. The DataFrame is memoized, so caching it benefits all callers."""
        if bins not in self._binned:
            edges = self.edges(bins)
            self._binned[bins] = edges, binned(self.rows, edges)
            if self._caches is not None:
                self._caches.enter_context(cached(self._binned[bins][1]))
        return self._binned[bins]

    def for_bagging(self, rows: DataFrame, baggings: Sequence[Bagging]) -> DataFrame:
        """Add the rank column ``row_idx`` to a projection of the rows if any of the baggings is disjoint."""
        return (
            self.numbering.apply(rows, "row_idx")
            if any(bagging.is_disjoint for bagging in baggings)
            else rows
        )

    def slices(self, *rank_ranges: range) -> list[TrainingSet]:
        """Return one training set per rank range, using ``row_id`` filters that support predicate pushdown."""
        return [self.where(condition) for condition in self.rank_filters(*rank_ranges)]

    def where(self, condition: str) -> TrainingSet:
        return TrainingSet(self.table.where(condition), self.n_features)

    def rank_filters(self, *rank_ranges: range) -> list[str]:
        """Build one ``row_id`` predicate per rank range, matching the valid rows whose ranks fall in it."""
        boundaries = self.numbering.values_at(
            self.rows,
            {rank for span in rank_ranges for rank in (span.start, span.stop)},
        )

        def build_upper_bound(rank: int) -> str:
            return (
                f"row_id < {boundaries[rank].row_id}" if rank in boundaries else "true"
            )

        return [
            f"({build_upper_bound(span.stop)} AND NOT {build_upper_bound(span.start)})"
            for span in rank_ranges
        ]

    @cached_property
    def _census(self) -> tuple[RowNumbering, np.ndarray, np.ndarray]:
        """Count the rows by ``row_id`` range and by class, and draw the sample for `marks`, usually in one scan."""
        ranges = RangePartitioning(self.table, ["row_id"])
        target_per_class = get_size_setting(self.table.sparkSession, MARK_ROWS) / 2
        min_class_size = max(
            target_per_class, _EXPECTED_CLASS_FRACTION * ranges.estimated_rows
        )
        numbering, class_counts, candidates = self._count_and_pick(
            ranges, np.full(2, target_per_class / min_class_size)
        )
        rates = target_per_class / np.maximum(class_counts, target_per_class)
        if (rates[class_counts > 0] > target_per_class / min_class_size).any():
            numbering, class_counts, candidates = self._count_and_pick(ranges, rates)
        sample = candidates.filter(
            candidates.field("chance").to_numpy()
            < rates[candidates.field("label").to_numpy()]
        )
        return (
            numbering,
            class_counts,
            (
                as_matrix(sample.field("features"))
                if len(sample)
                else np.zeros((1, self.n_features))
            ),
        )

    def _count_and_pick(
        self, ranges: RangePartitioning, rates: np.ndarray
    ) -> tuple[RowNumbering, np.ndarray, pa.StructArray]:
        """Return the row numbering, the class counts and a stratified sample drawn at the per-class ``rates``."""
        sample_expr = f"IF(chance < IF(label = 0, {rates[0]}D, {rates[1]}D), struct(chance, label, features), NULL) AS picked"
        stats = (
            ranges.assign(
                self.rows.withColumn("chance", uniform("row_id")).selectExpr(
                    "row_id", "label", sample_expr
                )
            )
            .groupBy(RANGE_COLUMN)
            .agg(
                expr("count(*) AS size"),
                expr("sum(label) AS ones"),
                expr("collect_list(picked) AS picked"),
            )
            .toArrow()
        )
        numbering = RowNumbering(
            ranges,
            dict(
                zip(
                    stats[RANGE_COLUMN].to_pylist(),
                    stats["size"].to_pylist(),
                    strict=True,
                )
            ),
        )
        n_positive = sum(stats["ones"].to_pylist())
        return (
            numbering,
            np.array([numbering.n_rows - n_positive, n_positive]),
            stats["picked"].combine_chunks().flatten(),
        )
