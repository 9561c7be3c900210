"""Conversions between Spark rows, Arrow batches and NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Task output, keyed by column name. A scalar represents a constant column.
Columns = Mapping[str, object]

_PREFETCH_BYTES = 128 << 20
# For stages that scan the full training set, often with several workers per task.
SMALL_PREFETCH_BYTES = 16 << 20
_ROWS_PER_COPY = 1024


@cache
def spark_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(spark_schema(ddl))


def get_ddl_fields(df: DataFrame, column_names: Iterable[str]) -> list[str]:
    """Return DDL field definitions for the given columns of ``df``."""
    dtypes = dict(df.dtypes)
    return [f"{name} {dtypes[name]}" for name in column_names]


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema, expanding scalars to constant columns."""
    n_rows = max(len(values) for values in columns.values() if not np.isscalar(values))
    arrays = {
        name: np.full(n_rows, values) if np.isscalar(values) else values
        for name, values in columns.items()
    }
    return pa.RecordBatch.from_pydict(arrays, schema)


def row_to_columns(row: Mapping[str, object]) -> Columns:
    return {name: [value] for name, value in row.items()}


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the columns it yields to the ``ddl`` schema."""
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (to_batch(columns, schema) for columns in func(batches)),
        spark_schema(ddl),
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few result rows, ignoring keys that are not in ``ddl``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), arrow_schema(ddl)), spark_schema(ddl)
    )


def group_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into lists of about ``n_bytes``, without copying them."""
    for first_batch in batches:
        group = [first_batch]
        group_bytes = first_batch.nbytes
        while group_bytes < n_bytes and (batch := next(batches, None)) is not None:
            group.append(batch)
            group_bytes += batch.nbytes
        yield group


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into larger ones of about ``n_bytes``."""
    return map(pa.concat_batches, group_batches(batches, n_bytes))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def prefetch_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int = _PREFETCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Prefetch about ``n_bytes`` of batches at a time, for tasks whose output is as large as their input.

    This makes it unlikely that the worker's socket fills up in both directions, which can stall it.
    """
    return chain.from_iterable(group_batches(batches, n_bytes))


def find_run_starts(batch: pa.RecordBatch, column_names: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal values in the given columns."""
    is_start = np.zeros(len(batch) + 1, bool)
    is_start[0] = True
    for name in column_names:
        is_start[pc.run_end_encode(batch[name]).run_ends.to_numpy()] = True
    return np.flatnonzero(is_start[:-1])


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose, copying in blocks that fit the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _ROWS_PER_COPY):
        result[:, start : start + _ROWS_PER_COPY] = matrix[
            start : start + _ROWS_PER_COPY
        ].T
    return result


def as_transposed_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the transpose of `as_matrix`, so that each feature's values are contiguous in memory."""
    return blocked_transpose(as_matrix(column))


def iter_feature_columns(batches: Sequence[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Iterate over the values of each feature in ``features``, copying only one feature at a time."""
    return map(
        np.concatenate,
        zip(*(as_matrix(batch["features"]).T for batch in batches), strict=True),
    )


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_binary_array(rows: np.ndarray) -> pa.Array:
    """Encode each row of a non-empty array as a binary value, which Spark copies much faster than an array."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.nbytes // len(rows))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def concat_binary_runs(values: pa.Array, starts: np.ndarray) -> pa.Array:
    """Concatenate the binary values in each run delimited by ``starts``, without copying the data."""
    _, offsets, data = values.buffers()
    run_offsets = np.frombuffer(offsets, np.int32)[
        values.offset + np.append(starts, len(values))
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(run_offsets), data]
    )
