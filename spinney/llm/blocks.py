"""Hash-partition a corpus into blocks of a few megabytes that corpus-wide results can be routed back to.

Texts are compressed and shuffled once, and later passes over the blocks in the same query reuse the
shuffle files. A row's block depends only on the row itself, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from spinney.functions.arrow import prefetch_batches
from spinney.llm.exchange import (
    ADDRESS,
    Route,
    apply_by_address,
    repartition_by_address,
)
from spinney.llm.texts import Texts
from spinney.runtime import compute_task_count

# Target average text size per block. A task needs about 30 times this much memory.
BLOCK_BYTES = 6 << 20


def decompress_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Decompress a block's ``packed`` column into `Texts`."""
    decompress = zstandard.ZstdDecompressor().decompress
    return Texts.of(pa.array(map(decompress, column.to_pylist()), pa.large_binary()))


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in prefetch_batches(batches):
        compressed = pa.array(
            (compress(text.as_buffer()) for text in batch["packed"]), pa.binary()
        )
        yield batch.set_column(
            batch.schema.get_field_index("packed"), batch.field("packed"), compressed
        )


@dataclass(frozen=True)
class Block:
    """A block loaded in a task: its rows sorted by ``doc_id`` and their decompressed texts."""

    number: int
    rows: pa.Table
    texts: Texts


class Blocks:
    """The ``doc_id`` and ``text`` columns of ``docs``, plus any ``extra_columns``, partitioned into blocks.

    ``row_bytes`` is the per-document overhead added to the text size, which keeps blocks of short texts small.
    """

    def __init__(
        self, docs: DataFrame, *extra_columns: Column, row_bytes: int = 32
    ) -> None:
        text = coalesce(col("text").cast("string"), lit("")).cast("binary")
        df = docs.select(
            col("doc_id").cast("bigint"), text.alias("packed"), *extra_columns
        )
        n_bytes = (
            df.agg(F.sum(octet_length("packed").cast("bigint") + row_bytes)).first()[0]
            or 0
        )
        min_blocks = math.ceil(n_bytes / BLOCK_BYTES)
        self.count = max(min_blocks, compute_task_count(docs.sparkSession, min_blocks))
        self.route = Route(self.count)
        row_hash = xxhash64(coalesce("doc_id", xxhash64("packed")))
        df = df.withColumn(ADDRESS, pmod(row_hash, lit(self.count)).cast("int"))
        self._frame = repartition_by_address(
            df.mapInArrow(_compress, df.schema), self.count
        )

    def visit(
        self, func: Callable[..., pa.Table], ddl: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each `Block` and any ``side_inputs`` data routed to that block."""

        def process_block(
            block_id: int, rows: pa.Table, *side_tables: pa.Table
        ) -> pa.Table:
            rows = rows.sort_by([("doc_id", "ascending"), ("packed", "ascending")])
            return func(
                Block(block_id, rows, decompress_texts(rows["packed"])), *side_tables
            )

        return apply_by_address(process_block, ddl, self._frame, *side_inputs)
