"""Join a large, possibly skewed table to a lookup table of unknown size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, expr, get, lit, pmod, sequence

from spinney.functions.lookups import array_literal
from spinney.runtime import BROADCAST_BYTES, checkpoint, get_size_setting

_NUM_HASH_BUCKETS = 1 << 14
# Key frequencies of a stream cannot be measured in advance, so every key gets this many salts.
_NUM_STREAMING_SALTS = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the JSON-serialized size of all rows, a conservative estimate of their size in memory."""
    return df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).collect()[0][0]


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts_df`` to ``lookup_df``, which has one row per ``join_key``; ``how`` is inner or left.

    Broadcasts the lookup table if its estimated size is small enough. Otherwise uses a salted join: rows
    with a hot key are spread across tasks by the ``salt_by`` column, and the lookup row is replicated per salt.
    """
    if estimate_size_bytes(lookup_df) <= get_size_setting(
        facts_df.sparkSession, BROADCAST_BYTES
    ):
        return facts_df.join(broadcast(lookup_df), join_key, how)
    n_salts = (
        lit(_NUM_STREAMING_SALTS)
        if facts_df.isStreaming
        else _compute_salt_counts(facts_df, join_key)
    )
    salted_facts_df = facts_df.withColumn(
        "_salt", pmod(expr(f"hash({salt_by})"), n_salts)
    )
    salted_lookup_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_facts_df.join(
        salted_lookup_df.hint("merge"), [join_key, "_salt"], how
    ).drop("_salt")


def map_broadcast_chunks(
    chunks: Sequence[DataFrame], map_fn: Callable[[Broadcast], DataFrame]
) -> list[DataFrame]:
    """Broadcast each chunk as an Arrow table and apply ``map_fn`` to it; the caller must check the chunk sizes.

    With multiple chunks, each result is checkpointed and its broadcast unpersisted before the next
    is sent, so that no executor holds two chunks at once.
    """
    results = []
    for chunk_df in chunks:
        broadcast_chunk = chunk_df.sparkSession.sparkContext.broadcast(
            chunk_df.toArrow().combine_chunks()
        )
        results.append(map_fn(broadcast_chunk))
        if len(chunks) > 1:
            results[-1] = checkpoint(results[-1])
            broadcast_chunk.unpersist()
    return results


def _compute_salt_counts(facts_df: DataFrame, join_key: str) -> Column:
    """Return each key's salt count: the size of its hash bucket divided by the average size, rounded up.

    At worst, this roughly doubles the size of the lookup table.
    """
    bucket = expr(f"pmod(hash({join_key}), {_NUM_HASH_BUCKETS})")
    bucket_sizes = dict(facts_df.groupBy(bucket).count().collect())
    avg_size = max(1, sum(bucket_sizes.values()) / _NUM_HASH_BUCKETS)
    return get(
        array_literal(
            [
                math.ceil(bucket_sizes.get(i, 1) / avg_size)
                for i in range(_NUM_HASH_BUCKETS)
            ],
            "int",
        ),
        bucket,
    )
