"""Mix data sources according to target weights that change over the course of training.

Each source has a weight, which sets its word budget, and a schedule, which sets its sampling rate over
time. Integrating the schedule gives the source's cumulative word count. Its documents repeat in the same
seeded order on every pass, and each is scheduled at the time that count reaches its midpoint. The
cumulative word count across all sources at that time is the document's position in the training stream.
"""

from __future__ import annotations

from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from spinney.llm.texts import WORD_PATTERN, sanitized_text
from spinney.operators.joins import join_lookup
from spinney.operators.ordering import with_running_totals
from spinney.runtime import checkpoint

# Null-safe join key that preserves the sort order of the source column, with nulls last.
_SOURCE_KEY = "coalesce(concat('+', source), '-') AS source_key"


def assign_round_robin_weights(
    docs: DataFrame, *choices: tuple[float, list[float]]
) -> DataFrame:
    """Assign the (weight, schedule) ``choices`` round-robin to sources sorted by code point, nulls last."""
    sources = checkpoint(
        docs.select("source")
        .distinct()
        .selectExpr("source", _SOURCE_KEY, "0 AS mix", "1 AS one")
    )
    choice_idx = (col("running_one") - 1) % len(choices)
    weights = array(*(lit(float(weight)) for weight, _ in choices))
    schedules = array(*(lit(list(map(float, schedule))) for _, schedule in choices))
    ranked = with_running_totals(sources, ["mix"], ["source_key"], ["one"])
    return ranked.select(
        "source",
        weights[choice_idx].alias("weight"),
        schedules[choice_idx].alias("schedule"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and where each document appears in a mix of ``scale`` times the word count of ``docs``.

    Reads ``doc_id``, ``source`` and ``text``. ``weights`` has one row per ``source`` with its ``weight`` and
    ``schedule``. A schedule lists relative rates at two or more evenly spaced times from the start of training
    to its end, and is linearly interpolated. All schedules must have the same length. The word budget is
    allocated by weight, each source is capped at ``max_passes`` times its size, and the excess is redistributed.

    Returns one row per input row with ``doc_id``, ``source``, ``lot`` (the seeded hash used as the sort key),
    ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (words sampled) and ``positions`` (the
    word offset of each occurrence's midpoint). Documents are never split, so a source can miss its target by
    at most half a document.

    A null source is treated as its own source. Null or zero-word texts and sources without a weight are never
    sampled. Duplicate rows are preserved and sampled together. Empty input gives empty output.
    """
    if not (scale >= 0 and max_passes >= 1):
        raise ValueError("scale must not be negative and max_passes must be at least 1")
    word_count = regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("bigint")
    doc_stats = docs.select(
        "doc_id",
        "source",
        expr(_SOURCE_KEY),
        _sampling_hash(seed).alias("lot"),
        word_count.alias("size"),
    )
    doc_stats = checkpoint(
        doc_stats.groupBy(doc_stats.columns)
        .count()
        .withColumn("words", expr("size * count"))
    )
    sources = _with_targets(doc_stats, weights, scale, max_passes)
    ordered = with_running_totals(
        doc_stats, ["source_key"], ["lot"], ["words"]
    ).withColumnRenamed("total_words", "source_size")
    midpoint = col("running_words") - col("words") / 2
    passes = when(
        col("size") > 0, floor((col("target") - midpoint) / col("source_size")) + 1
    ).otherwise(0)
    target_fractions = transform(
        array_repeat(lit(0), passes.cast("int")),
        lambda _, pass_idx: (pass_idx * col("source_size") + midpoint) / col("target"),
    )
    total_rates = _compute_total_rates(sources)
    return (
        join_lookup(ordered, sources, "source_key", salt_by="lot")
        .withColumn(
            "positions",
            transform(
                target_fractions, lambda fraction: _position(fraction, total_rates)
            ),
        )
        .withColumn("copy", expr("explode(sequence(1, count))"))
        .withColumn("taken", expr("size * size(positions)"))
        .select(
            "doc_id",
            "source",
            "lot",
            "size",
            "source_size",
            "target",
            "taken",
            "positions",
        )
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` according to `plan_mix`, keeping all columns, and sort globally by position."""
    plan = (
        plan_mix(docs, weights, scale, max_passes, seed)
        .where("taken > 0")
        .select("doc_id", "lot", "positions")
    )
    hashed_docs = docs.select(
        struct("*").alias("row"), _sampling_hash(seed).alias("row_lot")
    )
    sampled_docs = hashed_docs.join(
        plan.distinct(), expr("row.doc_id <=> doc_id AND row_lot = lot")
    )
    return (
        sampled_docs.withColumn("position", explode("positions"))
        .orderBy("position", "lot")
        .select("row.*")
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(
        lit(seed), "doc_id", isnull("source"), "source", isnull("text"), "text"
    )


def _with_targets(
    doc_stats: DataFrame, weights: DataFrame, scale: float, max_passes: int
) -> DataFrame:
    """Compute each source's word ``target``, its ``rates`` normalized to integrate to 1, and their CDF (``due``)."""
    sizes = doc_stats.groupBy("source_key").agg(F.sum("words").alias("words"))
    nonzero_weights = weights.selectExpr(
        _SOURCE_KEY, "double(weight)", "CAST(schedule AS array<double>)"
    ).where("weight <> 0")
    sources = checkpoint(
        sizes.join(nonzero_weights, "source_key", "left").withColumn(
            "most", col("words") * max_passes
        )
    )
    valid_expr = "weight > 0 AND size(schedule) > 1 AND forall(schedule, x -> x >= 0) AND array_max(schedule) > 0"
    finite_expr = "weight + array_max(schedule) < double('inf')"
    n_words, has_invalid_weights = sources.selectExpr(
        "coalesce(sum(words), 0)",
        f"any(weight IS NOT NULL AND ({valid_expr} AND {finite_expr}) IS NOT TRUE) "
        "OR min(size(schedule)) < max(size(schedule)) OR count(*) > count(DISTINCT source_key)",
    ).first()
    if has_invalid_weights:
        raise ValueError(
            "a source takes one weight and one schedule, finite, not negative and of the common length"
        )

    # Redistributing the excess can only increase words per unit weight, so iterate until no new source is capped.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        capped = col("weight") * words_per_weight >= col("most")
        totals = sources.agg(
            count_if(capped),
            F.sum(when(capped, col("most"))),
            F.sum(when(~capped, col("weight"))),
        )
        n_capped, capped_words, uncapped_weight = totals.first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (scale * n_words - (capped_words or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped

    trapezoid_step = "(sums, at) -> array_append(sums, sums[at] + (schedule[at] + schedule[at + 1]) / 2)"
    cumulative_sums = expr(
        f"aggregate(sequence(0, size(schedule) - 2), array(0D), {trapezoid_step})"
    )
    return sources.withColumn("sums", cumulative_sums).select(
        "source_key",
        least(
            coalesce("weight", lit(0.0)) * words_per_weight, col("most").cast("double")
        ).alias("target"),
        expr("transform(schedule, x -> x / array_max(sums)) AS rates"),
        expr("transform(sums, x -> x / array_max(sums)) AS due"),
    )


def _compute_total_rates(sources: DataFrame) -> list[float]:
    """Sum words per interval across sources at each schedule point. Decimals keep the sum order-independent."""
    rates = sources.selectExpr("target", "posexplode(rates) AS (time, rate)")
    totals = (
        rates.groupBy("time")
        .agg(expr("sum(CAST(target * rate AS decimal(28, 6)))"))
        .collect()
    )
    return [float(total) for _, total in sorted(totals)] or [0.0, 0.0]


def _position(fraction: Column, total_rates: list[float]) -> Column:
    """Return the cumulative word count across all sources when this source reaches ``fraction`` of its target."""
    interval = least(size(F.filter("due", lambda x: x < fraction)), size("due") - 1) - 1
    start = col("rates")[interval]
    end = col("rates")[interval + 1]
    remainder = fraction - col("due")[interval]
    time = (
        2
        * remainder
        / (
            start
            + sqrt(greatest(start * start + 2 * (end - start) * remainder, lit(0.0)))
        )
    )
    rates = lit(total_rates)
    offsets = lit([0.0, *accumulate(sum(pair) / 2 for pair in pairwise(total_rates))])
    return (
        offsets[interval]
        + rates[interval] * time
        + (rates[interval + 1] - rates[interval]) * time * time / 2
    )
