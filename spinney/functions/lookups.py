"""Constant arrays in a plan, and binary search over them."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """A constant array of numbers, lists or dicts, sent to the JVM in one call however long."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def with_bucket_index(
    frame: DataFrame, name: str, value: str, cuts: Sequence, cut_type: str
) -> DataFrame:
    """Add ``name``: how many of the ascending ``cuts`` lie below the expression ``value``.

    The search is unrolled into one projection per bit, so that it stays inside generated code.
    """
    frame = frame.withColumns({"_cuts": array_literal(cuts, cut_type), name: lit(0)})
    for bit in reversed(range(len(cuts).bit_length())):
        further = f"{name} + {1 << bit}"
        frame = frame.withColumn(
            name, expr(f"IF(get(_cuts, {further} - 1) < {value}, {further}, {name})")
        )
    # A generator stops later filters, which would otherwise be pushed through every step and triple in each.
    return frame.selectExpr(f"* EXCEPT (_cuts, {name})", f"stack(1, {name}) AS {name}")
