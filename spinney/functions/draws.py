"""Deterministic random draws that depend only on their keys, so task retries and reruns are reproducible."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# Above this mean, the normal approximation to the Poisson distribution has an error below 1e-6.
_MAX_TABLE_MEAN = 1e10


def uniform(key: str) -> Column:
    """Return a uniform value in [0, 1) derived from the hash of the column ``key``."""
    return expr(f"shiftrightunsigned(xxhash64({key}), 11) / {2**53}D")


def random_bits(keys: np.ndarray, draw_no: np.ndarray | int) -> np.ndarray:
    """Generate 64 pseudorandom bits per integer key and draw number. The results can be reused as keys."""
    increment, multiplier1, multiplier2 = _SPLITMIX
    bits = keys.astype(np.uint64) + increment * (
        np.atleast_1d(draw_no).astype(np.uint64) + 1
    )
    bits = (bits ^ (bits >> 30)) * multiplier1
    bits = (bits ^ (bits >> 27)) * multiplier2
    return bits ^ (bits >> 31)


def poisson(mean: float, bits: np.ndarray) -> np.ndarray:
    """Convert random bits to Poisson(``mean``) counts using inverse transform sampling."""
    if mean > _MAX_TABLE_MEAN:
        radii = np.sqrt(-2 * np.log(((bits >> 32) + 0.5) / 2**32))
        angles = (bits & 0xFFFFFFFF) * (math.tau / 2**32)
        return round(mean) + np.rint(math.sqrt(mean) * radii * np.cos(angles)).astype(
            np.int64
        )
    half_width = 9 * math.sqrt(mean) + 20
    min_count = max(0, math.floor(mean - half_width))
    log_weights = np.cumsum(
        np.r_[0, math.log(mean) - np.log(np.arange(min_count + 1, mean + half_width))]
    )
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return min_count + np.searchsorted(
        cumulative / cumulative[-1], (bits >> 11) / 2.0**53, "right"
    )


def poisson_series(means: np.ndarray, keys: np.ndarray, n_draws: int) -> np.ndarray:
    """Return one row of ``n_draws`` independent Poisson draws for each (mean, key) pair."""
    draws = np.zeros((len(means), n_draws), np.int64)
    for mean in np.unique(means[means > 0]):
        rows = np.flatnonzero(means == mean)
        draws[rows] = poisson(
            float(mean), random_bits(keys[rows, None], np.arange(n_draws))
        )
    return draws
