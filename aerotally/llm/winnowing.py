"""Winnowing: sparse fingerprints that are guaranteed to detect any sufficiently long duplicate.

The method is from Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (SIGMOD 2003). A *window* is a fixed number of consecutive items (words or lines),
and a *gram* is a shorter n-gram within it. Each window selects its gram with the minimum hash.
Identical windows select the same gram at the same offset, and adjacent windows usually share one.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.spans import find_equal_runs
from aerotally.operators.joins import skew_join_aggregate

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Fingerprints(NamedTuple):
    """The selected grams. Each represents the windows that begin in ``[start, stop)``."""

    key: np.ndarray
    position: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def hash_items(items: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word or line."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def winnow(hashes: np.ndarray, gram_size: int, window_size: int) -> Fingerprints:
    """Select fingerprints from a sequence of ``hashes``. Each window maps to exactly one."""
    if len(hashes) < window_size:
        return Fingerprints(np.empty(0, np.int64), *np.empty((3, 0), np.int32))
    gram_hashes = _rolling_reduce(
        hashes,
        gram_size,
        lambda left, right: (left ^ (left >> 29)) * ODD_MULTIPLIER + right,
    )
    # Pack the position into the low bits so that the minimum also locates the leftmost minimal gram.
    packed = gram_hashes & ~LOW_32_BITS_MASK | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    min_positions = (
        _rolling_reduce(packed, window_size - gram_size + 1, np.minimum)
        & LOW_32_BITS_MASK
    ).astype(np.int32)
    start, stop = find_equal_runs(min_positions)
    position = min_positions[start]
    return Fingerprints(gram_hashes[position].view(np.int64), position, start, stop)


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values


def gram_size_for_window(window_size: int) -> int:
    """Return half the window size, rounded up.

    Shorter grams cause spurious matches, while longer ones produce more fingerprints.
    """
    if window_size < 1:
        raise ValueError(f"A window needs at least one item, not {window_size}.")
    return (window_size + 1) // 2


def with_first_occurrence(occurrences: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Join each occurrence of a duplicated ``key`` to its first occurrence by ``order_by``.

    ``first`` is a struct of the ``order_by`` columns, and ``is_first`` flags that occurrence.
    Joining only to the first occurrence keeps the cost linear, regardless of key frequency.
    """
    sort_key = F.struct(*order_by)
    first_occurrences = (
        occurrences.groupBy("key")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("times"))
        .filter(F.col("times") > 1)
        .drop("times")
    )
    return skew_join_aggregate(occurrences, first_occurrences, "key").withColumn(
        "is_first", sort_key == F.col("first")
    )
