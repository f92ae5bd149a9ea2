"""Half-open ranges of words or lines within a text."""

from collections.abc import Iterable, Mapping

import numpy as np

SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


def merged(spans: Iterable[Mapping[str, int]] | None) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent spans of a ``SPANS_SCHEMA`` value into sorted ranges."""
    ranges: list[tuple[int, int]] = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans or ()):
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(ranges[-1][1], stop))
        else:
            ranges.append((start, stop))
    return ranges


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = is_boundary.nonzero()[0].astype(np.int32)
    return boundaries[:-1], boundaries[1:]
