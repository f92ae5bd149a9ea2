"""Ordered window functions over groups that are too large for one task.

A window sorts each entire group in a single task. This module splits each group into ordered
blocks, such as hourly buckets, and computes the result in three steps:

1. aggregate each block to one summary row;
2. run a window over a group's summaries to get each block's carry-in from the other blocks;
3. run a window within each block and combine it with the carry-in.

Each window partition holds at most one block of rows, or one row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into the three steps in the module docstring."""

    summarize: Callable[[Column], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(col_name: str) -> Scan:
    """Build a scan for the cumulative sum of a non-null column, including the current row."""
    return Scan(
        summarize=lambda sort_key: F.sum(col_name),
        inherit=lambda sums, window: F.coalesce(
            F.sum(sums).over(_preceding_frame(window)), F.lit(0)
        ),
        finish=lambda carry_in, window: carry_in
        + F.sum(col_name).over(_cumulative_frame(window)),
    )


def group_sum(col_name: str) -> Scan:
    """Build a scan for the sum of a column over the entire group."""
    return Scan(
        summarize=lambda sort_key: F.sum(col_name),
        inherit=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        finish=lambda carry_in, window: carry_in,
    )


def lag_scan(col_name: str) -> Scan:
    """Build a scan for the previous value of a non-null column; null for a group's first row."""
    return Scan(
        summarize=lambda sort_key: F.max_by(col_name, sort_key),
        inherit=lambda last_values, window: F.lag(last_values).over(window),
        finish=lambda carry_in, window: F.coalesce(
            F.lag(col_name).over(window), carry_in
        ),
    )


def lead_scan(col_name: str) -> Scan:
    """Build a scan for the next value of a non-null column; null for a group's last row."""
    return Scan(
        summarize=lambda sort_key: F.min_by(col_name, sort_key),
        inherit=lambda first_values, window: F.lead(first_values).over(window),
        finish=lambda carry_in, window: F.coalesce(
            F.lead(col_name).over(window), carry_in
        ),
    )


def scan_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **scans: Scan
) -> DataFrame:
    """Add a column for each of ``scans``, partitioned by ``keys`` and sorted by ``order``.

    ``keys`` and ``order`` must be non-null and together form a unique key. ``block`` must be
    non-decreasing in ``order``; beyond that it affects only work distribution, never the result.
    """
    block_keys = [*keys, "_block"]
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    within_block = Window.partitionBy(*block_keys).orderBy(*order)

    # Wrap in a struct to make the join key non-nullable. A nullable key would add a null filter to
    # just one of the two reads of ``rows``, preventing them from reusing the upstream shuffle.
    with_block = rows.withColumn("_block", F.struct(block))
    summaries = with_block.groupBy(*block_keys).agg(
        *[scan.summarize(F.struct(*order)).alias(name) for name, scan in scans.items()]
    )
    carry_ins = summaries.withColumns(
        {name: scan.inherit(F.col(name), across_blocks) for name, scan in scans.items()}
    )
    return with_block.join(carry_ins, block_keys).select(
        *rows.columns,
        *[
            scan.finish(F.col(name), within_block).alias(name)
            for name, scan in scans.items()
        ],
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
