"""Exact medians for groups of any size.

Spark's built-in ``median`` collects every distinct value of a group in one aggregation buffer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.operators.scan import group_sum, running_sum, scan_in_blocks


def middle_values(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    **aggregates: Column
) -> DataFrame:
    """Return each group's ``lower_middle`` and ``upper_middle`` values, plus any ``aggregates``.

    ``histogram`` has one row per group and non-negative ``value``, with its ``count``. The two
    middle values are equal if the group's total count is odd.
    """
    # Bucketing by square root keeps both block count and block size near sqrt(value range).
    cumulative = scan_in_blocks(
        histogram,
        keys,
        order=[value],
        block=F.floor(F.sqrt(value)),
        _reached=running_sum(count),
        _total=group_sum(count),
    )
    midpoint_delta = F.col("_reached") * 2 - F.col("_total")
    return cumulative.groupBy(*keys).agg(
        F.min(F.when(midpoint_delta >= 0, F.col(value))).alias("lower_middle"),
        F.min(F.when(midpoint_delta > 0, F.col(value))).alias("upper_middle"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
