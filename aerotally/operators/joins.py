"""Joins on skewed keys."""

from pyspark.sql import Column, DataFrame

MAX_PARTITIONS = 2**31 - 1


def skew_join_aggregate(
    df: DataFrame,
    aggregated: DataFrame,
    on: str | list[str] | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, splitting hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both join sides come directly
    from a shuffle. An aggregate is already partitioned by its key, so a plain join would reuse
    that partitioning and send all rows of a hot key to one task. The ``coalesce`` merges no
    partitions; it only hides the aggregate's output partitioning from the planner. Spark still
    broadcasts the aggregate if its measured size is small enough.
    """
    return df.join(aggregated.coalesce(MAX_PARTITIONS), on, how)
