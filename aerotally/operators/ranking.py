"""Deterministic rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, measure_col: str, tiebreak_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``measure_col``, then ascending ``tiebreak_col``, nulls last."""
    return df.orderBy(*_rank_order(measure_col, tiebreak_col)).limit(n)


def top_n_per_group(
    df: DataFrame, key: str, measure_col: str, tiebreak_col: str, n: int
) -> DataFrame:
    """Return the ``top_n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies a row-number limit before the shuffle, so each task shuffles at most
    ``n`` rows per group regardless of group size.
    """
    window = Window.partitionBy(key).orderBy(*_rank_order(measure_col, tiebreak_col))
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row of each group when sorted by ``order_cols``.

    Uses an aggregate rather than a window, so large groups are pre-aggregated before the shuffle
    and streaming DataFrames are supported.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    last_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("last")
    )
    return last_rows.select(*keys, "last.*").select(*df.columns)


def _rank_order(measure_col: str, tiebreak_col: str) -> list[Column]:
    return [F.desc_nulls_last(measure_col), F.asc_nulls_last(tiebreak_col)]
