"""Iteration of a DataFrame transformation until convergence."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame

from aerotally.sinks.folder import scratch_folder


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` to ``df`` repeatedly until the ``until`` predicate is true.

    Each iteration is materialized to the shared scratch folder. This truncates the lineage, so
    losing an executor recomputes only part of one iteration. Only the latest iteration is kept.
    """
    scratch = scratch_folder(df.sparkSession)
    df = scratch.write("pass-0", df)
    for iteration in count(1):
        if until(df):
            break
        df = scratch.write(f"pass-{iteration}", step(df))
        scratch.drop(f"pass-{iteration - 1}")
    return df
