"""Sessionize events by key, starting a new session when inactivity exceeds a gap.

Spark's ``session_window`` sorts all events for a key in one task. This module first pre-aggregates
events into time buckets as wide as the gap. Inactivity within a bucket cannot exceed the gap, so a
bucket is never split across sessions, and even a hot key has at most one row per bucket.

A span is a row containing the key, ``session_start`` and ``session_end``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.dates import time_bucket


def bucket_spans(
    events_df: DataFrame, key_col: str, time_col: str, gap: timedelta, count_as: str
) -> DataFrame:
    """Aggregate events into one span per key and time bucket (``slot``), from first to last event."""
    return events_df.groupBy(
        key_col, time_bucket(F.col(time_col), gap).alias("slot")
    ).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        F.count("*").alias(count_as),
    )


def label_sessions(
    spans_df: DataFrame, key_cols: str | list[str], gap: timedelta
) -> DataFrame:
    """Add a ``session`` column with the start time of each span's session. Spans may overlap."""
    window_spec = Window.partitionBy(key_cols).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_previous_end.isNull() | (
        F.col("session_start") - max_previous_end > F.lit(gap)
    )
    marked_spans_df = spans_df.withColumn(
        "session", F.when(is_new_session, F.col("session_start"))
    )
    return marked_spans_df.withColumn("session", F.max("session").over(window_spec))


def merge_spans(
    spans_df: DataFrame, key_col: str, gap: timedelta, count: str
) -> DataFrame:
    """Merge spans into one span per session, summing the column named by ``count``."""
    return (
        label_sessions(spans_df, key_col, gap)
        .groupBy(key_col, F.col("session").alias("session_start"))
        .agg(F.max("session_end").alias("session_end"), F.sum(count).alias(count))
    )
