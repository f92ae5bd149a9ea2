"""As-of join: match each row to the latest event at or before its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.dates import HOUR, time_bucket
from aerotally.functions.nulls import all_not_null
from aerotally.operators.joins import skew_join_aggregate


def asof_join(
    df: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """Left-join each row to the latest event with the same ``key`` at or before ``row_time``.

    Timestamp ties resolve to the event with the greatest values in its other columns. Unmatched
    rows get nulls, and null keys and timestamps never match. ``df`` is scanned multiple times.

    To avoid a many-to-many join or sorting all of a key's events in one task, data is bucketed by
    key and hour. Each bucket with rows in ``df`` gets a timeline with one entry per timestamp,
    combining those rows (the probes), that hour's events and the last event before the hour. The
    latest event is then forward-filled along the timeline.
    """
    event_columns = [name for name in events.columns if name != key]
    event_struct = F.struct(
        event_time, *[name for name in event_columns if name != event_time]
    )
    bucketed_events = events.filter(all_not_null(key, event_time)).select(
        key,
        time_bucket(F.col(event_time), HOUR).alias("_hour"),
        event_struct.alias("_event"),
    )
    probes = df.filter(all_not_null(key, row_time)).select(
        key,
        time_bucket(F.col(row_time), HOUR).alias("_hour"),
        row_time,
        F.lit(True).alias("_asked"),
    )
    probe_hours = probes.drop(row_time).distinct()
    same_hour_events = skew_join_aggregate(
        bucketed_events, probe_hours, [key, "_hour"], "semi"
    )
    candidate_events = same_hour_events.unionByName(
        _last_event_before_hour(bucketed_events, probe_hours, key)
    )

    timeline = _merge_timelines(
        candidate_events.withColumn(row_time, F.col("_event")[event_time]),
        probes,
        key,
        "_hour",
        row_time,
    )
    latest_event = F.max("_event").over(
        Window.partitionBy(key, "_hour").orderBy(row_time)
    )
    matches = timeline.withColumn("_event", latest_event).filter("_asked")
    return df.join(matches, [key, row_time], "left").select(
        *df.columns, *[F.col("_event")[name].alias(name) for name in event_columns]
    )


def _last_event_before_hour(
    events: DataFrame, probe_hours: DataFrame, key: str
) -> DataFrame:
    """Return the latest event before each probe hour. Window partitions have one row per hour."""
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_timeline = _merge_timelines(events, probe_hours, key, "_hour")
    return (
        hourly_timeline.withColumn("_event", F.max("_event").over(preceding_window))
        .filter("_asked")
        .drop("_asked")
    )


def _merge_timelines(events: DataFrame, probes: DataFrame, *grain: str) -> DataFrame:
    """Return one row per ``grain`` with its latest event and a flag for whether it has a probe."""
    return (
        events.unionByName(probes, allowMissingColumns=True)
        .groupBy(*grain)
        .agg(F.max("_event").alias("_event"), F.bool_or("_asked").alias("_asked"))
    )
