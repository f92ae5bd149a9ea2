"""Sessionization of each device's searches into visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import time_bucket
from aerotally.functions.nulls import all_not_null
from aerotally.operators.sessions import label_sessions
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.staging.searches import get_distinct_timed_searches
from aerotally.sinks.folder import materialize

# Inactivity timeout: a longer gap between two searches starts a new visit.
VISIT_GAP = timedelta(minutes=30)

# Gap-sized slots per time block (one day by default). Blocks reduce skew from high-volume devices.
SLOTS_PER_BLOCK = 48


def sessionize_searches(
    legs: DataFrame, searches: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Return one row per visit, flagged ``booked`` if the device booked during it or within ``gap``.

    Each time block is sessionized separately. Only visits that overlap a block's first or last slot
    can continue in another block, so only those are shuffled again.
    """
    slot = time_bucket(F.col("search_time"), gap).alias("slot")
    intervals = (
        get_distinct_timed_searches(searches, "arrcity")
        .groupBy("phoneid", slot, "arrcity")
        .agg(
            F.count("*").alias("searches"),
            F.min("search_time").alias("session_start"),
            F.max("search_time").alias("session_end"),
        )
        .drop("slot")
    )
    block_visits = materialize(
        _sessionize_blocks(_mark_booked(intervals, legs, gap), gap)
    )

    bounds = F.col("session_start"), F.coalesce("session_end", "session_start")
    first_slot, last_slot = [
        F.pmod(time_bucket(bound, gap), SLOTS_PER_BLOCK) for bound in bounds
    ]
    is_complete = (first_slot > 0) & (last_slot < SLOTS_PER_BLOCK - 1)
    return (
        block_visits.filter(is_complete)
        .unionByName(_merge_partial_visits(block_visits.filter(~is_complete), gap))
        .filter(F.col("searches") > 0)
        .withColumn("destinations", F.size("destinations").cast("long"))
    )


def _mark_booked(intervals: DataFrame, legs: DataFrame, gap: timedelta) -> DataFrame:
    """Add bookings as intervals with a null end, so they can join a visit without extending it.

    A visit plus its trailing gap is at least one slot long. If it contains any booking in a slot,
    it must contain the first or the last, so the others can be dropped.
    """
    booking_times = F.array_distinct(
        F.array(F.min("create_time"), F.max("create_time"))
    )
    bookings = (
        legs.filter(all_not_null("user_id", "create_time"))
        .groupBy(
            F.col("user_id").alias("phoneid"), time_bucket(F.col("create_time"), gap)
        )
        .agg(booking_times.alias("times"))
        .select("phoneid", F.explode("times").alias("session_start"))
    )
    return intervals.unionByName(bookings, allowMissingColumns=True)


def _sessionize_blocks(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each time block separately. Bookings outside a visit have null ``searches``."""
    partition_cols = ["phoneid", "block"]
    block_intervals = intervals.withColumn(
        "block", time_bucket(F.col("session_start"), gap * SLOTS_PER_BLOCK)
    )
    return (
        label_sessions(block_intervals, partition_cols, gap)
        .groupBy(*partition_cols, F.col("session").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("searches").alias("searches"),
            F.collect_set("arrcity").alias("destinations"),
            F.bool_or(F.isnull("session_end")).alias("booked"),
        )
        .drop("block")
    )


def _merge_partial_visits(partial_visits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial visits across adjacent blocks and deduplicate their destinations."""
    is_first_exploded_row = F.col("place").isNull() | (F.col("place") == 0)
    return (
        label_sessions(partial_visits, "phoneid", gap)
        .select("*", F.posexplode_outer("destinations").alias("place", "arrcity"))
        .groupBy("phoneid", F.col("session").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum(F.when(is_first_exploded_row, F.col("searches"))).alias("searches"),
            F.collect_set("arrcity").alias("destinations"),
            F.bool_or("booked").alias("booked"),
        )
    )


def search_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each device's searches into visits and flag those that led to a booking."""
    data = open_datasets(spark, source)
    return sessionize_searches(data.legs, data.searches)
