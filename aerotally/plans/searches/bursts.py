"""Detection of devices with bursty search traffic, such as gateways and bots."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import HOUR, time_bucket
from aerotally.operators.scan import running_sum, scan_in_blocks
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.staging.searches import get_distinct_timed_searches
from aerotally.sinks.folder import materialize

BURST_THRESHOLD = 30


def find_burst_devices(
    searches: DataFrame, threshold: int = BURST_THRESHOLD, window: timedelta = HOUR
) -> DataFrame:
    """Return the devices with at least ``threshold`` searches in any sliding time ``window``.

    A window overlaps at most two buckets of the same length, so one of them holds at least half of
    a burst's searches. This cheap prefilter drops nearly all devices before the exact count.
    """
    bucket_counts = searches.groupBy(
        "phoneid", time_bucket(F.col("search_time"), window)
    ).count()
    candidates = (
        bucket_counts.filter(F.col("count") * 2 >= threshold)
        .select("phoneid")
        .distinct()
    )
    candidate_searches = searches.join(materialize(candidates), "phoneid", "semi")
    candidate_searches = materialize(
        get_distinct_timed_searches(candidate_searches, "uid")
    )
    totals = candidate_searches.groupBy("phoneid").agg(
        F.count("*").alias("searches"), F.count_distinct("uid").alias("accounts")
    )
    peaks = compute_peak_search_counts(candidate_searches, window).filter(
        F.col("peak_searches") >= threshold
    )
    return peaks.join(totals, "phoneid")


def compute_peak_search_counts(searches: DataFrame, window: timedelta) -> DataFrame:
    """Return each device's peak search count in a sliding ``window`` and when it first occurred.

    Each search emits +1 at its timestamp and -1 one window later. The running sum of these deltas
    gives the count in linear time, whereas a sliding window frame is quadratic.
    """
    search_time = F.col("search_time")
    start_event = F.struct(search_time.alias("time"), F.lit(1).alias("step"))
    end_event = F.struct(
        (search_time + F.lit(window)).alias("time"), F.lit(-1).alias("step")
    )
    deltas = (
        searches.select("phoneid", F.inline(F.array(start_event, end_event)))
        .groupBy("phoneid", "time")
        .agg(F.sum("step").alias("step"))
    )
    rolling_counts = scan_in_blocks(
        deltas,
        ["phoneid"],
        ["time"],
        time_bucket(F.col("time"), HOUR),
        load=running_sum("step"),
    )
    return rolling_counts.groupBy("phoneid").agg(
        F.max("load").alias("peak_searches"),
        F.min_by("time", F.struct(-F.col("load"), "time")).alias("peak_time"),
    )


def heavy_searchers(
    spark: SparkSession, source: str, *, threshold: int = BURST_THRESHOLD
) -> DataFrame:
    """Find the devices whose bursts of searches within an hour inflate the search metrics."""
    return find_burst_devices(open_datasets(spark, source).searches, threshold)
