"""Frequently searched routes (heavy hitters), detected with a frequent-items sketch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.nulls import all_not_null
from aerotally.plans.staging.datasets import open_datasets

MIN_SHARE = 0.002

# Spark allocates 2 ** 14 counters to track 10,000 items. The count error is then at most
# ERROR_SHARE of the total row count, regardless of the number of merges.
MAX_TRACKED_ROUTES = 10_000
ERROR_SHARE = 3.5 / 2**14

# Partial sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 512


def find_frequent_routes(
    searches: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return all routes with at least ``min_share`` of searches, with estimated counts.

    May include false positives just below the threshold. The log is scanned once and only
    sketches are shuffled, even if malformed codes inflate the route cardinality.
    """
    if min_share <= 2 * ERROR_SHARE:
        raise ValueError(
            f"min_share must be above {2 * ERROR_SHARE:.5f}, got {min_share}."
        )
    max_tracked = F.lit(MAX_TRACKED_ROUTES)
    # The sketch takes one string per row. Codes may contain any character, so use a length
    # prefix instead of a delimiter to mark where the departure code ends.
    route_key = F.concat(
        F.length("depcity").cast("string"), F.lit(":"), "depcity", "arrcity"
    )
    merged_sketch = (
        searches.filter(all_not_null("depcity", "arrcity"))
        .select(
            route_key.alias("route"),
            (F.spark_partition_id() % MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.call_function("approx_top_k_accumulate", "route", max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("total_searches"),
        )
        # Without a grouping key, a task that has no sketch to combine fails.
        .groupBy(F.lit("all").alias("group"))
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
            F.sum("total_searches").alias("total_searches"),
        )
    )
    estimates = F.call_function("approx_top_k_estimate", "sketch", max_tracked)
    key_parts = F.split("item", ":", 2)
    dep_length = key_parts[0].cast("int")
    codes = key_parts[1]
    return (
        merged_sketch.select(F.inline(estimates), "total_searches")
        .filter(F.col("count") >= (min_share - ERROR_SHARE) * F.col("total_searches"))
        .select(
            F.left(codes, dep_length).alias("depcity"),
            F.substr(codes, dep_length + 1).alias("arrcity"),
            F.col("count").alias("timesnum"),
            "total_searches",
        )
    )


def approx_frequent_routes(
    spark: SparkSession, source: str, *, min_share: float = MIN_SHARE
) -> DataFrame:
    """Find the most searched routes, with approximate counts."""
    return find_frequent_routes(open_datasets(spark, source).searches, min_share)
