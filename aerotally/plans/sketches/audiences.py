"""Approximate distinct counts of users and devices, based on sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import partition_date
from aerotally.functions.nulls import all_not_null
from aerotally.plans.staging.datasets import open_datasets
from aerotally.sinks.folder import OutputFolder

SKETCH_TABLE = "destination_month_sketches"
ALL_TIME = "all"
ROLLING_DAYS = (1, 7, 30)

# Sketches with 2 ** 14 entries have a standard error of about 0.8%, so 5% is six standard errors.
LOG2_SKETCH_SIZE = 14


def build_destination_month_sketches(searches: DataFrame) -> DataFrame:
    """Compute an exact search count and a HyperLogLog sketch of users per destination and month."""
    return (
        searches.filter(all_not_null("arrcity", "search_day"))
        .groupBy("arrcity", F.substring("dt", 1, 7).alias("period"))
        .agg(
            F.count("*").alias("timesnum"),
            F.hll_sketch_agg("uid", LOG2_SKETCH_SIZE).alias("people"),
        )
    )


def estimate_users_per_destination(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time distinct users per destination from monthly ``sketches``."""
    all_time_sketches = sketches.groupBy(
        "arrcity", F.lit(ALL_TIME).alias("period")
    ).agg(
        F.sum("timesnum").alias("timesnum"), F.hll_union_agg("people").alias("people")
    )
    return sketches.unionByName(all_time_sketches).select(
        "arrcity",
        "period",
        "timesnum",
        F.hll_sketch_estimate("people").alias("peoplesnum"),
    )


def estimate_rolling_active_devices(searches: DataFrame) -> DataFrame:
    """Estimate active devices over the trailing 1, 7 and 30 days for each day with searches.

    Each daily sketch is exploded to the dates it contributes to, avoiding an unpartitioned window.
    """
    daily_sketches = (
        searches.filter(F.col("search_day").isNotNull())
        .groupBy("search_day")
        .agg(
            F.count("*").alias("searches"),
            F.hll_sketch_agg("phoneid", LOG2_SKETCH_SIZE).alias("devices"),
        )
    )
    age_days = F.col("age")

    def estimate_active_devices(window_days: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(age_days < window_days, F.col("devices"))
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"devices_{window_days}d")

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ROLLING_DAYS) - 1)))
        )
        .groupBy(F.date_add("search_day", age_days).alias("search_day"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("searches"))).alias("searches"),
            *map(estimate_active_devices, ROLLING_DAYS),
        )
        .filter(F.col("searches").isNotNull())
    )


def estimate_monthly_overlap(headers: DataFrame, searches: DataFrame) -> DataFrame:
    """Estimate distinct searching devices, buyers and their intersection per month.

    Uses Theta sketches because, unlike HyperLogLog, they support intersection.
    """
    search_events = searches.select(F.col("search_day").alias("day"), "phoneid")
    purchase_events = headers.select(partition_date().alias("day"), "user_id")
    sketches = (
        search_events.unionByName(purchase_events, allowMissingColumns=True)
        .filter(F.col("day").isNotNull())
        .groupBy(F.trunc("day", "month").alias("activity_month"))
        .agg(
            F.theta_sketch_agg("phoneid", LOG2_SKETCH_SIZE).alias("searchers"),
            F.theta_sketch_agg("user_id", LOG2_SKETCH_SIZE).alias("buyers"),
        )
    )
    searcher_count = F.theta_sketch_estimate("searchers")
    buyer_count = F.theta_sketch_estimate("buyers")
    overlap_count = F.theta_sketch_estimate(F.theta_intersection("searchers", "buyers"))
    return sketches.select(
        "activity_month",
        searcher_count.alias("searchers"),
        buyer_count.alias("buyers"),
        F.least(overlap_count, searcher_count, buyer_count).alias("buyusers"),
    )


def approx_destination_people(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write a sketch per destination and month, and estimate monthly and all-time users."""
    sketches = build_destination_month_sketches(open_datasets(spark, source).searches)
    return estimate_users_per_destination(
        OutputFolder(spark, output).write(SKETCH_TABLE, sketches)
    )


def approx_rolling_searchers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the daily, weekly and monthly active searching devices for every day."""
    return estimate_rolling_active_devices(open_datasets(spark, source).searches)


def approx_search_to_buy(spark: SparkSession, source: str) -> DataFrame:
    """Estimate monthly counts of distinct IDs that searched, purchased, and did both."""
    datasets = open_datasets(spark, source)
    return estimate_monthly_overlap(datasets.headers, datasets.searches)
