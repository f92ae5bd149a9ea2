"""Cumulative probability of an order by days since a route was first searched.

The dashboard's days-to-order buckets include only users who have already ordered, which biases
them towards fast conversions. This module uses the Kaplan-Meier estimator (1958), treating users
who have not yet ordered as right-censored observations.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.dates import partition_date_between
from aerotally.functions.nulls import all_not_null
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.staging.paths import PATH_INPUT_COLUMNS, reduce_to_paths
from aerotally.plans.staging.searches import USER_ROUTE_KEYS, select_user_route_days
from aerotally.settings import AS_OF
from aerotally.sinks.folder import materialize


def compute_time_to_order(
    paths: DataFrame, searches: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per user and route searched up to ``as_of``, with an ``ordered`` flag.

    ``days`` runs from the first search to the first order on or after it, or to ``as_of`` if none.
    """
    first_searches = (
        select_user_route_days(searches.filter(partition_date_between(last=as_of)))
        .groupBy(*USER_ROUTE_KEYS)
        .agg(F.min("day").alias("first_search"))
    )
    # The set is bounded to one entry per calendar day, however often a user books a route.
    bookings = (
        paths.withColumn("day", F.to_date("create_time"))
        .filter(all_not_null(*USER_ROUTE_KEYS) & (F.col("day") <= F.lit(as_of)))
        .groupBy(*USER_ROUTE_KEYS)
        .agg(F.collect_set("day").alias("booking_days"))
    )
    first_order_day = F.array_min(
        F.filter("booking_days", lambda day: day >= F.col("first_search"))
    )
    return first_searches.join(bookings, USER_ROUTE_KEYS, "left").select(
        "first_search",
        F.datediff(F.coalesce(first_order_day, F.lit(as_of)), "first_search").alias(
            "days"
        ),
        first_order_day.isNotNull().alias("ordered"),
    )


def estimate_conversion_curve(durations: DataFrame) -> DataFrame:
    """Estimate the daily conversion curve for each monthly cohort of first searches.

    ``undecided`` is the number at risk, and ``share_ordered`` is the estimated probability of
    ordering by the end of that day. Each window partition holds only one row per day.
    """
    daily_counts = durations.groupBy(
        F.trunc("first_search", "month").alias("search_month"), "days"
    ).agg(F.count("*").alias("ended"), F.count_if("ordered").alias("ordered"))
    cohort_window = Window.partitionBy("search_month")
    at_risk = F.sum("ended").over(cohort_window.orderBy(F.desc("days")))
    survival_prob = F.product(1 - F.col("ordered") / F.col("undecided")).over(
        cohort_window.orderBy("days")
    )
    return daily_counts.withColumn("undecided", at_risk).select(
        "search_month",
        "days",
        "undecided",
        "ordered",
        (1 - survival_prob).alias("share_ordered"),
    )


def search_to_order_curve(
    spark: SparkSession, source: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the share of newly searched routes ordered within N days, per monthly cohort."""
    data = open_datasets(spark, source)
    paths = reduce_to_paths(materialize(data.legs.select(*PATH_INPUT_COLUMNS)))
    return estimate_conversion_curve(compute_time_to_order(paths, data.searches, as_of))
