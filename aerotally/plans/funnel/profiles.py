"""User profiles of search and purchase activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import partition_date
from aerotally.plans.staging.datasets import open_datasets


def summarize_user_activity(legs: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row of search and order statistics per searching device or buyer ID."""
    users = _aggregate_user_searches(searches).join(
        _aggregate_user_orders(legs), "user_id", "full"
    )
    return users.fillna(0, ["searches", "orders"])


def _aggregate_user_searches(searches: DataFrame) -> DataFrame:
    destinations = (
        searches.filter(F.col("phoneid").isNotNull())
        .groupBy(F.col("phoneid").alias("user_id"), "arrcity")
        .agg(
            F.count("*").alias("searches"),
            F.min("search_day").alias("first_search_day"),
            F.max("search_day").alias("last_search_day"),
        )
    )
    sort_key = F.struct(F.col("arrcity").isNull(), -F.col("searches"), "arrcity")
    return destinations.groupBy("user_id").agg(
        F.sum("searches").alias("searches"),
        F.min("first_search_day").alias("first_search_day"),
        F.max("last_search_day").alias("last_search_day"),
        F.min(sort_key)["arrcity"].alias("top_destination"),
    )


def _aggregate_user_orders(legs: DataFrame) -> DataFrame:
    return (
        legs.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("price").alias("spend"),
            F.max(partition_date()).alias("last_order_day"),
        )
    )


def user_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per user, combining search behaviour with international purchases."""
    data = open_datasets(spark, source)
    return summarize_user_activity(data.legs, data.searches)
