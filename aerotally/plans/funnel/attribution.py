"""Last-touch attribution of orders to searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.asof import asof_join
from aerotally.operators.joins import skew_join_aggregate
from aerotally.plans.staging.datasets import open_datasets
from aerotally.sinks.folder import materialize


def attribute_orders(legs: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each order to its buyer's latest search at or before booking, regardless of route.

    Ties are broken by highest search ID. Orders with no matching search are retained.
    """
    orders = materialize(
        legs.groupBy("order_id").agg(
            F.max("user_id").alias("user_id"), F.min("create_time").alias("booked_at")
        )
    )
    events = searches.select(
        F.col("phoneid").alias("user_id"),
        "search_id",
        "depcity",
        "arrcity",
        "search_time",
    )
    # Scan the log once, keeping the small subset of searches made up to each buyer's last order.
    buyers = orders.groupBy("user_id").agg(F.max("booked_at").alias("last_booked_at"))
    within_cutoff = F.col("search_time") <= F.col("last_booked_at")
    events = (
        skew_join_aggregate(events, buyers, "user_id")
        .filter(within_cutoff)
        .drop("last_booked_at")
    )
    return asof_join(
        orders, materialize(events), "user_id", "booked_at", event_time="search_time"
    )


def last_search_before_order(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each international order to the buyer's last search before booking."""
    data = open_datasets(spark, source)
    return attribute_orders(data.legs, data.searches)
