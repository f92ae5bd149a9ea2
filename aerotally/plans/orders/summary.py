"""Denormalized summary with one row per order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.staging.orders import compute_order_totals


def summarize_orders(legs: DataFrame) -> DataFrame:
    """Return each order's buyer, passenger and leg counts, flags, lead time and fare."""
    return compute_order_totals(legs).select(
        "order_id",
        "user_id",
        "passengers",
        "legs",
        "connecting",
        "insured",
        "booked_at",
        F.datediff("departs_at", "booked_at").alias("lead_days"),
        "fare",
    )


def order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per international order, for drilling down from the dashboard's totals."""
    return summarize_orders(open_datasets(spark, source).legs)
