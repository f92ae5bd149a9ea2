"""Booking curves: cumulative orders by lead time for each departure month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.nulls import all_not_null
from aerotally.plans.staging.datasets import open_datasets


def compute_booking_curve(legs: DataFrame) -> DataFrame:
    """Count orders by departure month and lead days, with running totals from the longest lead.

    Each window partition has one row per lead day, regardless of order volume.
    """
    orders = legs.groupBy("order_id").agg(
        F.min("dep_time").alias("departs_at"), F.min("create_time").alias("booked_at")
    )
    order_counts = (
        orders.filter(all_not_null("departs_at", "booked_at"))
        .groupBy(
            F.trunc("departs_at", "month").alias("dep_month"),
            F.greatest(F.datediff("departs_at", "booked_at"), F.lit(0)).alias(
                "lead_days"
            ),
        )
        .agg(F.count("*").alias("orders"))
    )
    month_window = Window.partitionBy("dep_month")
    cumulative = F.sum("orders").over(month_window.orderBy(F.desc("lead_days")))
    return order_counts.withColumns(
        {
            "orders_so_far": cumulative,
            "share_so_far": cumulative / F.sum("orders").over(month_window),
        }
    )


def booking_curve(spark: SparkSession, source: str) -> DataFrame:
    """Report cumulative orders by lead time for each departure month."""
    return compute_booking_curve(open_datasets(spark, source).legs)
