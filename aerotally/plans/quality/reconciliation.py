"""Reconciliation of order headers and legs, with reasons for exclusion from the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.rules import is_purchased, is_international
from aerotally.sources import open_sources


def reconcile_orders(orders: DataFrame, order_legs: DataFrame) -> DataFrame:
    """Return the row counts and first matching exclusion rule for each order in either table.

    Both tables are pre-aggregated, so the join has one row per order on each side.
    """
    header_counts = orders.groupBy("order_id").agg(
        F.count("*").alias("header_rows"), F.count_if(is_purchased()).alias("bought")
    )
    leg_counts = order_legs.groupBy("order_id").agg(
        F.count("*").alias("leg_rows"), F.count_if(is_international()).alias("abroad")
    )
    outcome = (
        F.when(F.col("header_rows") == 0, "no_header")
        .when(F.col("leg_rows") == 0, "no_legs")
        .when(F.col("bought") == 0, "not_bought")
        .when(F.col("abroad") == 0, "not_international")
        .otherwise("kept")
    )
    return (
        header_counts.join(leg_counts, "order_id", "full")
        .fillna(0, ["header_rows", "bought", "leg_rows", "abroad"])
        .select(
            "order_id",
            outcome.alias("outcome"),
            "header_rows",
            "leg_rows",
            (F.col("bought") * F.col("abroad")).alias("kept_rows"),
        )
    )


def order_exclusion_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each order is included in the dashboard and, if not, why."""
    sources = open_sources(spark, source)
    return reconcile_orders(sources.orders, sources.legs)
