"""Status drift between the stored order headers, which the dashboard reads, and the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import partition_date
from aerotally.functions.rules import is_purchased, is_international
from aerotally.plans.maintenance.order_changes import is_delete, get_latest_changes
from aerotally.sources import open_sources


def compute_monthly_status_drift(
    orders: DataFrame, order_legs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count purchased orders per month, before and after applying each order's latest change.

    Only orders with an international leg are counted, as on the dashboard. An order is assigned
    to the month of its earliest header, falling back to the month of its latest change.
    """
    international_ids = (
        order_legs.filter(is_international()).select("order_id").distinct()
    )
    stored_statuses = orders.groupBy("order_id").agg(
        F.min(partition_date()).alias("filed_on"),
        F.bool_or(is_purchased()).alias("filed_as_bought"),
    )
    latest_statuses = get_latest_changes(changes).select(
        "order_id",
        partition_date().alias("changed_to_day"),
        (is_purchased() & ~is_delete()).eqNullSafe(True).alias("changed_to_bought"),
    )
    purchased_before = F.col("filed_as_bought").eqNullSafe(True)
    purchased_now = F.coalesce("changed_to_bought", purchased_before)
    return (
        stored_statuses.join(latest_statuses, "order_id", "full")
        .join(international_ids, "order_id", "semi")
        .groupBy(
            F.trunc(F.coalesce("filed_on", "changed_to_day"), "month").alias(
                "order_month"
            )
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_if(purchased_before).alias("bought_as_filed"),
            F.count_if(purchased_before & ~purchased_now).alias("cancelled"),
            F.count_if(~purchased_before & purchased_now).alias("newly_bought"),
            F.count_if(purchased_now).alias("bought_now"),
        )
    )


def order_status_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly counts of international orders cancelled or purchased after ingestion."""
    sources = open_sources(spark, source)
    return compute_monthly_status_drift(sources.orders, sources.legs, sources.changes)
