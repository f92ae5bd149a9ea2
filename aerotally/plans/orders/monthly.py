"""The dashboard's order metrics as a monthly time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import partition_date
from aerotally.functions.rules import ROUND_TRIP, is_insured
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.staging.legs import get_connecting_order_ids
from aerotally.sinks.folder import materialize


def compute_monthly_metrics(legs: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by partition month.

    Malformed partition dates are grouped under a null month. An order with headers in several
    months is counted in each, but its connecting flag is computed across all of them.
    """
    # Materialize so the three aggregations below do not each recompute the header-leg join.
    monthly_legs = materialize(
        legs.select(
            "order_id",
            "passenger_uid",
            "user_id",
            "triptype",
            "tripsequency",
            "price",
            is_insured().alias("insured"),
            F.trunc(partition_date(), "month").alias("order_month"),
        )
    )
    orders = monthly_legs.groupBy("order_id", "order_month").agg(
        F.bool_or(F.col("triptype") == ROUND_TRIP).alias("round_trip"),
        F.bool_or("insured").alias("insured"),
        F.sum("price").alias("fare"),
    )
    connecting_orders = get_connecting_order_ids(monthly_legs).withColumn(
        "connecting", F.lit(True)
    )
    buyers = monthly_legs.select("order_month", "user_id").distinct()
    # Union the deduplicated order and buyer rows so plain counts can replace distinct counts.
    return (
        orders.join(connecting_orders, "order_id", "left")
        .unionByName(buyers, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(
            F.count("order_id").alias("orders"),
            F.count_if("connecting").alias("connecting_orders"),
            F.count_if("round_trip").alias("round_trips"),
            F.count_if("insured").alias("insured_orders"),
            F.count("user_id").alias("buyers"),
            F.sum("fare").cast("decimal(28,2)").alias("revenue"),
        )
    )


def monthly_order_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Report orders, connections, round trips, insurance, buyers and revenue by month."""
    return compute_monthly_metrics(open_datasets(spark, source).legs)
