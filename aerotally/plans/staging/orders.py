"""Order-level and buyer-level aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.dates import HOUR, SECOND, partition_date, time_bucket
from aerotally.functions.rules import is_insured
from aerotally.plans.staging.legs import is_connecting_trip


def compute_order_totals(legs: DataFrame) -> DataFrame:
    """Aggregate legs to one row per order.

    Aggregating by passenger first identifies connecting orders without a self-join. Spark
    prunes any columns that the caller does not use.
    """
    passenger_totals = legs.groupBy("order_id", "passenger_uid").agg(
        F.max("user_id").alias("user_id"),
        F.count("*").alias("legs"),
        is_connecting_trip().alias("connecting"),
        F.bool_or(is_insured()).alias("insured"),
        F.min("create_time").alias("booked_at"),
        F.min("dep_time").alias("departs_at"),
        F.max("arr_time").alias("arrives_at"),
        F.sum(_seconds_between("dep_time", "arr_time")).alias("flown_seconds"),
        F.sum("price").alias("fare"),
    )
    return passenger_totals.groupBy("order_id").agg(
        F.max("user_id").alias("user_id"),
        F.count("*").alias("passengers"),
        F.sum("legs").alias("legs"),
        F.bool_or("connecting").alias("connecting"),
        F.bool_or("insured").alias("insured"),
        F.min("booked_at").alias("booked_at"),
        F.min("departs_at").alias("departs_at"),
        F.max("arrives_at").alias("arrives_at"),
        F.sum("flown_seconds").alias("flown_seconds"),
        F.sum("fare").cast("decimal(28,2)").alias("fare"),
    )


def compute_trip_hours(legs: DataFrame) -> DataFrame:
    """Return each order's travel time in hours (``ordertime``) and its ``connecting`` flag.

    For connecting orders, this is the time from first departure to last arrival, including
    layovers. For other orders, it is the sum of flight durations across all passengers.
    """
    elapsed_seconds = _seconds_between("departs_at", "arrives_at")
    seconds = F.when(F.col("connecting"), elapsed_seconds).otherwise(
        F.col("flown_seconds")
    )
    hours = seconds / (HOUR / SECOND)
    return compute_order_totals(legs).select(
        "order_id", hours.alias("ordertime"), "connecting"
    )


def count_orders_by_buyer(headers: DataFrame) -> DataFrame:
    """Return the distinct order count and latest order date for each non-null ``user_id``."""
    return (
        headers.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.max(partition_date()).alias("last_day"),
        )
    )


def _seconds_between(start_column: str, end_column: str) -> Column:
    """Return the seconds between two timestamps, truncating each to whole seconds first."""
    return time_bucket(F.col(end_column), SECOND) - time_bucket(
        F.col(start_column), SECOND
    )
