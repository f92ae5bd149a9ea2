"""Look-to-book conversion per route."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.nulls import all_not_null
from aerotally.plans.staging.datasets import open_datasets
from aerotally.settings import AS_OF, LOOKBACK_MONTHS

ROUTE_KEYS = ["dep_code", "arr_code"]


def compute_route_conversion(paths: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute searcher-to-buyer conversion for each searched or booked route."""
    route_searches = searches.select(
        F.col("depcity").alias("dep_code"),
        F.col("arrcity").alias("arr_code"),
        F.col("phoneid").alias("user_id"),
    ).filter(all_not_null(*ROUTE_KEYS))
    bookings = (
        paths.filter(all_not_null(*ROUTE_KEYS))
        .select(*ROUTE_KEYS, "user_id", "order_id")
        .distinct()
    )
    users = (
        route_searches.unionByName(bookings, allowMissingColumns=True)
        .groupBy(*ROUTE_KEYS, "user_id")
        .agg(
            F.count_if(F.col("order_id").isNull()).alias("searches"),
            (F.count("order_id") > 0).alias("bought"),
        )
    )
    orders = bookings.select(*ROUTE_KEYS, "order_id").distinct()
    is_searcher = F.col("user_id").isNotNull() & (F.col("searches") > 0)
    # Union the user and order rows so that plain counts can replace distinct counts.
    return (
        users.unionByName(orders, allowMissingColumns=True)
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.coalesce(F.sum("searches"), F.lit(0)).alias("searches"),
            F.count_if(is_searcher).alias("searchers"),
            F.count("order_id").alias("orders"),
            F.count_if(is_searcher & F.col("bought")).alias("converted"),
        )
        .withColumn("conversion", F.try_divide("converted", "searchers"))
    )


def route_conversion(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Report each route's recent searches, searchers, orders and converted searchers."""
    data = open_datasets(spark, source, as_of, lookback_months)
    return compute_route_conversion(data.stored_paths, data.recent_searches)
