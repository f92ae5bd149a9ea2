"""Fare outlier detection against each route's median price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.nulls import all_not_null
from aerotally.operators.median import middle_values
from aerotally.plans.staging.datasets import open_datasets
from aerotally.sinks.folder import materialize

ROUTE_KEYS = ["dep_code", "arr_code"]
OUTLIER_FACTOR = 3


def find_fare_outliers(legs: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return the legs priced more than ``factor`` times above or below their route's median.

    Uses the lower median of the route's positive prices, so a route with no positive prices has
    no outliers.
    """
    price = F.col("price")
    median = F.col("route_median")
    priced_legs = legs.filter(all_not_null(*ROUTE_KEYS, "price"))
    fare_counts = (
        priced_legs.filter(price > 0)
        .groupBy(*ROUTE_KEYS, "price")
        .agg(F.count("*").alias("legs"))
    )
    medians = middle_values(
        fare_counts, ROUTE_KEYS, value="price", count="legs"
    ).select(*ROUTE_KEYS, F.col("lower_middle").alias("route_median"))
    # Materialize the medians so Spark knows their size and can broadcast them if they are small,
    # which avoids shuffling the legs.
    return (
        priced_legs.join(materialize(medians), ROUTE_KEYS)
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "order_id",
            "passenger_uid",
            "tripsequency",
            *ROUTE_KEYS,
            "price",
            "route_median"
        )
    )


def fare_outliers(
    spark: SparkSession, source: str, *, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Find legs with outlier prices that distort the price bands and revenue."""
    return find_fare_outliers(open_datasets(spark, source).legs, factor)
