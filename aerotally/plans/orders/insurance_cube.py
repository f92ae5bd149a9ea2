"""Insurance uptake by year, trip type and arrival airport."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.rules import partition_year, is_insured
from aerotally.plans.staging.datasets import open_datasets

DIMENSIONS = ["year", "triptype", "arr_code"]


def build_insurance_cube(legs: DataFrame) -> DataFrame:
    """Count orders and insured orders for every subset of the dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for the year, 2 for the trip type and
    1 for the airport. It distinguishes a subtotal from a group whose dimension value is null.
    """
    # Pre-aggregate each order's legs before the grouping sets expand every row eightfold.
    preaggregated = legs.groupBy(
        "order_id", partition_year().alias("year"), "triptype", "arr_code"
    ).agg(F.bool_or(is_insured()).alias("insured"))
    grouping_sets = [
        ["order_id", *group_cols]
        for size in range(len(DIMENSIONS) + 1)
        for group_cols in combinations(DIMENSIONS, size)
    ]
    orders = preaggregated.groupingSets(grouping_sets, "order_id", *DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.bool_or("insured").alias("insured"),
    )
    return (
        orders.groupBy("rolled_up", *DIMENSIONS)
        .agg(
            F.count("*").alias("orders"), F.count_if("insured").alias("insured_orders")
        )
        .withColumn("uptake", F.col("insured_orders") / F.col("orders"))
    )


def insurance_uptake_cube(spark: SparkSession, source: str) -> DataFrame:
    """Report insurance uptake by year, trip type and arrival airport, with every subtotal."""
    return build_insurance_cube(open_datasets(spark, source).legs)
