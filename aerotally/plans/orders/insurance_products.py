"""Insurance sales by product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.rules import NO_INSURANCE, partition_year, is_insured
from aerotally.plans.staging.datasets import open_datasets

# An order header stores all of its products in a single string with this delimiter.
PRODUCT_SEPARATOR = ","


def count_orders_by_product(headers: DataFrame) -> DataFrame:
    """Count total and bundled orders per year and insurance product.

    The no-insurance sentinel is excluded, even if it is padded, lowercase or part of a list.
    """
    product_names = F.transform(
        F.split("insure_type", PRODUCT_SEPARATOR), lambda name: F.trim(name)
    )
    valid_products = F.filter(
        product_names, lambda name: ~name.rlike(rf"(?i)\A({NO_INSURANCE})?\z")
    )
    return (
        headers.filter(is_insured())
        .select("order_id", partition_year().alias("year"), "insure_type")
        .distinct()
        .withColumn("products", F.array_distinct(valid_products))
        .withColumn("bundled", F.size("products") > 1)
        .select("order_id", "year", "bundled", F.explode("products").alias("product"))
        .groupBy("year", "product", "order_id")
        .agg(F.bool_or("bundled").alias("bundled"))
        .groupBy("year", "product")
        .agg(
            F.count("*").alias("orders"), F.count_if("bundled").alias("bundled_orders")
        )
    )


def insurance_product_sales(spark: SparkSession, source: str) -> DataFrame:
    """Break each year's insurance purchases down by product."""
    return count_orders_by_product(open_datasets(spark, source).headers)
