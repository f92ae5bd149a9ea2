"""Buyer retention by monthly cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.dates import partition_date
from aerotally.functions.nulls import all_not_null
from aerotally.plans.staging.datasets import open_datasets


def compute_cohort_retention(headers: DataFrame) -> DataFrame:
    """Compute active buyers and retention by cohort month and months since first purchase.

    Each window partition has one row per month, even for high-volume buyers such as agencies.
    """
    buyer_months = (
        headers.select("user_id", F.trunc(partition_date(), "month").alias("month"))
        .filter(all_not_null("user_id", "month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every buyer is active in the cohort's first month, so the maximum count is the cohort size.
    return (
        buyer_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "cohort_buyers", F.max("buyers").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", F.col("buyers") / F.col("cohort_buyers"))
    )


def buyer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report the retention of international buyers by month of first purchase."""
    return compute_cohort_retention(open_datasets(spark, source).headers)
