"""Ingestion delay of late-arriving searches, relative to their partition date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.operators.minima import min_per_key
from aerotally.plans.staging.datasets import open_datasets


def count_searches_by_delay(searches: DataFrame, receipts: DataFrame) -> DataFrame:
    """Count searches by partition month and delay in days, with the cumulative share received.

    The delay is measured from a search's partition date to its first receipt, with a minimum of 0.
    Without a receipt timestamp it is null and sorts last. Duplicate searches are counted once.
    Each window partition has one row per day of delay.
    """
    search_dates = searches.select("search_id", "search_day")
    arrivals = receipts.filter(F.col("search_id").isNotNull()).select(
        "search_id", F.col("received_at").cast("date").alias("arrival_day")
    )
    delay_days = F.datediff("arrival_day", "search_day")
    delay_counts = (
        min_per_key(
            search_dates.unionByName(arrivals, allowMissingColumns=True), "search_id"
        )
        .filter(F.col("search_day").isNotNull())
        .groupBy(
            F.trunc("search_day", "month").alias("search_month"),
            F.when(delay_days < 0, 0).otherwise(delay_days).alias("delay_days"),
        )
        .agg(F.count("*").alias("searches"))
    )
    month_window = Window.partitionBy("search_month")
    cumulative = F.sum("searches").over(
        month_window.orderBy(F.asc_nulls_last("delay_days"))
    )
    return delay_counts.withColumn(
        "share_arrived", cumulative / F.sum("searches").over(month_window)
    )


def search_filing_delays(spark: SparkSession, source: str) -> DataFrame:
    """Report search ingestion delays, which show how long daily metrics take to stabilize."""
    datasets = open_datasets(spark, source)
    return count_searches_by_delay(datasets.searches, datasets.sources.receipts)
