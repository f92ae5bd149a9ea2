"""Daily search demand per destination, compared with a trailing baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.nulls import all_not_null
from aerotally.plans.staging.datasets import open_datasets

WEEK_DAYS = 7
BASELINE_DAYS = 28

# A spike must reach MIN_SPIKE_SEARCHES and exceed SPIKE_FACTOR times the baseline daily mean.
MIN_SPIKE_SEARCHES = 10
SPIKE_FACTOR = 3


def count_daily_destination_searches(searches: DataFrame) -> DataFrame:
    """Count searches per destination and day. Days without searches produce no row."""
    return (
        searches.filter(all_not_null("arrcity", "search_day"))
        .groupBy("arrcity", "search_day")
        .agg(F.count("*").alias("searches"))
    )


def compute_demand_trend(searches: DataFrame) -> DataFrame:
    """Return daily search counts with rolling 7-day and prior 28-day totals and a spike flag.

    The windows use range frames over dates, so days without searches count as 0. Each window
    partition has at most one row per day, regardless of the destination's search volume.
    """
    window = Window.partitionBy("arrcity").orderBy(F.unix_date("search_day"))
    week_total = F.sum("searches").over(window.rangeBetween(1 - WEEK_DAYS, 0))
    baseline_total = F.coalesce(
        F.sum("searches").over(window.rangeBetween(-BASELINE_DAYS, -1)), F.lit(0)
    )
    exceeds_threshold = (
        F.col("searches") * BASELINE_DAYS > F.col("prior_searches") * SPIKE_FACTOR
    )
    return (
        count_daily_destination_searches(searches)
        .withColumns({"week_searches": week_total, "prior_searches": baseline_total})
        .withColumn(
            "spike", (F.col("searches") >= MIN_SPIKE_SEARCHES) & exceeds_threshold
        )
    )


def destination_search_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report daily and rolling 7-day search counts per destination, and flag spikes."""
    return compute_demand_trend(open_datasets(spark, source).searches)
