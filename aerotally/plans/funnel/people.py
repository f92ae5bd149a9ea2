"""Cross-device search-to-purchase conversion, measured per person."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.bands import Bands
from aerotally.plans.network.identities import cluster_devices
from aerotally.plans.staging.datasets import open_datasets
from aerotally.settings import AS_OF, LOOKBACK_MONTHS

# The last bucket isolates large clusters of devices linked by a shared gateway.
DEVICE_COUNT_BUCKETS = Bands({"1": 2, "2": 3, "3-5": 6, "6-20": 21}, "above20")


def compute_cross_device_conversion(
    clusters: DataFrame, searches: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Count searchers and those who purchased on any of their devices, bucketed by device count.

    The dashboard, by contrast, treats searching on one device and buying on another as not buying.
    """
    search_flags = searches.select("phoneid", F.lit(True).alias("searched")).distinct()
    purchase_flags = buyers.select(
        F.col("user_id").alias("phoneid"), F.lit(True).alias("bought")
    )
    people = (
        clusters.join(search_flags, "phoneid", "left")
        .join(purchase_flags, "phoneid", "left")
        .groupBy("cluster_id", "devices")
        .agg(
            F.bool_or("searched").alias("searched"), F.bool_or("bought").alias("bought")
        )
    )
    return (
        people.filter("searched")
        .groupBy(DEVICE_COUNT_BUCKETS.label(F.col("devices")).alias("devices_owned"))
        .agg(F.count("*").alias("people"), F.count_if("bought").alias("buyers"))
        .withColumn("conversion", F.col("buyers") / F.col("people"))
    )


def search_to_buy_by_person(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Report how many searchers made a recent purchase, linking devices through accounts."""
    data = open_datasets(spark, source, as_of, lookback_months)
    return compute_cross_device_conversion(
        cluster_devices(data.sources.searches), data.searches, data.recent_buyers
    )
