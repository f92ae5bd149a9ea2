"""Destination similarity based on searches from the same devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.cooccurrence import build_baskets, cooccurrence
from aerotally.operators.lookup import filter_known_airports
from aerotally.operators.ranking import top_n_per_group
from aerotally.plans.staging.datasets import open_datasets
from aerotally.sinks.folder import materialize

MAX_ALTERNATIVES = 10


def find_similar_destinations(
    searches: DataFrame, airports: DataFrame, length: int = MAX_ALTERNATIVES
) -> DataFrame:
    """Return the ``length`` most similar destinations for each destination in the lookup.

    ``similarity`` is the exact Jaccard index of the sets of devices that searched each destination.
    """
    valid_searches = filter_known_airports(
        searches.filter(F.col("phoneid").isNotNull()), airports, "arrcity"
    )
    pair_counts = materialize(
        cooccurrence(build_baskets(valid_searches, "phoneid", "arrcity")).select(
            F.col("item").alias("arrcity"),
            F.col("other").alias("other_arrcity"),
            F.col("weight").cast("long").alias("shared_devices"),
        )
    )
    is_self_pair = F.col("arrcity") == F.col("other_arrcity")
    device_counts = pair_counts.filter(is_self_pair).select("arrcity", "shared_devices")
    union_size = F.col("devices") + F.col("other_devices") - F.col("shared_devices")
    pairs = (
        pair_counts.filter(~is_self_pair)
        .join(device_counts.toDF("arrcity", "devices"), "arrcity")
        .join(device_counts.toDF("other_arrcity", "other_devices"), "other_arrcity")
        .withColumn("similarity", F.col("shared_devices") / union_size)
    )
    top_pairs = top_n_per_group(pairs, "arrcity", "similarity", "other_arrcity", length)
    return top_pairs.select(
        "arrcity", "place", "other_arrcity", "shared_devices", "similarity"
    )


def co_searched_destinations(
    spark: SparkSession, source: str, *, length: int = MAX_ALTERNATIVES
) -> DataFrame:
    """List each destination's top alternatives by overlap in the devices that search them."""
    datasets = open_datasets(spark, source)
    return find_similar_destinations(datasets.searches, datasets.airports, length)
