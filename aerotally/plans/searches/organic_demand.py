"""Top searched destinations, excluding gateway and bot traffic."""

from pyspark.sql import DataFrame, SparkSession

from aerotally.plans.dashboard.catalog import SEARCHED_DESTINATIONS
from aerotally.plans.dashboard.search_metrics import count_searches_by_city
from aerotally.plans.searches.bursts import BURST_THRESHOLD, find_burst_devices
from aerotally.plans.staging.datasets import open_datasets
from aerotally.sinks.folder import materialize


def exclude_burst_devices(
    searches: DataFrame, threshold: int = BURST_THRESHOLD
) -> DataFrame:
    """Drop all searches from devices with a burst. Searches with a null device ID are kept."""
    burst_devices = materialize(
        find_burst_devices(searches, threshold).select("phoneid")
    )
    return searches.join(burst_devices, "phoneid", "anti")


def organic_searched_destinations(
    spark: SparkSession, source: str, *, threshold: int = BURST_THRESHOLD
) -> DataFrame:
    """Compute the dashboard's ranking of searched destination cities, excluding burst devices."""
    datasets = open_datasets(spark, source)
    organic_searches = exclude_burst_devices(datasets.searches, threshold)
    return SEARCHED_DESTINATIONS.cut(
        count_searches_by_city(organic_searches, "arrcity", datasets.airports)
    )
