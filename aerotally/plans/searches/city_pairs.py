"""Search demand between cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.lookup import with_canonical_city
from aerotally.plans.staging.datasets import open_datasets


def count_searches_by_city_pair(searches: DataFrame, airports: DataFrame) -> DataFrame:
    """Count users and searches per city pair, deduplicating users across a city's airports."""
    routes = with_canonical_city(searches, "depcity", airports, city_as="dep_city")
    routes = with_canonical_city(routes, "arrcity", airports, city_as="arr_city")
    return routes.groupBy("dep_city", "arr_city").agg(
        F.count_distinct("uid").alias("peoplesnum"), F.count("*").alias("timesnum")
    )


def searched_city_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Report search demand for each city pair."""
    datasets = open_datasets(spark, source)
    return count_searches_by_city_pair(datasets.searches, datasets.airports)
