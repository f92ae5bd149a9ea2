"""Most searched destinations, ranked by month because the all-time ranking rarely changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.nulls import all_not_null
from aerotally.operators.lookup import with_canonical_city
from aerotally.operators.ranking import top_n_per_group
from aerotally.plans.staging.datasets import open_datasets
from aerotally.settings import TOP_N


def rank_cities_by_month(
    searches: DataFrame, airports: DataFrame, length: int = TOP_N
) -> DataFrame:
    """Return each month's top ``length`` destination cities by distinct user count.

    ``previous_place`` is the city's rank in the previous month, or null if it was not ranked then.
    """
    valid_searches = searches.filter(all_not_null("arrcity", "search_day"))
    city_counts = (
        with_canonical_city(valid_searches, "arrcity", airports, city_as="cityname")
        .groupBy(F.trunc("search_day", "month").alias("search_month"), "cityname")
        .agg(
            F.count_distinct("uid").alias("peoplesnum"), F.count("*").alias("timesnum")
        )
    )
    month_index = F.year("search_month") * 12 + F.month("search_month")
    prev_month_window = (
        Window.partitionBy("cityname").orderBy(month_index).rangeBetween(-1, -1)
    )
    ranked = top_n_per_group(
        city_counts, "search_month", "peoplesnum", "cityname", length
    )
    return ranked.withColumn("previous_place", F.min("place").over(prev_month_window))


def monthly_destination_ranks(
    spark: SparkSession, source: str, *, length: int = TOP_N
) -> DataFrame:
    """Rank each month's most searched destination cities, alongside their previous month's rank."""
    datasets = open_datasets(spark, source)
    return rank_cities_by_month(datasets.searches, datasets.airports, length)
