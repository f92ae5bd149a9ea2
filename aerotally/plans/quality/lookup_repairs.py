"""Inference of missing airport lookup cities from the city names on order legs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.sources import open_sources


def infer_missing_cities(order_legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the most frequent city name for each booked code that has no city in the lookup.

    Each order counts as one vote per name, regardless of passenger count or duplicate rows.
    Ties go to the name that sorts first. ``agreement`` is the selected name's share of the votes.
    """
    endpoints = F.array(
        _airport_city_struct("dep_code", "dep_city_name"),
        _airport_city_struct("arr_code", "arr_city_name"),
    )
    votes = (
        order_legs.select("order_id", F.inline(endpoints))
        .filter(F.col("airportcode").isNotNull() & (F.col("cityname") != ""))
        .join(airports.filter(F.col("cityname").isNotNull()), "airportcode", "anti")
        .groupBy("airportcode", "cityname")
        .agg(F.count_distinct("order_id").alias("votes"))
    )
    return votes.groupBy("airportcode").agg(
        F.min_by("cityname", F.struct(-F.col("votes"), "cityname")).alias("cityname"),
        F.max("votes").alias("orders"),
        (F.max("votes") / F.sum("votes")).alias("agreement"),
    )


def _airport_city_struct(code_col: str, city_col: str) -> Column:
    return F.struct(
        F.col(code_col).alias("airportcode"), F.trim(city_col).alias("cityname")
    )


def airport_lookup_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Propose lookup rows for booked airports that have no city on the dashboard."""
    sources = open_sources(spark, source)
    return infer_missing_cities(sources.legs, sources.airports)
