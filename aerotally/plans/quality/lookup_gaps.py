"""Gaps in the airport lookup for codes referenced by searches and legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.sources import open_sources


def find_lookup_gaps(
    order_legs: DataFrame, search_log: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return one row per referenced code whose lookup entry is missing, duplicated or lacks a city."""
    usage_counts = _count_code_usage(
        search_log, "depcity", "arrcity", "search_uses"
    ).join(
        _count_code_usage(order_legs, "dep_code", "arr_code", "leg_uses"),
        "code",
        "full",
    )
    lookup_counts = airports.groupBy(F.col("airportcode").alias("code")).agg(
        F.count("*").alias("lookup_rows"), F.count("cityname").alias("cities")
    )
    problem = (
        F.when(F.col("lookup_rows") == 0, "missing")
        .when(F.col("lookup_rows") > 1, "repeated")
        .when(F.col("cities") == 0, "no_city")
    )
    return (
        usage_counts.join(lookup_counts, "code", "left")
        .fillna(0)
        .select(
            "code", problem.alias("problem"), "lookup_rows", "search_uses", "leg_uses"
        )
        .filter(F.col("problem").isNotNull())
    )


def _count_code_usage(
    routes: DataFrame, dep_col: str, arr_col: str, count_as: str
) -> DataFrame:
    codes = routes.select(F.explode(F.array(dep_col, arr_col)).alias("code"))
    return (
        codes.filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.count("*").alias(count_as))
    )


def airport_lookup_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the gaps in the airport lookup, and how many searches and legs each affects."""
    sources = open_sources(spark, source)
    return find_lookup_gaps(sources.legs, sources.searches, sources.airports)
