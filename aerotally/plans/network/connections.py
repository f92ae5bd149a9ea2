"""Shortest paths between airports in the graph of booked routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.lookup import filter_known_airports
from aerotally.operators.shortest_paths import all_shortest_paths
from aerotally.plans.staging.datasets import open_datasets


def compute_shortest_paths(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the lowest fare and fewest flights for each connected pair of airports in the lookup.

    A route's cost is the lowest positive price ever paid on it. Flight times are ignored.
    """
    edges = (
        legs.filter((F.col("price") > 0) & (F.col("dep_code") != F.col("arr_code")))
        .groupBy(F.col("dep_code").alias("src"), F.col("arr_code").alias("dst"))
        .agg(F.min("price").cast("decimal(28,2)").alias("cost"))
    )
    return all_shortest_paths(
        filter_known_airports(edges, airports, "src", "dst")
    ).select(
        F.col("src").alias("origin"),
        F.col("dst").alias("destination"),
        F.col("cost").alias("fare"),
        F.col("hops").alias("flights"),
        F.col("fewest_hops").alias("fewest_flights"),
    )


def cheapest_connections(spark: SparkSession, source: str) -> DataFrame:
    """Find the lowest fare and the fewest flights between each pair of connected airports."""
    datasets = open_datasets(spark, source)
    return compute_shortest_paths(datasets.legs, datasets.airports)
