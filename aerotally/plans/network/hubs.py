"""Airport centrality in the network of booked flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.pagerank import pagerank
from aerotally.plans.staging.datasets import open_datasets
from aerotally.session import checkpoint


def rank_airports(legs: DataFrame) -> DataFrame:
    """Return each airport's departures, arrivals and PageRank, weighting routes by leg count.

    The legs are scanned once; PageRank iterates over one row per route.
    """
    routes = checkpoint(
        legs.filter(F.col("dep_code") != F.col("arr_code"))
        .groupBy(F.col("dep_code").alias("src"), F.col("arr_code").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    scores = pagerank(routes).withColumnRenamed("node", "airport")
    return (
        scores.join(
            _aggregate_airport_traffic(routes, "src", "departures"), "airport", "left"
        )
        .join(_aggregate_airport_traffic(routes, "dst", "arrivals"), "airport", "left")
        .fillna(0, ["departures", "arrivals"])
        .select("airport", "departures", "arrivals", "score")
    )


def _aggregate_airport_traffic(
    routes: DataFrame, code_col: str, count_as: str
) -> DataFrame:
    return routes.groupBy(F.col(code_col).alias("airport")).agg(
        F.sum("weight").alias(count_as)
    )


def airport_hub_rank(spark: SparkSession, source: str) -> DataFrame:
    """Rank airports by PageRank in the network of booked international flights."""
    return rank_airports(open_datasets(spark, source).legs)
