"""Travel markets: communities of destinations searched and booked by the same devices."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.communities import modularity_communities
from aerotally.operators.cooccurrence import build_baskets, cooccurrence
from aerotally.plans.staging.datasets import open_datasets
from aerotally.sinks.folder import materialize

# An airport code is three letters, case-insensitive, with optional surrounding whitespace.
AIRPORT_CODE_PATTERN = r"\A\s*([A-Za-z]{3})\s*\z"

# Edge weights are scaled to integers. Unlike floating-point sums, integer sums do not depend on
# row order, so the detected markets are deterministic.
EDGE_WEIGHT_SCALE = 1_000_000


def get_device_destinations(legs: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the searched and booked destinations as (``phoneid``, ``airport``) pairs.

    Codes are trimmed and uppercased. Invalid codes, such as city names or pasted text, are dropped.
    """
    destinations = searches.select("phoneid", "arrcity").union(
        legs.select("user_id", "arr_code")
    )
    code = F.regexp_extract("arrcity", AIRPORT_CODE_PATTERN, 1)
    airport = F.translate(code, string.ascii_lowercase, string.ascii_uppercase).alias(
        "airport"
    )
    return destinations.filter(F.col("phoneid").isNotNull() & (code != "")).select(
        "phoneid", airport
    )


def build_cooccurrence_edges(baskets: DataFrame) -> DataFrame:
    """Build weighted co-occurrence edges between airports from per-device baskets.

    Each airport in a basket splits one unit of weight across the other airports, so a gateway
    device with a very large basket contributes little to any one pair.
    """
    multi_item_baskets = baskets.filter(F.size("items") > 1)
    return (
        cooccurrence(
            multi_item_baskets, weight=F.ceil(EDGE_WEIGHT_SCALE / (F.size("items") - 1))
        )
        .filter(F.col("item") != F.col("other"))
        .toDF("src", "dst", "weight")
    )


def detect_travel_markets(legs: DataFrame, searches: DataFrame) -> DataFrame:
    """Assign each ``airport`` to a ``market``, named after its airport with the most devices."""
    baskets = materialize(
        build_baskets(get_device_destinations(legs, searches), "phoneid", "airport")
    )
    communities = modularity_communities(materialize(build_cooccurrence_edges(baskets)))

    airports = (
        baskets.select(F.explode("items").alias("airport"))
        .groupBy("airport")
        .agg(F.count("*").alias("devices"))
        .join(communities, F.col("airport") == F.col("node"), "left")
        .withColumn("community", F.coalesce("community", "airport"))
    )
    markets = airports.groupBy("community").agg(
        F.min_by("airport", F.struct(-F.col("devices"), "airport")).alias("market"),
        F.count("*").alias("market_airports"),
    )
    airport_markets = airports.join(markets, "community")
    return airport_markets.select("airport", "market", "devices", "market_airports")


def destination_communities(spark: SparkSession, source: str) -> DataFrame:
    """Group destinations into travel markets by co-occurrence in searches and bookings."""
    datasets = open_datasets(spark, source)
    return detect_travel_markets(datasets.legs, datasets.searches)
