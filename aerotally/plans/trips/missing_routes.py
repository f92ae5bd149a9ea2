"""Candidate nonstop routes, based on existing demand for connecting trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.trips.stops import get_one_way_trips

AIRPORT_PAIR_KEYS = ["origin", "destination"]


def find_missing_direct_routes(
    legs: DataFrame, booked_legs: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return airport pairs that have one-way trips but no nonstop leg in ``booked_legs``.

    ``trips``, ``revenue`` and ``avg_hours`` summarize those trips, and ``searchers`` counts the
    distinct devices that searched the pair. Both sides are reduced to one row per pair before
    joining.
    """
    candidate_routes = (
        get_one_way_trips(legs)
        .filter(F.col("origin") != F.col("destination"))
        .groupBy(*AIRPORT_PAIR_KEYS)
        .agg(
            F.count("*").alias("trips"),
            F.min("stops").alias("fewest_stops"),
            F.sum("fare").cast("decimal(28,2)").alias("revenue"),
            F.avg("hours").alias("avg_hours"),
        )
        .join(
            booked_legs.select("dep_code", "arr_code")
            .distinct()
            .toDF(*AIRPORT_PAIR_KEYS),
            AIRPORT_PAIR_KEYS,
            "anti",
        )
    )
    searcher_counts = (
        searches.groupBy("depcity", "arrcity")
        .agg(F.count_distinct("phoneid"))
        .toDF(*AIRPORT_PAIR_KEYS, "searchers")
    )
    return candidate_routes.join(searcher_counts, AIRPORT_PAIR_KEYS, "left").fillna(
        0, ["searchers"]
    )


def direct_route_opportunities(spark: SparkSession, source: str) -> DataFrame:
    """List airport pairs that passengers travel only via connecting flights."""
    datasets = open_datasets(spark, source)
    return find_missing_direct_routes(
        datasets.legs, datasets.sources.legs, datasets.searches
    )
