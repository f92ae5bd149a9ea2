"""Comparison of fares and travel times by number of stops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import hours_between
from aerotally.functions.rules import ONE_WAY
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.trips.flights import (
    FLIGHT_COLUMNS,
    TRIP_KEYS,
    get_distinct_flights,
)


def get_one_way_trips(legs: DataFrame) -> DataFrame:
    """Return each one-way trip's origin, destination, stop count, fare and duration in hours."""
    flight = F.struct(*FLIGHT_COLUMNS)
    return (
        get_distinct_flights(legs.filter(F.col("triptype") == ONE_WAY), "price")
        .groupBy(*TRIP_KEYS)
        .agg(
            F.min(flight)["dep_code"].alias("origin"),
            F.max(flight)["arr_code"].alias("destination"),
            (F.count("*") - 1).cast("int").alias("stops"),
            F.sum("price").alias("fare"),
            hours_between(F.min("dep_time"), F.max("arr_time")).alias("hours"),
        )
    )


def summarize_trips_by_stops(legs: DataFrame) -> DataFrame:
    """Return the one-way trip count, mean fare and mean hours per airport pair and stop count."""
    return (
        get_one_way_trips(legs)
        .groupBy("origin", "destination", "stops")
        .agg(
            F.count("*").alias("trips"),
            (F.sum("fare").cast("double") / F.count("*")).alias("avg_fare"),
            F.avg("hours").alias("avg_hours"),
        )
    )


def direct_vs_connecting(spark: SparkSession, source: str) -> DataFrame:
    """Compare direct and connecting one-way trips between the same airports."""
    return summarize_trips_by_stops(open_datasets(spark, source).legs)
