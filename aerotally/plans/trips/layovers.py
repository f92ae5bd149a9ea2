"""Layover durations of connecting passengers by airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import MICROSECOND, MINUTE, micros_between
from aerotally.functions.rules import is_connection_eligible
from aerotally.operators.median import middle_values
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.trips.flights import TRIP_KEYS, get_distinct_flights
from aerotally.sinks.folder import materialize

TIGHT_LAYOVER_MINUTES = 60


def extract_transfers(legs: DataFrame) -> DataFrame:
    """Return one row per layover between consecutive flights of a trip.

    Each row has the transfer ``airport``, the duration in ``minutes``, and the previous and next
    airports (``came_from`` and ``flew_to``).
    """
    flights = materialize(get_distinct_flights(legs.filter(is_connection_eligible())))
    sequence_number = F.col("tripsequency").cast("long")
    join_keys = [*TRIP_KEYS, "onward", "airport"]
    arrivals = flights.select(
        *TRIP_KEYS, sequence_number + 1, "arr_code", "arr_time", "dep_code"
    )
    departures = flights.select(
        *TRIP_KEYS, sequence_number, "dep_code", "dep_time", "arr_code"
    )
    minutes = micros_between(F.col("arr_time"), F.col("dep_time")) / (
        MINUTE / MICROSECOND
    )
    return (
        arrivals.toDF(*join_keys, "arr_time", "came_from")
        .join(departures.toDF(*join_keys, "dep_time", "flew_to"), join_keys)
        .filter(F.col("dep_time") >= F.col("arr_time"))
        .select("airport", minutes.alias("minutes"), "came_from", "flew_to")
    )


def summarize_layovers_by_airport(
    legs: DataFrame, tight_minutes: int = TIGHT_LAYOVER_MINUTES
) -> DataFrame:
    """Return per-airport transfer count, count under ``tight_minutes`` and exact median layover."""
    layover_counts = (
        extract_transfers(legs)
        .groupBy("airport", "minutes")
        .agg(F.count("*").alias("passengers"))
    )
    tight_count = F.when(
        F.col("minutes") < tight_minutes, F.col("passengers")
    ).otherwise(0)
    airport_stats = middle_values(
        layover_counts,
        ["airport"],
        value="minutes",
        count="passengers",
        transfers=F.sum("passengers"),
        tight_transfers=F.sum(tight_count),
    )
    median = (F.col("lower_middle") + F.col("upper_middle")) / 2
    return airport_stats.select(
        "airport", "transfers", "tight_transfers", median.alias("median_minutes")
    )


def transfer_layovers(
    spark: SparkSession, source: str, *, tight_minutes: int = TIGHT_LAYOVER_MINUTES
) -> DataFrame:
    """Report layover times and the number of tight connections at each transfer airport."""
    return summarize_layovers_by_airport(
        open_datasets(spark, source).legs, tight_minutes
    )
