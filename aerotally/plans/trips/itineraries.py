"""Passenger itineraries as ordered sequences of airports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import HOUR, MICROSECOND, hours_between, micros_between
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.trips.flights import (
    FLIGHT_COLUMNS,
    TRIP_KEYS,
    get_distinct_flights,
)


def build_itineraries(legs: DataFrame) -> DataFrame:
    """Return one row per trip with its airport sequence, durations and invalid-connection flag.

    Flights are deduplicated before ``collect_list``, so the collected array is no longer than
    the airport list in the output.
    """
    flight_micros = micros_between(F.col("dep_time"), F.col("arr_time")).cast("double")
    trips = (
        get_distinct_flights(legs)
        .groupBy(*TRIP_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct(*FLIGHT_COLUMNS))).alias("flights"),
            (F.sum(flight_micros) / (HOUR / MICROSECOND)).alias("flying_hours"),
            hours_between(F.min("dep_time"), F.max("arr_time")).alias("elapsed_hours"),
        )
    )
    flights = F.col("flights")
    connection_count = F.size(flights) - 1
    invalid_flags = F.zip_with(
        F.slice(flights, 1, connection_count),
        F.slice(flights, 2, connection_count),
        _is_invalid_connection,
    )
    return trips.select(
        *TRIP_KEYS,
        F.concat(F.array(flights[0]["dep_code"]), flights["arr_code"]).alias(
            "airports"
        ),
        F.array_contains(invalid_flags, True).alias("broken"),
        "flying_hours",
        "elapsed_hours",
    )


def _is_invalid_connection(before: Column, after: Column) -> Column:
    """Check if the next flight departs from a different airport or before the previous arrives."""
    return (after["dep_code"] != before["arr_code"]) | (
        after["dep_time"] < before["arr_time"]
    )


def passenger_itineraries(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct itineraries, with durations per passenger rather than summed per order."""
    return build_itineraries(open_datasets(spark, source).legs)
