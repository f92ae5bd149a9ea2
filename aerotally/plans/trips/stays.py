"""Length of stay for round-trip passengers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import HOUR, micros_between, time_bucket
from aerotally.functions.rules import ROUND_TRIP
from aerotally.operators.scan import lead_scan, scan_in_blocks
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.trips.flights import (
    FLIGHT_COLUMNS,
    TRIP_KEYS,
    get_distinct_flights,
)


def compute_stays(legs: DataFrame) -> DataFrame:
    """Return each round trip's ``destination`` and length of stay in ``nights``.

    The stay is the longest gap between consecutive flights, with ties broken by flight order.
    Shorter gaps are treated as layovers.
    """
    flights = get_distinct_flights(legs.filter(F.col("triptype") == ROUND_TRIP))
    block_key = F.struct(
        "tripsequency", time_bucket(F.col("dep_time"), HOUR).alias("hour")
    )
    stops = scan_in_blocks(
        flights, TRIP_KEYS, FLIGHT_COLUMNS, block_key, leaves_at=lead_scan("dep_time")
    )
    stay_sort_key = F.struct(
        (-micros_between(F.col("arr_time"), F.col("leaves_at"))).alias("shortness"),
        *FLIGHT_COLUMNS,
        F.datediff("leaves_at", "arr_time").alias("nights"),
    )
    return (
        stops.filter(F.col("leaves_at") > F.col("arr_time"))
        .groupBy(*TRIP_KEYS)
        .agg(F.min(stay_sort_key).alias("stay"))
        .select(*TRIP_KEYS, F.col("stay.arr_code").alias("destination"), "stay.nights")
    )


def round_trip_stays(spark: SparkSession, source: str) -> DataFrame:
    """Count round-trip passengers by destination and length of stay in nights."""
    stays = compute_stays(open_datasets(spark, source).legs)
    return stays.groupBy("destination", "nights").agg(F.count("*").alias("stays"))
