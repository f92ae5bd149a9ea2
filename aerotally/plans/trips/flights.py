"""Complete, deduplicated legs (flights) used to reconstruct trips."""

from pyspark.sql import DataFrame

from aerotally.functions.nulls import all_not_null

# A trip consists of one passenger's legs within one order.
TRIP_KEYS = ["order_id", "passenger_uid"]

# Columns that identify a flight within a trip and define the flight sort order.
FLIGHT_COLUMNS = ["tripsequency", "dep_time", "arr_time", "dep_code", "arr_code"]


def get_distinct_flights(legs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each trip's distinct flights with ``extra_columns``, dropping rows with nulls."""
    columns = [*TRIP_KEYS, *FLIGHT_COLUMNS, *extra_columns]
    return legs.filter(all_not_null(*columns)).select(*columns).distinct()
