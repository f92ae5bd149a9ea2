"""Detection of orders with overlapping flights for the same passenger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.nulls import all_not_null
from aerotally.operators.intervals import overlapping_intervals
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.trips.flights import FLIGHT_COLUMNS, TRIP_KEYS
from aerotally.sinks.folder import materialize

SCHEDULE_COLUMNS = ["dep_time", "arr_time", "dep_code", "arr_code"]


def find_overlapping_orders(legs: DataFrame) -> DataFrame:
    """Return one row per passenger and pair of orders in which their flights overlap."""
    flights = materialize(
        legs.filter(
            all_not_null(*TRIP_KEYS, *FLIGHT_COLUMNS)
            & (F.col("dep_time") < F.col("arr_time"))
        )
        .select(*TRIP_KEYS, *SCHEDULE_COLUMNS)
        .distinct()
    )
    overlaps = overlapping_intervals(flights, "passenger_uid", "dep_time", "arr_time")
    earlier, later = F.col("earlier"), F.col("later")
    return (
        overlaps.filter(earlier["order_id"] != later["order_id"])
        .groupBy(
            "passenger_uid",
            F.least(earlier["order_id"], later["order_id"]).alias("order_id"),
            F.greatest(earlier["order_id"], later["order_id"]).alias("other_order_id"),
        )
        .agg(
            F.min(later["dep_time"]).alias("overlap_start"),
            F.bool_or(
                earlier.dropFields("order_id") == later.dropFields("order_id")
            ).alias("same_flight"),
        )
    )


def overlapping_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Find likely double bookings among purchased orders."""
    return find_overlapping_orders(open_datasets(spark, source).legs)
