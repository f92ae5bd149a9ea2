"""Origin-destination paths derived from order legs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.joins import skew_join_aggregate
from aerotally.plans.staging.legs import get_connecting_passengers

PATH_COLUMNS = ("order_id", "user_id", "dep_code", "arr_code", "create_time")

# Leg columns required to build paths.
PATH_INPUT_COLUMNS = (*PATH_COLUMNS, "passenger_uid", "triptype", "tripsequency")


def reduce_to_paths(legs: DataFrame) -> DataFrame:
    """Return one end-to-end path per connecting order, and one path per leg for other orders."""
    connecting_passengers = get_connecting_passengers(legs)
    direct_legs = skew_join_aggregate(
        legs, connecting_passengers.select("order_id").distinct(), "order_id", "anti"
    )
    return direct_legs.select(*PATH_COLUMNS).unionByName(
        _build_connecting_paths(legs, connecting_passengers)
    )


def _build_connecting_paths(
    legs: DataFrame, connecting_passengers: DataFrame
) -> DataFrame:
    """Build one path per connecting order, resolving conflicting leg values with the maximum.

    Passengers in an order may have different final sequence numbers, so each gets a marker row
    for their last leg. Unioning and aggregating markers with legs avoids a many-to-many join.
    """
    last_leg_markers = connecting_passengers.select(
        "order_id", F.col("max_seq").alias("tripsequency"), F.lit(True).alias("is_last")
    )
    value_columns = ["user_id", "dep_code", "arr_code", "create_time", "is_last"]
    flights = (
        legs.select(*PATH_COLUMNS, "tripsequency")
        .unionByName(last_leg_markers, allowMissingColumns=True)
        .groupBy("order_id", "tripsequency")
        .agg(*[F.max(name).alias(name) for name in value_columns])
    )
    is_first_leg = F.col("tripsequency") == 1
    is_last_leg = F.col("is_last") & F.col("tripsequency").isNotNull()
    return (
        flights.groupBy("order_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.max(F.when(is_first_leg, F.col("dep_code"))).alias("dep_code"),
            F.max(F.when(is_last_leg, F.col("arr_code"))).alias("arr_code"),
            F.max("create_time").alias("create_time"),
            F.bool_or("is_last").alias("connecting"),
        )
        .filter("connecting")
        .select(*PATH_COLUMNS)
    )
