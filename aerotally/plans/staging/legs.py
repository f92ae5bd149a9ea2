"""International legs, the base dataset for all order reporting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.rules import (
    is_purchased,
    is_international,
    is_connection_eligible,
)
from aerotally.operators.joins import skew_join_aggregate

HEADER_COLUMNS = ("order_id", "user_id", "triptype", "insure_type", "dt")

LEG_COLUMNS = (
    "user_id",
    "order_id",
    "passenger_uid",
    "triptype",
    "triptype2",
    "tripsequency",
    "dep_city_name",
    "arr_city_name",
    "dep_code",
    "arr_code",
    "dep_time",
    "create_time",
    "insure_type",
    "dt",
    "arr_time",
    "price",
)


def get_purchased_international_legs(
    orders: DataFrame, order_legs: DataFrame, join_keys: tuple[str, ...] = ("order_id",)
) -> DataFrame:
    """Join purchased order headers to their legs that depart or arrive abroad.

    Duplicates on either side are preserved. ``triptype`` comes from the header and ``triptype2``
    from the leg. Either input may be a streaming DataFrame.
    """
    headers = orders.filter(is_purchased())
    international_legs = order_legs.filter(is_international()).withColumnRenamed(
        "triptype", "triptype2"
    )
    return international_legs.join(headers, list(join_keys)).select(*LEG_COLUMNS)


def get_purchased_international_headers(
    orders: DataFrame, order_legs: DataFrame
) -> DataFrame:
    """Return the headers of purchased orders with at least one international leg.

    Avoids the header-to-leg join fan-out for queries that only need orders and buyers.
    """
    international_order_ids = (
        order_legs.filter(is_international()).select("order_id").distinct()
    )
    headers = skew_join_aggregate(
        orders.filter(is_purchased()), international_order_ids, "order_id"
    )
    return headers.select(*HEADER_COLUMNS)


def is_connecting_trip() -> Column:
    """Return an aggregate testing whether a passenger's legs in an order form a connecting trip."""
    return F.count_if(is_connection_eligible()) > 1


def get_connecting_passengers(legs: DataFrame) -> DataFrame:
    """Return one row per multi-leg (order, passenger), excluding round and multi-city trips."""
    return (
        legs.filter(is_connection_eligible())
        .groupBy("order_id", "passenger_uid")
        .agg(F.count("*").alias("n_legs"), F.max("tripsequency").alias("max_seq"))
        .filter(F.col("n_legs") > 1)
    )


def get_connecting_order_ids(legs: DataFrame) -> DataFrame:
    """Return the distinct IDs of orders with at least one connecting passenger."""
    return get_connecting_passengers(legs).select("order_id").distinct()
