"""Order metrics for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.bands import Bands
from aerotally.functions.rules import ONE_WAY, ROUND_TRIP, partition_year, is_insured
from aerotally.operators.histogram import long_histogram, wide_histogram
from aerotally.operators.joins import skew_join_aggregate
from aerotally.operators.lookup import with_all_cities

# Bucket labels expected by the dashboard, mapped to their exclusive upper bounds.
LEAD_DAYS_BUCKETS = Bands(
    {"3days": 3, "7days": 7, "15days": 15, "30days": 30, "60days": 60}, "above60days"
)
TRIP_HOURS_BUCKETS = Bands(
    {"3hours": 3, "5hours": 5, "10hours": 10, "15hours": 15, "24hours": 24},
    "above24hours",
)
PRICE_BUCKETS = Bands(
    {"low1K": 1000, "1K-2k": 2000, "2K-3k": 3000, "3K-4k": 4000}, "Above4k"
)


def count_connecting_orders(orders: DataFrame) -> DataFrame:
    """Return one row with the counts of connecting orders (``cnt``) and all orders (``ordernum``)."""
    return orders.agg(
        F.count_if("connecting").alias("cnt"), F.count("*").alias("ordernum")
    )


def count_orders_by_transfer_city(legs: DataFrame, orders: DataFrame) -> DataFrame:
    """Count connecting orders by the departure city of each leg after the first."""
    onward_legs = (
        legs.filter(F.col("tripsequency") > 1)
        .select("order_id", "dep_city_name")
        .distinct()
    )
    transfers = skew_join_aggregate(
        onward_legs, orders.filter("connecting"), "order_id"
    )
    return transfers.groupBy("dep_city_name").agg(F.count("*").alias("city_num"))


def count_orders_by_lead_time(legs: DataFrame) -> DataFrame:
    """Count orders by days from booking to departure, once per distinct lead time in an order."""
    lead_times = legs.select(
        "order_id", F.datediff("dep_time", "create_time").alias("lead_days")
    )
    return wide_histogram(lead_times.distinct(), "lead_days", LEAD_DAYS_BUCKETS)


def count_orders_by_trip_type(headers: DataFrame) -> DataFrame:
    """Count one-way and round-trip orders. An order with headers of both types counts in both."""
    return (
        headers.filter(F.col("triptype").isin(ONE_WAY, ROUND_TRIP))
        .groupBy("triptype")
        .agg(F.count_distinct("order_id").alias("cnt"))
    )


def count_insurance_by_year(headers: DataFrame) -> DataFrame:
    """Count orders and insurance purchases per year. An order may have several insurance types."""
    orders = headers.groupBy(partition_year().alias("year"), "order_id").agg(
        F.count_distinct(F.when(is_insured(), F.col("insure_type"))).alias("insurances")
    )
    return orders.groupBy("year").agg(
        F.count("*").alias("order_num"), F.sum("insurances").alias("insure_num")
    )


def count_orders_by_trip_hours(trip_hours: DataFrame) -> DataFrame:
    """Count orders by trip duration bucket."""
    return wide_histogram(trip_hours, "ordertime", TRIP_HOURS_BUCKETS)


def count_departures_by_price(legs: DataFrame) -> DataFrame:
    """Count (order, departure airport) pairs, bucketed by total price across passengers."""
    departures = legs.groupBy("order_id", "dep_code").agg(F.sum("price").alias("paid"))
    return long_histogram(
        departures, "paid", PRICE_BUCKETS, label_as="pricearea", count_as="num"
    )


def count_paths_by_city(
    paths: DataFrame, airport_col: str, airports: DataFrame
) -> DataFrame:
    """Count paths by the city of ``airport_col``. Unknown airports are grouped under a null city."""
    by_airport = paths.groupBy(airport_col).agg(F.count("*").alias("paths"))
    by_city = with_all_cities(
        by_airport, airport_col, airports, fall_back_to_code=False
    )
    return by_city.groupBy("cityname").agg(F.sum("paths").alias("num"))
