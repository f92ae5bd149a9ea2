"""Search and search-to-purchase conversion metrics for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.bands import Bands
from aerotally.operators.histogram import long_histogram, wide_histogram
from aerotally.operators.lookup import with_all_cities
from aerotally.plans.staging.searches import count_searches_by_airport

# Bucket labels expected by the dashboard, mapped to their exclusive upper bounds.
DEVICE_SEARCH_BUCKETS = Bands({"1times": 2, "5times": 6, "10times": 11}, "above10times")
ORDER_SEARCH_BUCKETS = Bands(
    {"Below5": 5, "5-10": 10, "10-20": 20, "20-50": 50}, "Above50"
)
DAYS_TO_ORDER_BUCKETS = Bands(
    {"3DAYS": 4, "7DAYS": 8, "15DAYS": 16, "30DAYS": 31, "60DAYS": 61}, "above60DAYS"
)


def count_buying_devices(devices: DataFrame) -> DataFrame:
    """Return one row with the counts of searching devices without and with a recent purchase.

    ``nobuyusers`` is null rather than 0 when there are no searches.
    """
    return devices.agg(
        F.sum((~F.col("bought")).cast("int")).alias("nobuyusers"),
        F.count_if("bought").alias("buyusers"),
    )


def count_nonbuyers_by_searches(devices: DataFrame) -> DataFrame:
    """Count devices without a recent purchase, bucketed by number of searches."""
    return wide_histogram(
        devices.filter(~F.col("bought")), "searches", DEVICE_SEARCH_BUCKETS
    )


def count_searches_by_city(
    searches: DataFrame, airport_col: str, airports: DataFrame
) -> DataFrame:
    """Count users and searches by the city of ``airport_col`` (origin or destination)."""
    return aggregate_by_city(
        count_searches_by_airport(searches, airport_col), "code", airports
    )


def aggregate_by_city(
    by_airport: DataFrame, airport_col: str, airports: DataFrame
) -> DataFrame:
    """Sum airport counts by city. A user who searched two airports in one city counts twice.

    Falls back to the airport code when the city is unknown.
    """
    return (
        with_all_cities(by_airport, airport_col, airports, fall_back_to_code=True)
        .groupBy("cityname")
        .agg(
            F.sum("peoplesnum").alias("peoplesnum"), F.sum("timesnum").alias("timesnum")
        )
    )


def count_orders_by_prior_searches(prior_searches: DataFrame) -> DataFrame:
    """Count orders by the number of prior searches for their route."""
    return long_histogram(
        prior_searches,
        "searchnum",
        ORDER_SEARCH_BUCKETS,
        label_as="sitem",
        count_as="stimes",
    )


def count_orders_by_days_to_order(prior_searches: DataFrame) -> DataFrame:
    """Count orders by days since their route was first searched."""
    return long_histogram(
        prior_searches,
        "hesitation_days",
        DAYS_TO_ORDER_BUCKETS,
        label_as="diffdays",
        count_as="num",
    )
