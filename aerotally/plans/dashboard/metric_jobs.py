"""Jobs that refresh one dashboard metric each.

Each job upserts its metric into the metric store at ``store``, a folder or a JDBC URL. It leaves
all other keys unchanged and returns the metric's rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aerotally.plans.dashboard import catalog
from aerotally.plans.staging.datasets import open_datasets
from aerotally.settings import AS_OF, LOOKBACK_MONTHS


def connecting_share(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Publish the counts of connecting and total international orders."""
    return catalog.CONNECTING_SHARE.refresh(open_datasets(spark, source), store)


def transfer_cities(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Publish the top transfer cities by number of connecting orders."""
    return catalog.TRANSFER_CITIES.refresh(open_datasets(spark, source), store)


def lead_time_bands(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Publish the distribution of booking lead time, in days before departure."""
    return catalog.LEAD_TIME_BANDS.refresh(open_datasets(spark, source), store)


def trip_type_split(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Publish the counts of one-way and round-trip orders."""
    return catalog.TRIP_TYPE_SPLIT.refresh(open_datasets(spark, source), store)


def insurance_by_year(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Publish order and insurance purchase counts per year."""
    return catalog.INSURANCE_BY_YEAR.refresh(open_datasets(spark, source), store)


def trip_hours_bands(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Publish order counts by travel time band."""
    return catalog.TRIP_HOURS_BANDS.refresh(open_datasets(spark, source), store)


def price_bands(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Publish the distribution of the price paid per order and departure airport."""
    return catalog.PRICE_BANDS.refresh(open_datasets(spark, source), store)


def searched_destinations(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Publish the top destination cities by number of searchers."""
    return catalog.SEARCHED_DESTINATIONS.refresh(open_datasets(spark, source), store)


def searched_origins(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Publish the top origin cities by number of searchers."""
    return catalog.SEARCHED_ORIGINS.refresh(open_datasets(spark, source), store)


def booked_origins(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Publish the top origin cities by bookings in the lookback window."""
    datasets = open_datasets(spark, source, as_of, lookback_months)
    return catalog.BOOKED_ORIGINS_METRIC.refresh(datasets, store)


def booked_destinations(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Publish the top destination cities by bookings in the lookback window."""
    datasets = open_datasets(spark, source, as_of, lookback_months)
    return catalog.BOOKED_DESTINATIONS_METRIC.refresh(datasets, store)


def search_to_buy(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Publish counts of searching devices with and without a purchase in the lookback window."""
    datasets = open_datasets(spark, source, as_of, lookback_months)
    return catalog.SEARCH_TO_BUY.refresh(datasets, store)


def nonbuyer_search_bands(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Publish the distribution of search counts for devices without a recent purchase."""
    datasets = open_datasets(spark, source, as_of, lookback_months)
    return catalog.NONBUYER_SEARCH_BANDS.refresh(datasets, store)


def searches_before_order_bands(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Publish how many times recent buyers searched the route before ordering."""
    datasets = open_datasets(spark, source, as_of, lookback_months)
    return catalog.SEARCHES_BEFORE_ORDER_BANDS.refresh(datasets, store)


def hesitation_bands(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Publish the distribution of days from first route search to order for recent buyers."""
    datasets = open_datasets(spark, source, as_of, lookback_months)
    return catalog.HESITATION_BANDS.refresh(datasets, store)
