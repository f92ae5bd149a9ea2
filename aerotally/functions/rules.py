"""Business rules for filtering orders, legs and searches.

Codes are compared as exact strings: ``'05'`` is not ``'5'``, and ``'m'`` is not ``'M'``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that count as a purchase.
PURCHASED_STATUSES = ("5", "52", "53", "71", "73", "74", "75")

# Trip type codes.
ONE_WAY = "OW"
ROUND_TRIP = "RT"
MULTI_CITY = "MP"

# Country type code for domestic airports.
DOMESTIC = "M"

# Sentinel that the order system writes when no insurance was purchased.
NO_INSURANCE = "NULL"

# Value of the ``interroute`` flag for searches included in the dashboard.
SEARCH_SCOPE = "false"


def is_purchased() -> Column:
    """Return whether the order header's status counts as a purchase."""
    return F.col("orderstatue").isin(*PURCHASED_STATUSES)


def is_international() -> Column:
    """Return whether the leg's departure or arrival airport is known to be non-domestic."""
    return (F.col("dep_country_type") != DOMESTIC) | (
        F.col("arr_country_type") != DOMESTIC
    )


def is_connection_eligible() -> Column:
    """Return whether the trip type is known and not inherently multi-leg."""
    return ~F.col("triptype").isin(ROUND_TRIP, MULTI_CITY)


def is_insured() -> Column:
    """Return whether the order header has an insurance type. Never null."""
    return F.col("insure_type").isNotNull() & (F.col("insure_type") != NO_INSURANCE)


def in_search_scope() -> Column:
    """Return whether the search is in scope for the dashboard."""
    return F.col("interroute") == SEARCH_SCOPE


def partition_year() -> Column:
    """Return an order's reporting year: the first four characters of ``dt``, without validation."""
    return F.substring("dt", 1, 4)
