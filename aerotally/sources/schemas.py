"""Names and declared schemas of the input tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """An input table's name and its schema as a DDL string."""

    name: str
    columns: str


# Order headers. An order may have multiple header rows, and ``dt`` is a date string.
ORDERS = Table(
    "airline_orders",
    """order_id bigint, user_id bigint, triptype string, orderstatue string, insure_type string,
    dt string""",
)

# One row per order, passenger and flight.
LEGS = Table(
    "order_legs",
    """order_id bigint, passenger_uid bigint, triptype string, tripsequency int,
    dep_city_name string, arr_city_name string, dep_code string, arr_code string,
    dep_country_type string, arr_country_type string,
    dep_time timestamp_ntz, arr_time timestamp_ntz, create_time timestamp_ntz,
    price decimal(18,2)""",
)

# The search log. ``phoneid`` is the device ID, in the same ID space as an order's ``user_id``;
# ``uid`` is the signed-in account; ``depcity`` and ``arrcity`` are airport codes.
SEARCHES = Table(
    "flight_searches",
    """search_id bigint, phoneid bigint, uid bigint, interroute string, depcity string,
    arrcity string, dt string, search_time timestamp_ntz""",
)

# One row per warehouse ingestion of a search, timestamped on the same clock as ``search_time``.
RECEIPTS = Table("search_receipts", "search_id bigint, received_at timestamp_ntz")

# CDC log of the order headers. Each row contains the full header after the change.
CHANGES = Table(
    "order_changes",
    """change_id bigint, order_id bigint, op string, changed_at timestamp_ntz, user_id bigint,
    triptype string, orderstatue string, insure_type string, dt string""",
)

# Legs resent after a rebooking, as raw strings. Each delivery contains all legs of an order.
LEG_FEED = Table(
    "leg_feed",
    """delivery_id bigint, order_id bigint, passenger_uid bigint, triptype string,
    tripsequency string, dep_city_name string, arr_city_name string, dep_code string,
    arr_code string, dep_country_type string, arr_country_type string,
    dep_time string, arr_time string, create_time string, price string""",
)

# Airport lookup table. A code may be duplicated or have no city.
AIRPORTS = Table("airport_info", "airportcode string, cityname string")

# The dashboard's key/value table, which other jobs write to as well.
METRIC_STORE = Table("metric_store", "keyv string, payload string")

TABLES = (ORDERS, LEGS, SEARCHES, RECEIPTS, CHANGES, LEG_FEED, AIRPORTS, METRIC_STORE)
