"""Generate random rows from small value pools so nulls, duplicates, ties and edge cases are common.

All data is synthetic, including the intentionally malformed dates and raw field values.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

USERS = [None, -3, 0, *range(1, 14)]
AIRPORT_CODES = [
    None,
    "",
    "aaa",
    "AAA ",
    "1:A",
    "AAA",
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "BBB",
    "CCC",
    "DDD",
]
CITIES = [
    None,
    "",
    'O\'Hare "x"',
    "back\\slash",
    "Ürümqi",
    "北京",
    "￮",
    "😀",
    *"ABCDEFGHIJKL",
]
TRIP_TYPES = [None, "", "ow", "RT ", "OJ", "MP", "OW", "OW", "OW", "RT", "RT", "RT"]
STATUSES = [None, "05", "5 ", "1", "5", "52", "53", "71", "73", "74", "75"]
INSURANCES = [None, "", "NULL", "NULL", "null", "A", "B"]
COUNTRY_TYPES = [None, "", "m", "M", "M", "I"]

VALID_DATES = [
    "1969-12-31",
    "2023-03-30",
    "2023-09-30",
    "2024-02-28",
    "2024-02-29",
    "2024-03-01",
]
VALID_DATES += [
    "2024-03-06",
    "2024-03-09",
    "2024-03-10",
    "2024-06-15",
    "2024-07-20",
    "2024-08-31",
]
INVALID_DATES = [
    None,
    "",
    "x",
    "2024-02-30",
    "2024-3-9",
    "2024-03-09 ",
    "2024-03-09\n",
    "0000-01-01",
]

PRICES = [
    None,
    "-5",
    "0",
    "0.01",
    "333.33",
    "999.99",
    "1000",
    "1000",
    "2000",
    "3000",
    "3000.01",
]
MAX_PRICE = "9999999999999999.99"

RAW_NUMBERS = [
    None,
    "",
    " NULL ",
    "1",
    " 2 ",
    "007",
    "-1",
    "1.5",
    "２",
    "1\n",
    "\t1",
    "9" * 10,
]
RAW_PRICES = [
    None,
    "null",
    "12",
    " -0.5 ",
    "1.",
    ".5",
    "1.234",
    "1e3",
    "+1",
    "9" * 16,
    "9" * 17,
]
RAW_TIMESTAMPS = [
    None,
    "pending",
    "2024-03-10",
    "2024-03-10 02:30:00",
    " 1969-12-31 23:59:59 ",
    "2024-03-10T02:30:00",
    "2024-03-10 24:00:00",
    "2024-03-10 23:59:60",
    "2024-02-30 08:15:00",
    "2024-03-10 02:30:00.5",
]

# The first timestamp is just before daylight saving time starts in the test time zone.
BASE_TIMESTAMPS = [datetime(2024, 3, 9, 22)] * 8 + [
    datetime(2023, 11, 5),
    datetime(1969, 12, 31, 22),
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Return rows for every input table, keyed by the table names ``write_tables`` accepts."""
    rng = Random(seed)
    tables = {
        "orders": [_random_header(rng) for _ in range(160)],
        "legs": [_random_leg(rng) for _ in range(900)],
        "searches": [_random_search(rng, search_id) for search_id in range(1200)],
        "changes": [_random_change(rng, change_id) for change_id in range(200)],
        "leg_feed": [_random_feed_leg(rng) for _ in range(150)],
        "airports": [
            {"airportcode": code, "cityname": rng.choice(CITIES[:6])}
            for code in ["AAA", "AAA", "BBB", "CCC", "CCC", "aaa", "", "ZZZ"]
        ],
        "metric_store": [
            {"keyv": key, "payload": rng.choice([None, "{}"])}
            for key in [
                "obrt",
                "obrt",
                "OBRT",
                "obrt ",
                "a/b=c",
                "topdest:AAA",
                "topdest:ZZZ",
            ]
        ],
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 7)
        rng.shuffle(rows)
    tables["receipts"] = [
        {
            "search_id": rng.randrange(1300),
            "received_at": _maybe_null(rng, _random_timestamp(rng)),
        }
        for _ in range(2000)
    ]
    return tables


def _random_order_id(rng: Random) -> int:
    return min(rng.randrange(-2, 150), rng.randrange(-2, 150))


def _random_date(rng: Random) -> str | None:
    return rng.choice(VALID_DATES if rng.random() < 0.8 else INVALID_DATES)


def _random_timestamp(rng: Random) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 750_000]))
    return (
        rng.choice(BASE_TIMESTAMPS) + timedelta(minutes=30 * rng.randrange(14)) + jitter
    )


def _maybe_null(rng: Random, value: object) -> object:
    return value if rng.random() < 0.94 else None


def _random_header(rng: Random) -> dict:
    return {
        "order_id": _random_order_id(rng),
        "user_id": rng.choice(USERS),
        "triptype": rng.choice(TRIP_TYPES),
        "orderstatue": rng.choice(STATUSES),
        "insure_type": rng.choice(INSURANCES),
        "dt": _random_date(rng),
    }


def _random_leg(rng: Random) -> dict:
    lead_time = timedelta(days=rng.choice([0, 0, 0, 0, 2, 3, 7, 15, 30, 60]))
    price = rng.choice(PRICES) if rng.random() < 0.99 else MAX_PRICE
    return {
        "order_id": _random_order_id(rng),
        "passenger_uid": rng.choice([None, 1, 1, 1, 2, 3]),
        "triptype": rng.choice(TRIP_TYPES),
        "tripsequency": rng.choice([None, 0, 1, 1, 1, 2, 2, 2, 3, 2**31 - 1]),
        "dep_city_name": rng.choice(CITIES),
        "arr_city_name": rng.choice(CITIES),
        "dep_code": rng.choice(AIRPORT_CODES),
        "arr_code": rng.choice(AIRPORT_CODES),
        "dep_country_type": rng.choice(COUNTRY_TYPES),
        "arr_country_type": rng.choice(COUNTRY_TYPES),
        "dep_time": _maybe_null(rng, _random_timestamp(rng) + lead_time),
        "arr_time": _maybe_null(rng, _random_timestamp(rng) + lead_time),
        "create_time": _maybe_null(rng, _random_timestamp(rng)),
        "price": price and Decimal(price),
    }


def _random_search(rng: Random, search_id: int) -> dict:
    return {
        "search_id": search_id,
        "phoneid": rng.choice([1, rng.choice(USERS), rng.randrange(100)]),
        "uid": rng.choice([None, None, None, rng.randrange(400)]),
        "interroute": rng.choice([None, "False", "true", *["false"] * 12]),
        "depcity": rng.choice(AIRPORT_CODES),
        "arrcity": rng.choice(AIRPORT_CODES),
        "dt": _random_date(rng),
        "search_time": _maybe_null(rng, _random_timestamp(rng)),
    }


def _random_change(rng: Random, change_id: int) -> dict:
    return _random_header(rng) | {
        "change_id": change_id,
        "order_id": rng.choice([1, rng.randrange(60), 200]),
        "op": rng.choice([None, "u", "X", "I", "U", "U", "U", "D", "D"]),
        "changed_at": _random_timestamp(rng),
        "orderstatue": rng.choice([None, "1", "5", "5"]),
    }


def _random_feed_leg(rng: Random) -> dict:
    return _random_leg(rng) | {
        "delivery_id": rng.randrange(3),
        "tripsequency": rng.choice(RAW_NUMBERS),
        "dep_time": rng.choice(RAW_TIMESTAMPS),
        "arr_time": rng.choice(RAW_TIMESTAMPS),
        "create_time": rng.choice(RAW_TIMESTAMPS),
        "price": rng.choice(RAW_PRICES),
    }
