"""Builders for small input tables. Rows have defaults, so tests set only the values they need."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from aerotally.sources import schemas

TABLES = {
    "orders": schemas.ORDERS,
    "legs": schemas.LEGS,
    "searches": schemas.SEARCHES,
    "receipts": schemas.RECEIPTS,
    "changes": schemas.CHANGES,
    "leg_feed": schemas.LEG_FEED,
    "airports": schemas.AIRPORTS,
    "metric_store": schemas.METRIC_STORE,
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

NOON = datetime(2024, 6, 1, 12)

_ids = count(1)


def offset_from_noon(**offset: float) -> datetime:
    """Return a timestamp relative to noon on the default ``dt`` date."""
    return NOON + timedelta(**offset)


def make_order(order_id: int, **overrides) -> dict:
    """Build the header row of a recent, purchased, uninsured one-way order."""
    return {
        "order_id": order_id,
        "user_id": 1,
        "triptype": "OW",
        "orderstatue": "5",
        "insure_type": "NULL",
        "dt": "2024-06-01",
    } | overrides


def make_leg(
    order_id: int, dep_code: str = "AAA", arr_code: str = "BBB", **overrides
) -> dict:
    """Build a two-hour international first leg, booked ten days in advance."""
    return {
        "order_id": order_id,
        "passenger_uid": 1,
        "triptype": "OW",
        "tripsequency": 1,
        "dep_city_name": dep_code,
        "arr_city_name": arr_code,
        "dep_code": dep_code,
        "arr_code": arr_code,
        "dep_country_type": "M",
        "arr_country_type": "I",
        "dep_time": offset_from_noon(days=10),
        "arr_time": offset_from_noon(days=10, hours=2),
        "create_time": NOON,
        "price": Decimal(500),
    } | overrides


def make_connecting_legs(order_id: int, **overrides) -> list[dict]:
    """Build two legs of two hours each, from AAA to BBB with a three-hour layover at HUB."""
    second_leg_times = {
        "dep_time": offset_from_noon(days=10, hours=5),
        "arr_time": offset_from_noon(days=10, hours=7),
    }
    return [
        make_leg(order_id, "AAA", "HUB", **overrides),
        make_leg(
            order_id, "HUB", "BBB", tripsequency=2, **second_leg_times, **overrides
        ),
    ]


def search(phoneid: int | None = 1, **overrides) -> dict:
    """Build a valid search row with a unique id."""
    return {
        "search_id": next(_ids),
        "phoneid": phoneid,
        "uid": 1,
        "interroute": "false",
        "depcity": "AAA",
        "arrcity": "BBB",
        "dt": "2024-06-01",
        "search_time": NOON,
    } | overrides


def make_receipt(search_row: dict, received_at: datetime | None) -> dict:
    """Build a receipt recording when a search was ingested into the warehouse."""
    return {"search_id": search_row["search_id"], "received_at": received_at}


def make_change(
    order_id: int, op: str | None, offset_minutes: int, **overrides
) -> dict:
    """Build a change event with a unique id, timestamped ``offset_minutes`` after noon."""
    change_fields = {
        "change_id": next(_ids),
        "op": op,
        "changed_at": offset_from_noon(minutes=offset_minutes),
    }
    return make_order(order_id) | change_fields | overrides


def make_feed_leg(order_id: int, delivery_id: int, **overrides) -> dict:
    """Build a leg feed row with well-formed raw values."""
    typed_leg = make_leg(order_id, delivery_id=delivery_id)
    string_columns = ("tripsequency", "dep_time", "arr_time", "create_time", "price")
    return (
        typed_leg | {name: str(typed_leg[name]) for name in string_columns} | overrides
    )


def make_airport(airport_code: str, city_name: str | None) -> dict:
    """Build an airport lookup row."""
    return {"airportcode": airport_code, "cityname": city_name}


def make_store_entry(key: str, payload: str | None) -> dict:
    """Build a metric store row."""
    return {"keyv": key, "payload": payload}


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Append a Parquet file to each table in ``rows`` and create other missing tables as empty."""
    assert rows.keys() <= TABLES.keys()
    for name, table in TABLES.items():
        path = folder / f"{table.name}.parquet"
        if name in rows or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                rows.get(name, []), _to_arrow_schema(table)
            )
            part_path = path / f"part-{len(list(path.iterdir())):04d}.parquet"
            # Write then rename, so a running stream never reads a partial file.
            pq.write_table(arrow_table, path / "_incomplete")
            (path / "_incomplete").rename(part_path)
    return str(folder)


def _to_arrow_schema(table: schemas.Table) -> pa.Schema:
    ddl_tokens = table.columns.split()
    column_types = [ARROW_TYPES[token.rstrip(",")] for token in ddl_tokens[1::2]]
    return pa.schema(zip(ddl_tokens[::2], column_types, strict=True))
