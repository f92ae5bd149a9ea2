"""Tests for the trip, fare, funnel and airport lookup analyses against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aerotally.plans.funnel.time_to_order import search_to_order_curve
from aerotally.plans.funnel.visits import search_sessions
from aerotally.plans.orders.fare_index import compute_fare_index, monthly_fare_index
from aerotally.plans.quality.lookup_repairs import airport_lookup_repairs
from aerotally.plans.searches.bursts import heavy_searchers
from aerotally.plans.searches.monthly_ranks import monthly_destination_ranks
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.trips.double_bookings import overlapping_bookings
from aerotally.plans.trips.hub_flows import transfer_flows
from aerotally.plans.trips.layovers import transfer_layovers
from aerotally.plans.trips.missing_routes import direct_route_opportunities
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import (
    make_airport,
    offset_from_noon,
    make_leg,
    make_order,
    search,
    make_connecting_legs,
)


def test_route_is_an_opportunity_only_without_direct_flights(spark, tables):
    source = tables(
        orders=[make_order(1), make_order(2)],
        legs=[*make_connecting_legs(1), *make_connecting_legs(1, passenger_uid=2)],
        searches=[search(1), search(1), search(2), search(None)],
    )
    assert collect_sorted_rows(direct_route_opportunities(spark, source)) == [
        ("AAA", "BBB", 2, 1, Decimal(2000), 7.0, 2)
    ]
    assert (
        collect_sorted_rows(
            direct_route_opportunities(spark, tables(legs=[make_leg(2)]))
        )
        == []
    )


def test_nonstop_round_trip_leg_counts_as_direct_flight(spark, tables):
    source = tables(
        orders=[make_order(1), make_order(2, triptype="RT")],
        legs=[*make_connecting_legs(1), make_leg(2)],
    )
    assert collect_sorted_rows(direct_route_opportunities(spark, source)) == []


def test_median_layover_averages_middle_values_for_even_count(spark, tables):
    tight_connection = make_leg(
        2,
        "HUB",
        "BBB",
        tripsequency=2,
        dep_time=offset_from_noon(days=10, hours=2, minutes=59),
    )
    source = tables(
        orders=[make_order(1), make_order(2)],
        legs=[*make_connecting_legs(1), make_leg(2, "AAA", "HUB"), tight_connection],
    )
    assert collect_sorted_rows(transfer_layovers(spark, source)) == [
        ("HUB", 2, 1, 119.5)
    ]


def test_transfer_flows_count_passengers_once_and_exclude_round_trips(spark, tables):
    source = tables(
        orders=[make_order(1), make_order(1), make_order(2, triptype="RT")],
        legs=[
            *make_connecting_legs(1),
            *make_connecting_legs(1, passenger_uid=2),
            *make_connecting_legs(2),
        ],
    )
    assert collect_sorted_rows(transfer_flows(spark, source)) == [
        ("HUB", "AAA", "BBB", 2, 180.0, 1)
    ]


def test_previous_rank_comes_only_from_preceding_calendar_month(spark, tables):
    monthly_destinations = [(1, "AAA"), (1, "BBB"), (2, "BBB"), (2, "BB2"), (4, "BBB")]
    source = tables(
        searches=[
            search(dt=f"2024-0{month}-15", arrcity=code)
            for month, code in monthly_destinations
        ],
        airports=[make_airport("BBB", "Bay"), make_airport("BB2", "Bay")],
    )
    assert collect_sorted_rows(monthly_destination_ranks(spark, source)) == [
        (date(2024, 1, 1), "AAA", 1, 1, 1, None),
        (date(2024, 1, 1), "Bay", 1, 1, 2, None),
        (date(2024, 2, 1), "Bay", 1, 2, 1, 2),
        (date(2024, 4, 1), "Bay", 1, 1, 1, None),
    ]


def test_back_to_back_flights_are_not_overlapping_bookings(spark, tables):
    def make_flight(order_id: int, offset_hours: int) -> dict:
        return make_leg(
            order_id,
            dep_time=offset_from_noon(hours=offset_hours),
            arr_time=offset_from_noon(hours=offset_hours + 2),
        )

    source = tables(
        orders=[make_order(order_id) for order_id in (1, 2, 3, 4)],
        legs=[
            make_flight(1, 0),
            make_flight(2, 0),
            make_flight(3, 2),
            make_flight(4, 3),
        ],
    )
    assert collect_sorted_rows(overlapping_bookings(spark, source)) == [
        (1, 1, 2, offset_from_noon(), True),
        (1, 3, 4, offset_from_noon(hours=3), False),
    ]


def test_shift_to_expensive_routes_raises_typical_fare_but_not_index(spark, tables):
    may = datetime(2024, 5, 1)
    cheap = {"price": Decimal(100)}
    expensive = {"arr_code": "FAR", "price": Decimal(1600)}
    legs = [
        make_leg(1, create_time=may, **route)
        for route in (cheap, cheap, cheap, expensive)
    ]
    legs += [make_leg(1, **route) for route in (cheap, expensive, expensive, expensive)]
    assert collect_sorted_rows(
        monthly_fare_index(spark, tables(orders=[make_order(1)], legs=legs))
    ) == [
        (date(2024, 5, 1), 4, *map(pytest.approx, (200, 200, 1)), 0),
        (date(2024, 6, 1), 4, *map(pytest.approx, (800, 800, 1)), 2),
    ]


def test_higher_fares_on_same_route_raise_index(spark, tables):
    legs = [
        make_leg(1, create_time=datetime(2024, 5, 1), price=Decimal(125)),
        make_leg(1),
    ]
    index_df = monthly_fare_index(
        spark, tables(orders=[make_order(1)], legs=legs)
    ).select("price_index")
    assert collect_sorted_rows(index_df) == [(pytest.approx(1),), (pytest.approx(4),)]


def test_doubling_prices_in_one_month_doubles_only_its_index(spark, sample):
    march = date(2024, 3, 1)
    legs_df = open_datasets(spark, sample).legs
    factor = F.when(F.trunc("create_time", "month") == F.lit(march), 2).otherwise(1)
    before, after = [
        collect_sorted_rows(
            compute_fare_index(df).select(
                "booking_month", "route_mix_fare", "price_index"
            )
        )
        for df in (legs_df, legs_df.withColumn("price", F.col("price") * factor))
    ]
    assert march in [month for month, _, _ in before]
    assert after == [
        (
            month,
            pytest.approx(route_mix_fare),
            pytest.approx(index * (2 if month == march else 1)),
        )
        for month, route_mix_fare, index in before
    ]


def test_order_curve_censors_searchers_at_end_of_observation(spark, tables):
    first_searches = {1: "06-01", 2: "06-01", 3: "06-01", 4: "06-28", 5: "06-01"}
    searches = [
        search(device_id, dt=f"2024-{day}") for device_id, day in first_searches.items()
    ]
    source = tables(
        searches=[*searches, search(5, dt="2023-01-01")],
        orders=[make_order(order_id, user_id=order_id) for order_id in (1, 2, 3)],
        legs=[
            make_leg(1),
            make_leg(2, create_time=offset_from_noon(days=5)),
            make_leg(3, create_time=offset_from_noon(days=-1)),
        ],
    )
    june_curve = [(0, 4, 1, 0.25), (2, 3, 0, 0.25), (5, 2, 1, 0.625), (29, 1, 0, 0.625)]
    assert collect_sorted_rows(
        search_to_order_curve(spark, source, as_of=date(2024, 6, 30))
    ) == [
        (date(2023, 1, 1), 546, 1, 0, 0.0),
        *[(date(2024, 6, 1), *point) for point in june_curve],
    ]


def test_order_curve_includes_orders_of_any_age(spark, tables):
    source = tables(
        searches=[search(dt="2022-09-01")],
        orders=[make_order(1, dt="2022-09-04")],
        legs=make_connecting_legs(1, create_time=datetime(2022, 9, 4)),
    )
    assert collect_sorted_rows(search_to_order_curve(spark, source)) == [
        (date(2022, 9, 1), 3, 1, 1, 1.0)
    ]


def test_booking_is_attributed_to_session_within_30_minutes_of_last_search(
    spark, tables
):
    at_cutoff = offset_from_noon(minutes=-30)
    before_cutoff = offset_from_noon(minutes=-30, microseconds=-1)
    source = tables(
        searches=[
            search(1, search_time=at_cutoff),
            search(2, search_time=before_cutoff),
        ],
        orders=[make_order(1), make_order(2, user_id=2)],
        legs=[make_leg(1), make_leg(2)],
    )
    sessions_df = search_sessions(spark, source)
    assert collect_sorted_rows(sessions_df.select("phoneid", "booked")) == [
        (1, True),
        (2, False),
    ]


def test_sessions_and_booking_attribution_span_midnight(spark, tables):
    def make_searches(device_id: int, *minutes: int, **overrides) -> list[dict]:
        return [
            search(
                device_id,
                search_time=offset_from_noon(hours=12, minutes=n),
                **overrides,
            )
            for n in minutes
        ]

    booking_minutes = {2: 20, 3: 21, 4: -1, 5: 0}
    source = tables(
        searches=make_searches(1, *range(-30, 1471, 30))
        + make_searches(1, -5, 5, arrcity="CCC")
        + make_searches(2, -10, 45)
        + make_searches(3, -10)
        + make_searches(4, 0)
        + make_searches(5, 0),
        orders=[
            make_order(device_id, user_id=device_id) for device_id in booking_minutes
        ],
        legs=[
            make_leg(device_id, create_time=offset_from_noon(hours=12, minutes=n))
            for device_id, n in booking_minutes.items()
        ],
    )
    assert collect_sorted_rows(search_sessions(spark, source)) == [
        (1, offset_from_noon(hours=11.5), offset_from_noon(hours=36.5), 53, 2, False),
        (2, offset_from_noon(minutes=710), offset_from_noon(minutes=710), 1, 1, True),
        (2, offset_from_noon(minutes=765), offset_from_noon(minutes=765), 1, 1, False),
        (3, offset_from_noon(minutes=710), offset_from_noon(minutes=710), 1, 1, False),
        (4, offset_from_noon(hours=12), offset_from_noon(hours=12), 1, 1, False),
        (5, offset_from_noon(hours=12), offset_from_noon(hours=12), 1, 1, True),
    ]


@pytest.mark.parametrize(
    "time", [offset_from_noon(hours=0), offset_from_noon(hours=12)]
)
def test_sessions_exclude_duplicates_nulls_and_bookings_without_searches(
    spark, tables, time
):
    duplicate = search(1, arrcity=None, search_time=time)
    source = tables(
        searches=[
            duplicate,
            duplicate,
            search(None, search_time=time),
            search(1, search_time=None),
        ],
        orders=[make_order(1), make_order(2, user_id=None), make_order(3, user_id=3)],
        legs=[
            make_leg(1, create_time=None),
            make_leg(2, create_time=time),
            make_leg(3, create_time=time),
        ],
    )
    assert collect_sorted_rows(search_sessions(spark, source)) == [
        (1, time, time, 1, 0, False)
    ]


def test_burst_excludes_duplicates_and_searches_exactly_one_hour_earlier(spark, tables):
    def make_searches(device_id: int, *minutes: int) -> list[dict]:
        return [
            search(device_id, search_time=offset_from_noon(minutes=minute))
            for minute in minutes
        ]

    source = tables(
        searches=make_searches(1, -30, 0, 29) + make_searches(2, -30, 0, 30) * 2
    )
    assert collect_sorted_rows(heavy_searchers(spark, source, threshold=3)) == [
        (1, 3, offset_from_noon(minutes=29), 3, 1)
    ]


def test_missing_city_is_inferred_by_order_count_not_leg_count(spark, tables):
    city_names = [
        (1, "Bay"),
        (2, " Bay "),
        (3, "BAY"),
        (3, "BAY"),
        (3, "BAY"),
        (4, ""),
        (5, None),
    ]
    source = tables(
        legs=[make_leg(order_id, arr_city_name=name) for order_id, name in city_names],
        airports=[
            make_airport("AAA", None),
            make_airport("AAA", "Ay"),
            make_airport("BBB", None),
        ],
    )
    assert collect_sorted_rows(airport_lookup_repairs(spark, source)) == [
        ("BBB", "Bay", 2, 2 / 3)
    ]
