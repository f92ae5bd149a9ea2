"""Tests for the staging datasets and dashboard metrics against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from aerotally.plans.dashboard import metric_jobs as metrics
from aerotally.plans.staging import jobs as staging
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import (
    NOON,
    make_airport,
    make_leg,
    make_order,
    search,
    make_connecting_legs,
)


def test_leg_is_international_if_either_endpoint_is_known_to_be_foreign(spark, tables):
    country_types = [
        (None, "I"),
        ("", "M"),
        ("m", "M"),
        (None, "M"),
        (None, None),
        ("M", "M"),
    ]
    legs = [
        make_leg(
            1, passenger_uid=passenger_uid, dep_country_type=dep, arr_country_type=arr
        )
        for passenger_uid, (dep, arr) in enumerate(country_types)
    ]
    staged_df = staging.international_legs(
        spark, tables(orders=[make_order(1)], legs=legs)
    )
    assert collect_sorted_rows(staged_df.select("passenger_uid")) == [(0,), (1,), (2,)]


def test_connection_requires_multiple_legs_per_passenger_on_known_one_way_trip(
    spark, tables
):
    trip_types = {1: "OW", 2: "RT", 3: "MP", 4: None, 5: "OW"}
    source = tables(
        orders=[
            make_order(order_id, triptype=trip_type)
            for order_id, trip_type in trip_types.items()
        ],
        legs=[
            row for order_id in (1, 2, 3, 4) for row in make_connecting_legs(order_id)
        ]
        + make_connecting_legs(1, passenger_uid=None)
        + [make_leg(5), make_leg(5, passenger_uid=2)],
    )
    assert collect_sorted_rows(staging.connecting_passengers(spark, source)) == [
        (1, 1, 2, 2),
        (1, None, 2, 2),
    ]
    assert collect_sorted_rows(metrics.connecting_share(spark, source)) == [(1, 5)]
    assert collect_sorted_rows(metrics.transfer_cities(spark, source)) == [("HUB", 1)]


def test_trip_hours_include_layovers_if_connecting_else_sum_over_passengers(
    spark, tables
):
    source = tables(
        orders=[
            make_order(1),
            make_order(2),
            make_order(3, triptype="RT"),
            make_order(4),
        ],
        legs=[
            *make_connecting_legs(1),
            *make_connecting_legs(1, passenger_uid=2),
            *[make_leg(2, passenger_uid=passenger_uid) for passenger_uid in range(3)],
            *make_connecting_legs(3),
            make_leg(4, arr_time=None),
        ],
    )
    assert collect_sorted_rows(staging.trip_hours(spark, source)) == [
        (1, 7.0),
        (2, 6.0),
        (3, 4.0),
        (4, None),
    ]
    assert collect_sorted_rows(metrics.trip_hours_bands(spark, source)) == [
        (0, 1, 2, 0, 0, 0)
    ]


def test_order_paths_for_connecting_and_non_connecting_orders(spark, tables):
    source = tables(
        orders=[
            make_order(1),
            make_order(2),
            make_order(3, triptype="RT"),
            make_order(4, dt="2024-02-28"),
        ],
        legs=[
            *make_connecting_legs(1),
            *make_connecting_legs(1, passenger_uid=2),
            make_leg(1, "BBB", "ABC", passenger_uid=2, tripsequency=3),
            make_leg(2, "AAA", "DOM", arr_country_type="M"),
            make_leg(2, "DOM", "HUB", tripsequency=2),
            make_leg(2, "HUB", "CCC", tripsequency=3),
            *make_connecting_legs(3),
            *make_connecting_legs(4),
        ],
    )
    assert collect_sorted_rows(staging.order_paths(spark, source)) == [
        (1, 1, "AAA", "BBB", NOON),
        (2, 1, None, "CCC", NOON),
        (3, 1, "AAA", "HUB", NOON),
        (3, 1, "HUB", "BBB", NOON),
    ]


@pytest.mark.parametrize(
    ("as_of", "lookback_months", "paths"),
    [(date(2024, 12, 1), 6, 1), (date(2024, 12, 2), 6, 0), (date(2024, 12, 2), 7, 1)],
)
def test_order_paths_are_filtered_by_as_of_and_lookback(
    spark, tables, as_of, lookback_months, paths
):
    source = tables(orders=[make_order(1)], legs=[make_leg(1)])
    staged_df = staging.order_paths(
        spark, source, as_of=as_of, lookback_months=lookback_months
    )
    assert staged_df.count() == paths


def test_prior_searches_are_counted_per_path_through_booking_date(spark, tables):
    source = tables(
        orders=[make_order(1), make_order(2)],
        legs=[make_leg(1), make_leg(1, passenger_uid=2), make_leg(2, arr_code="CCC")],
        searches=[
            search(dt=day) for day in ("2024-05-28", "2024-06-01", "2024-06-02", "")
        ],
    )
    assert collect_sorted_rows(staging.prior_searches(spark, source)) == [
        (1, 4, date(2024, 5, 28), date(2024, 6, 1), 4)
    ]
    assert collect_sorted_rows(metrics.searches_before_order_bands(spark, source)) == [
        ("Below5", 1)
    ]
    assert collect_sorted_rows(metrics.hesitation_bands(spark, source)) == [
        ("7DAYS", 1)
    ]


def test_insurance_counts_exclude_only_null_and_null_string(spark, tables):
    orders = [
        make_order(1, insure_type=insure_type)
        for insure_type in ("A", "A", "", "NULL", None)
    ]
    source = tables(orders=orders, legs=[make_leg(1)])
    assert collect_sorted_rows(metrics.insurance_by_year(spark, source)) == [
        ("2024", 1, 2)
    ]


def test_prices_are_summed_per_order_and_departure_airport(spark, tables):
    legs = [
        make_leg(1),
        make_leg(1, passenger_uid=2),
        make_leg(1, "CCC", price=Decimal(-1)),
    ]
    source = tables(
        orders=[make_order(1)], legs=[*legs, make_leg(1, "DDD", price=None)]
    )
    assert collect_sorted_rows(metrics.price_bands(spark, source)) == [
        ("1K-2k", 1),
        ("low1K", 1),
        (None, 1),
    ]


def test_null_device_ids_count_as_one_nonbuyer(spark, tables):
    source = tables(
        orders=[make_order(1), make_order(2, user_id=None)],
        legs=[make_leg(1), make_leg(2)],
        searches=[
            search(1),
            search(2),
            search(None),
            search(None),
            search(3, interroute="true"),
        ],
    )
    assert collect_sorted_rows(metrics.search_to_buy(spark, source)) == [(2, 1)]
    assert collect_sorted_rows(metrics.nonbuyer_search_bands(spark, source)) == [
        (1, 1, 0, 0)
    ]


def test_unmatched_airport_maps_to_code_for_searches_and_null_for_bookings(
    spark, tables
):
    source = tables(
        orders=[make_order(1)],
        legs=[make_leg(1)],
        searches=[search(arrcity=code) for code in ("BBB", "CC1", "CC2")],
        airports=[make_airport("CC1", "Twin"), make_airport("CC2", "Twin")],
    )
    assert collect_sorted_rows(metrics.searched_destinations(spark, source)) == [
        ("BBB", 1, 1),
        ("Twin", 2, 2),
    ]
    assert collect_sorted_rows(metrics.booked_destinations(spark, source)) == [
        (None, 1)
    ]


def test_metrics_handle_empty_tables(spark, empty):
    assert collect_sorted_rows(metrics.connecting_share(spark, empty)) == [(0, 0)]
    assert collect_sorted_rows(metrics.search_to_buy(spark, empty)) == [(None, 0)]
    assert collect_sorted_rows(metrics.lead_time_bands(spark, empty)) == [(None,) * 6]
    assert collect_sorted_rows(metrics.trip_type_split(spark, empty)) == []
