"""Tests for reports against hand-computed results, covering ties, nulls, duplicates and boundaries.

The malformed dates and values are synthetic test data.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from aerotally.jobs import JOBS
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import (
    NOON,
    make_airport,
    offset_from_noon,
    make_change,
    make_feed_leg,
    make_leg,
    make_order,
    make_receipt,
    search,
    make_connecting_legs,
)

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
DOMESTIC_ARRIVAL = {"arr_country_type": "M"}


@pytest.fixture
def report(spark, tables):
    """Return a function that runs job ``name`` on the given rows and collects its sorted output."""
    return lambda name, **rows: collect_sorted_rows(JOBS[name](spark, tables(**rows)))


def test_late_search_in_event_date_partition_counts_as_late(report):
    on_time = search()
    late = search()
    in_arrival_partition = search(dt="2024-06-04")
    unknown_delay = search()
    searches = [
        on_time,
        on_time,
        late,
        in_arrival_partition,
        unknown_delay,
        search(dt="x"),
    ]
    receipts = [
        make_receipt(on_time, offset_from_noon(days=-1)),
        make_receipt(on_time, offset_from_noon(days=9)),
        make_receipt(unknown_delay, None),
    ]
    receipts += [
        make_receipt(late, offset_from_noon(days=3)),
        make_receipt(in_arrival_partition, offset_from_noon(days=3)),
    ]
    assert report("search_filing_delays", searches=searches, receipts=receipts) == [
        (JUNE, 0, 2, 0.5),
        (JUNE, 3, 1, 0.75),
        (JUNE, None, 1, 1.0),
    ]


def test_receipts_without_matching_search_id_are_ignored(report):
    valid_search = search()
    null_id_search = search(search_id=None)
    receipts = [
        make_receipt(row, offset_from_noon(days=1))
        for row in (valid_search, null_id_search, search())
    ]
    assert report(
        "search_filing_delays",
        searches=[valid_search, null_id_search],
        receipts=receipts,
    ) == [
        (JUNE, 1, 1, 0.5),
        (JUNE, None, 1, 1.0),
    ]


def test_status_drift_excludes_cancelled_domestic_orders(report):
    assert report(
        "order_status_drift",
        orders=[
            make_order(1),
            make_order(2),
            make_order(3, orderstatue="1"),
            make_order(4),
            make_order(4),
        ],
        legs=[
            make_leg(1, **DOMESTIC_ARRIVAL),
            make_leg(2),
            make_leg(3),
            make_leg(4),
            make_leg(4),
        ],
        changes=[
            make_change(1, "D", 0),
            make_change(2, "U", 0, orderstatue=None),
            make_change(3, "U", 0),
        ],
    ) == [(JUNE, 3, 2, 1, 1, 2)]


def test_product_sales_exclude_no_insurance_sentinel(report):
    insurance_types = [" NULL ", "null", "A, NULL", "A,B", " B ,B", None]
    assert report(
        "insurance_product_sales",
        orders=[
            make_order(order_id, insure_type=products)
            for order_id, products in enumerate(insurance_types)
        ],
        legs=[make_leg(order_id) for order_id in range(6)] * 2,
    ) == [("2024", "A", 2, 1), ("2024", "B", 2, 1)]


def test_rebooking_with_unparseable_price_has_null_fare(report):
    rescheduled_leg = make_feed_leg(
        2, 2, price="650", dep_time=str(offset_from_noon(days=12))
    )
    feed = [
        make_feed_leg(1, 1),
        make_feed_leg(1, 1, price="pending"),
        make_feed_leg(2, 1, price="pending"),
        rescheduled_leg,
    ]
    assert report(
        "rebooking_effects",
        legs=[make_leg(1), make_leg(2)],
        leg_feed=[*feed, make_feed_leg(3, 1)],
    ) == [
        (1, 1, 2, 500, None, 0, 1),
        (2, 1, 1, 500, 650, 2, 0),
        (3, 0, 1, None, 500, None, 0),
    ]


def test_person_converts_if_any_linked_device_purchases(report):
    searches = [
        search(1, uid=7),
        search(2, uid=7),
        search(3, uid=None),
        search(4, uid=None),
    ]
    actual = report(
        "search_to_buy_by_person",
        searches=searches,
        orders=[make_order(1, user_id=2)],
        legs=[make_leg(1)],
    )
    assert actual == [("1", 2, 0, 0.0), ("2", 1, 1, 1.0)]


def test_organic_ranking_excludes_devices_with_search_bursts(report):
    searches = [search(1, arrcity="BOT") for _ in range(30)] + [
        search(2) for _ in range(29)
    ]
    searches += [search(1, uid=5, search_time=offset_from_noon(days=9))]
    assert report("organic_searched_destinations", searches=searches) == [
        ("BBB", 1, 29)
    ]


def test_booked_origins_count_paths_once_per_lookup_row(report):
    assert report(
        "booked_origins",
        orders=[
            make_order(1),
            make_order(2, triptype="RT"),
            make_order(3, dt="2024-02-28"),
        ],
        legs=[
            *make_connecting_legs(1),
            make_leg(2),
            make_leg(2, "BBB"),
            make_leg(2, None),
            make_leg(3),
        ],
        airports=[
            make_airport("AAA", "Ay"),
            make_airport("AAA", "Ay"),
            make_airport("HUB", "Hub"),
        ],
    ) == [("Ay", 4), (None, 2)]


def test_searched_origins_count_distinct_users_per_airport_and_break_ties_by_name(
    report,
):
    codes = ["AAA", "AAA", "AA2", None, *[f"C{i:02d}" for i in range(15)]]
    assert report(
        "searched_origins",
        searches=[search(depcity=code) for code in codes],
        airports=[
            make_airport("AAA", "Zed"),
            make_airport("AA2", "Zed"),
            make_airport("C00", None),
        ],
    ) == [*[(f"C{i:02d}", 1, 1) for i in range(14)], ("Zed", 2, 3)]


def test_city_pairs_count_distinct_users(report):
    assert report(
        "searched_city_pairs",
        searches=[search(), search(arrcity="BB2"), search(uid=None, depcity=None)],
        airports=[
            make_airport("BBB", "Bay"),
            make_airport("BBB", "Cove"),
            make_airport("BB2", "Bay"),
        ],
    ) == [("AAA", "Bay", 1, 2), (None, "Bay", 0, 1)]


def test_order_connecting_flag_is_computed_across_months(report):
    invalid_date_order = make_order(2, dt="2024-02-30", triptype="RT", user_id=None)
    assert report(
        "monthly_order_metrics",
        orders=[
            make_order(1),
            make_order(1, dt="2024-05-31", insure_type=""),
            invalid_date_order,
        ],
        legs=[make_leg(1), make_leg(2, price=None)],
    ) == [
        (MAY, 1, 1, 0, 1, 1, 500),
        (JUNE, 1, 1, 0, 0, 1, 500),
        (None, 1, 0, 1, 0, 0, None),
    ]


def test_lookup_gaps_count_every_code_occurrence(report):
    assert report(
        "airport_lookup_gaps",
        searches=[
            search(depcity="aaa", arrcity="aaa", interroute="true"),
            search(depcity=None),
        ],
        legs=[make_leg(1), make_leg(1), make_leg(2, "CCC")],
        airports=[
            make_airport("AAA", None),
            *[make_airport("BBB", "Bay")] * 2,
            make_airport("CCC", "Cove"),
        ],
    ) == [
        ("AAA", "no_city", 1, 0, 2),
        ("BBB", "repeated", 2, 1, 3),
        ("aaa", "missing", 0, 2, 0),
    ]


def test_order_exclusion_uses_first_matching_reason(report):
    unpaid_orders = [make_order(order_id, orderstatue="05") for order_id in (2, 3, 5)]
    assert report(
        "order_exclusion_reasons",
        orders=[*unpaid_orders, make_order(4), make_order(5), make_order(5)],
        legs=[
            make_leg(1),
            make_leg(3, **DOMESTIC_ARRIVAL),
            make_leg(4, arr_country_type=None),
            *make_connecting_legs(5),
        ],
    ) == [
        (1, "no_header", 0, 1, 0),
        (2, "no_legs", 1, 0, 0),
        (3, "not_bought", 1, 1, 0),
        (4, "not_international", 1, 1, 0),
        (5, "kept", 3, 2, 4),
    ]


def test_order_summary_skips_nulls_but_counts_null_passenger(report):
    null_passenger_leg = make_leg(
        1, passenger_uid=None, price=None, create_time=offset_from_noon(hours=-13)
    )
    assert report(
        "order_summary",
        orders=[
            make_order(1, insure_type="A"),
            make_order(2, user_id=None, insure_type=None),
        ],
        legs=[
            *make_connecting_legs(1),
            null_passenger_leg,
            make_leg(2, price=None, dep_time=None),
        ],
    ) == [
        (1, 1, 2, 3, True, True, offset_from_noon(hours=-13), 11, 1000),
        (2, None, 1, 1, False, False, NOON, None, None),
    ]


def test_itinerary_flags_airport_mismatch_or_overlapping_legs(report):
    def make_trip(passenger_uid: int, dep_code: str, dep_hour: int) -> list[dict]:
        times = {
            "dep_time": offset_from_noon(days=10, hours=dep_hour),
            "arr_time": offset_from_noon(days=10, hours=5),
        }
        onward_leg = make_leg(
            1, dep_code, "CCC", passenger_uid=passenger_uid, tripsequency=2, **times
        )
        return [onward_leg, make_leg(1, passenger_uid=passenger_uid)]

    legs = [
        *make_trip(1, "BBB", 2),
        *make_trip(2, "bbb", 3),
        *make_trip(3, "BBB", 1),
        make_leg(1, passenger_uid=None),
    ]
    assert report("passenger_itineraries", orders=[make_order(1)] * 2, legs=legs) == [
        (1, 1, ["AAA", "BBB", "CCC"], False, 5.0, 5.0),
        (1, 2, ["AAA", "BBB", "CCC"], True, 4.0, 5.0),
        (1, 3, ["AAA", "BBB", "CCC"], True, 6.0, 5.0),
    ]


def test_direct_vs_connecting_deduplicates_legs_and_groups_by_stops(report):
    assert report(
        "direct_vs_connecting",
        orders=[make_order(1), make_order(2), make_order(3, triptype="RT")],
        legs=[
            *make_connecting_legs(1),
            make_leg(2),
            make_leg(2),
            make_leg(2, passenger_uid=2, price=Decimal(700)),
            make_leg(3),
        ],
    ) == [("AAA", "BBB", 0, 2, 600.0, 2.0), ("AAA", "BBB", 1, 1, 1000.0, 7.0)]


def test_round_trip_stay_uses_earliest_longest_gap(report):
    def make_flight(order_id: int, sequence: int, arr_code: str, dep_hour: int) -> dict:
        times = {
            "dep_time": offset_from_noon(hours=dep_hour),
            "arr_time": offset_from_noon(hours=dep_hour + 2),
        }
        return make_leg(order_id, arr_code=arr_code, tripsequency=sequence, **times)

    equal_gap_legs = [
        make_flight(1, 1, "BBB", 0),
        make_flight(1, 2, "CCC", 13),
        make_flight(1, 3, "AAA", 26),
    ]
    assert report(
        "round_trip_stays",
        orders=[make_order(1, triptype="RT"), make_order(2, triptype="RT")],
        legs=[
            *equal_gap_legs,
            make_flight(2, 1, "BBB", 0),
            make_flight(2, 2, "AAA", 2),
        ],
    ) == [("BBB", 1, 1)]


def test_fare_of_exactly_three_times_lower_median_is_not_an_outlier(report):
    prices = ["0", "99.99", "100", "300", "300", "400", "900", "900.01", "900.01"]
    legs = [make_leg(1, price=Decimal(price)) for price in prices] + [
        make_leg(1, "CCC", price=Decimal(0))
    ]
    assert report("fare_outliers", orders=[make_order(1)], legs=legs) == [
        (1, 1, 1, "AAA", "BBB", Decimal(price), 300)
        for price in ("0", "99.99", "900.01", "900.01")
    ]


def test_cube_distinguishes_null_values_from_subtotals(report):
    cube = report(
        "insurance_uptake_cube",
        orders=[make_order(1, insure_type="A"), make_order(2, triptype=None)],
        legs=[*make_connecting_legs(1), make_leg(2)],
    )
    assert len(cube) == 16
    assert [row for row in cube if row[0] >= 5] == [
        (5, None, "OW", None, 1, 1, 1.0),
        (5, None, None, None, 1, 0, 0.0),
        (6, None, None, "BBB", 2, 1, 0.5),
        (6, None, None, "HUB", 1, 1, 1.0),
        (7, None, None, None, 2, 1, 0.5),
    ]


def test_booking_curve_clamps_negative_lead_time_to_zero(report):
    legs = [
        make_leg(1),
        make_leg(1, dep_time=offset_from_noon(days=40)),
        make_leg(2),
        make_leg(3, create_time=offset_from_noon(days=11)),
    ]
    legs += [
        make_leg(4, create_time=datetime(2024, 6, 10, 23, 59)),
        make_leg(5, dep_time=None),
    ]
    assert report(
        "booking_curve",
        orders=[make_order(order_id) for order_id in range(6)],
        legs=legs,
    ) == [
        (JUNE, 0, 1, 4, 1.0),
        (JUNE, 1, 1, 3, 0.75),
        (JUNE, 10, 2, 2, 0.5),
    ]


def test_cohort_retention_uses_calendar_months(report):
    purchases = [
        (1, "2024-05-31"),
        (1, "2024-06-01"),
        (1, "2024-06-02"),
        (2, "2024-05-01"),
    ]
    purchases += [(2, "x"), (None, "2024-05-01")]
    assert report(
        "buyer_cohort_retention",
        orders=[
            make_order(order_id, user_id=user_id, dt=day)
            for order_id, (user_id, day) in enumerate(purchases)
        ],
        legs=[make_leg(order_id) for order_id in range(6)],
    ) == [(MAY, 0, 2, 2, 1.0), (MAY, 1, 1, 2, 0.5)]


def test_route_conversion_counts_searchers_who_booked_same_origin_and_destination(
    report,
):
    searches = [search(1), search(1), search(None), search(2, dt="2024-02-29")]
    assert report(
        "route_conversion",
        searches=[*searches, search(3, dt="2024-02-28")],
        orders=[make_order(1), make_order(2, user_id=2)],
        legs=[*make_connecting_legs(1), make_leg(2, "CCC")],
    ) == [("AAA", "BBB", 4, 2, 1, 1, 0.5), ("CCC", "BBB", 0, 0, 1, 0, None)]


def test_profiles_include_search_only_and_order_only_users(report):
    null_destination_searches = [
        search(arrcity=None, dt="2024-05-01"),
        search(arrcity=None, dt=None),
    ]
    assert report(
        "user_profiles",
        searches=[
            search(arrcity="CCC"),
            search(),
            *null_destination_searches,
            search(None),
        ],
        orders=[make_order(1, user_id=2), make_order(1, user_id=2, dt="x")],
        legs=[make_leg(1)],
    ) == [
        (1, 4, MAY, JUNE, "BBB", 0, None, None),
        (2, 0, None, None, None, 1, 1000, JUNE),
    ]


def test_abandoned_routes_break_ties_by_latest_search(report):
    tied_searches = [
        search(2, dt="2024-05-01"),
        search(2, arrcity="DDD"),
        search(2, arrcity="CCC"),
    ]
    assert report(
        "abandoned_routes",
        searches=[search(1), *tied_searches, search(3, dt="2024-02-28")],
        orders=[make_order(1), make_order(2, user_id=2, dt="2024-02-28")],
        legs=[make_leg(1), make_leg(2)],
        airports=[make_airport("CCC", None), make_airport("CCC", "Cove")],
    ) == [(2, "AAA", "CCC", "Cove", 1, JUNE)]


def test_search_trend_lookback_uses_calendar_days(report):
    daily_counts = {"05-03": 1, "05-04": 2, "05-25": 9, "05-26": 4, "06-01": 10}
    searches = [
        search(dt=f"2024-{day}")
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    assert report("destination_search_trend", searches=searches)[2:] == [
        ("BBB", date(2024, 5, 25), 9, 9, 3, False),
        ("BBB", date(2024, 5, 26), 4, 13, 12, False),
        ("BBB", JUNE, 10, 14, 15, True),
    ]


def test_co_searched_destinations_rank_by_similarity_then_code(report):
    destinations_by_device = {1: "AABCX", 2: "A", None: "BC", 3: "D"}
    assert report(
        "co_searched_destinations",
        searches=[
            search(device, arrcity=code)
            for device in destinations_by_device
            for code in destinations_by_device[device]
        ],
        airports=[make_airport(code, None) for code in "AABCD"],
    ) == [
        ("A", 1, "B", 1, 0.5),
        ("A", 2, "C", 1, 0.5),
        ("B", 1, "C", 1, 1.0),
        ("B", 2, "A", 1, 0.5),
        ("C", 1, "B", 1, 1.0),
        ("C", 2, "A", 1, 0.5),
    ]
