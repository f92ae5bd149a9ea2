"""Tests for dashboard job output in the metric store and on disk, including after interrupted runs."""

import json
from datetime import date
from pathlib import Path

import pytest

from aerotally.plans.dashboard.backfill import month_ends, search_to_buy_backfill
from aerotally.plans.dashboard.metric_jobs import connecting_share, trip_type_split
from aerotally.plans.dashboard.refresh import EXPORT_TABLE, dashboard_json_export
from aerotally.sinks.metric_store import open_store
from aerotally.sources import open_sources
from tests.support.comparing import collect_sorted_rows
from tests.support.storage import get_file_mtimes
from tests.support.tables import (
    make_airport,
    make_leg,
    make_order,
    search,
    make_store_entry,
)


def test_metric_upsert_replaces_only_matching_key(spark, tables, output):
    unrelated_entries = [
        make_store_entry("OBRT", "{}"),
        make_store_entry("obrt ", None),
        make_store_entry("obrt ", None),
    ]
    source = tables(
        orders=[make_order(1), make_order(2, triptype="RT")],
        legs=[make_leg(1), make_leg(2)],
        metric_store=[
            make_store_entry("obrt", "old"),
            make_store_entry("obrt", "older"),
            *unrelated_entries,
        ],
    )
    trip_type_split(spark, source, store=output)
    connecting_share(spark, source, store=output)

    assert collect_sorted_rows(
        open_store(open_sources(spark, source), output).read()
    ) == [
        ("OBRT", "{}"),
        ("connecting_share", "{'cnt':0,'ordernum':2}"),
        ("obrt", "[{'triptype':'OW','cnt':1},{'triptype':'RT','cnt':1}]"),
        ("obrt ", None),
        ("obrt ", None),
    ]


def test_store_counts_and_deletes_entries_by_key(spark, tables, output):
    source = tables(
        metric_store=[
            make_store_entry("a", "1"),
            make_store_entry("a", "2"),
            make_store_entry("b", None),
        ]
    )
    store = open_store(open_sources(spark, source), output)
    assert store.count("a") == 2

    store.delete("a", "never stored")
    assert (store.count("a"), store.count("b")) == (0, 1)


def test_single_key_export_preserves_other_partitions(spark, tables, output):
    city = 'O\'Hare "x" \\ 北京'
    source = tables(
        searches=[search(), search(arrcity=None)], airports=[make_airport("BBB", city)]
    )
    dashboard_json_export(
        spark, source, output=output, keys=["search_arrcity", "search_depcity"]
    )
    origins_path = f"{output}/{EXPORT_TABLE}/keyv=search_depcity"
    mtimes_before = get_file_mtimes(origins_path)

    tables(searches=[search(uid=2)])
    payloads = dict(
        dashboard_json_export(
            spark, source, output=output, keys=["search_arrcity"]
        ).collect()
    )
    assert payloads.keys() == {"search_arrcity", "search_depcity"}
    assert json.loads(payloads["search_arrcity"]) == [
        {"cityname": city, "peoplesnum": 2, "timesnum": 2},
        {"peoplesnum": 1, "timesnum": 1},
    ]
    assert get_file_mtimes(origins_path) == mtimes_before


def test_export_rejects_unknown_key(spark, empty):
    with pytest.raises(ValueError, match="choose from connecting_share"):
        dashboard_json_export(spark, empty, keys=["OBRT"])


def test_month_ends_are_on_or_before_reporting_date():
    assert month_ends(date(2024, 3, 31), 2) == [date(2024, 2, 29), date(2024, 3, 31)]
    assert month_ends(date(2024, 3, 30), 2) == [date(2024, 1, 31), date(2024, 2, 29)]


def test_single_month_backfill_replaces_only_that_month(spark, tables, output):
    search_to_buy_backfill(spark, tables(searches=[search()]), output=output, months=4)
    source = tables(orders=[make_order(1)], legs=[make_leg(1)])

    end_of_july = date(2024, 7, 31)
    history_df = search_to_buy_backfill(
        spark, source, output=output, as_of=end_of_july, months=1
    )
    assert collect_sorted_rows(history_df) == [
        (date(2024, 5, 31), 0, 0),
        (date(2024, 6, 30), 1, 0),
        (date(2024, 7, 31), 0, 1),
        (date(2024, 8, 31), 1, 0),
    ]
