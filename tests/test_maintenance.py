"""Tests for table maintenance: idempotent reruns, crash recovery and quarantine of invalid rows."""

from datetime import date
from pathlib import Path

import pytest

from aerotally.jobs import JOBS
from aerotally.plans.maintenance import daily_routes, leg_feed, order_changes
from aerotally.plans.maintenance.status_history import order_status_history
from aerotally.plans.staging.jobs import international_legs
from tests.support.comparing import assert_matches_reference, collect_sorted_rows
from tests.support.storage import get_file_mtimes, stop_while_writing
from tests.support.tables import (
    offset_from_noon,
    make_change,
    make_feed_leg,
    make_leg,
    make_order,
    search,
    write_tables,
)


@pytest.mark.parametrize(
    "name", ["leg_feed_replace", "order_changes_merge", "international_legs_update"]
)
def test_update_recovers_from_interruption_without_rewriting_unchanged_orders(
    spark, awkward, output, name
):
    with stop_while_writing("base"):
        JOBS[name](spark, awkward, output=output)
    with stop_while_writing("patch"):
        JOBS[name](spark, awkward, output=output)
    (base_dir,) = Path(output).glob("*/*-base")
    base_mtimes = get_file_mtimes(base_dir)

    assert_matches_reference(JOBS[name](spark, awkward, output=output), name, awkward)
    assert get_file_mtimes(base_dir) == base_mtimes

    output_mtimes = get_file_mtimes(output)
    assert_matches_reference(JOBS[name](spark, awkward, output=output), name, awkward)
    assert get_file_mtimes(output) == output_mtimes


def test_merge_writes_only_orders_with_newer_changes(spark, tables, output):
    source = tables(
        orders=[make_order(1), make_order(2)],
        changes=[make_change(1, "U", 5), make_change(2, "U", 5)],
    )
    order_changes.order_changes_merge(spark, source, output=output)
    tables(
        changes=[
            make_change(1, "U", 1),
            make_change(2, "U", 9),
            make_change(3, "I", -500),
        ]
    )
    order_changes.order_changes_merge(spark, source, output=output)

    latest_patch_dir = max(Path(output, order_changes.ORDERS_TABLE).iterdir())
    assert collect_sorted_rows(
        spark.read.parquet(str(latest_patch_dir)).select("order_id")
    ) == [(2,), (3,)]


def test_incremental_runs_apply_new_change_log_entries(spark, tables, output):
    def apply_changes(*changes: dict) -> list[tuple]:
        source = tables(changes=list(changes))
        legs_df = order_changes.international_legs_update(spark, source, output=output)
        return collect_sorted_rows(legs_df.select("order_id", "user_id"))

    tables(
        orders=[make_order(1), make_order(2, orderstatue="1"), make_order(3)],
        legs=[make_leg(1), make_leg(2), make_leg(3)],
    )
    assert apply_changes(
        make_change(1, "U", 5, orderstatue="1"), make_change(2, "U", 5)
    ) == [(2, 1), (3, 1)]
    assert apply_changes(
        make_change(1, "U", 9, user_id=None), make_change(2, "D", 9)
    ) == [(1, None), (3, 1)]
    assert apply_changes(make_change(2, "U", 7)) == [(1, None), (3, 1)]


def test_staging_overwrites_existing_table(spark, tmp_path, output):
    for order_id in (1, 2):
        source = write_tables(
            tmp_path / str(order_id),
            orders=[make_order(order_id)],
            legs=[make_leg(order_id)],
        )
        staged_df = international_legs(spark, source, output=output)
        assert collect_sorted_rows(staged_df.select("order_id")) == [(order_id,)]


def test_malformed_rows_are_quarantined_unmodified(spark, tables, output):
    # The malformed values are synthetic test data.
    feed_rows = [
        make_feed_leg(1, 1, price=" NULL "),
        make_feed_leg(2, 1, tripsequency="1.5", price=" 1e3"),
    ]
    parsed_df = leg_feed.leg_feed_load(spark, tables(leg_feed=feed_rows), output=output)

    assert collect_sorted_rows(
        parsed_df.select("order_id", "tripsequency", "price", "bad_cells")
    ) == [
        (1, 1, None, ""),
        (2, None, None, "tripsequency,price"),
    ]
    quarantined_df = spark.read.parquet(f"{output}/{leg_feed.QUARANTINE_TABLE}")
    assert [row.asDict() for row in quarantined_df.collect()] == [feed_rows[1]]


def test_changes_with_an_unknown_operation_are_quarantined(spark, tables, output):
    changes = [make_change(1, op, 0, user_id=7) for op in ("u", "X", None)]
    source = tables(orders=[make_order(1), make_order(1)], changes=changes)
    merged_df = order_changes.order_changes_merge(spark, source, output=output)

    assert collect_sorted_rows(merged_df.select("user_id")) == [(1,), (1,)]
    quarantined_df = spark.read.parquet(f"{output}/{order_changes.QUARANTINE_TABLE}")
    assert collect_sorted_rows(quarantined_df.select("op")) == [("X",), ("u",), (None,)]


def test_delete_closes_status_period_but_noop_update_does_not(spark, tables):
    changes = [
        make_change(1, "I", 0, orderstatue=None),
        make_change(1, "U", 100),
        make_change(1, "U", 200),
        make_change(1, "D", 300),
        make_change(1, "I", 300),
    ]
    assert collect_sorted_rows(
        order_status_history(spark, tables(changes=changes * 2))
    ) == [
        (1, 1, None, False, offset_from_noon(minutes=0), offset_from_noon(minutes=100)),
        (1, 2, "5", True, offset_from_noon(minutes=100), offset_from_noon(minutes=300)),
        (1, 3, "5", True, offset_from_noon(minutes=300), None),
    ]


def test_reload_overwrites_only_requested_date_partition(spark, tables, output):
    days = ["2024-06-01", "2024-06-02", "2024-06-31"]
    daily_routes.daily_route_searches(
        spark, tables(searches=[search(dt=day) for day in days]), output=output
    )
    source = tables(searches=[search(dt=day, uid=2) for day in days])

    result_df = daily_routes.daily_route_searches(
        spark, source, output=output, days=[date(2024, 6, 2)]
    )
    assert collect_sorted_rows(result_df) == [
        (date(2024, 6, 1), "AAA", "BBB", 1, 1),
        (date(2024, 6, 2), "AAA", "BBB", 2, 2),
    ]
    quarantined_df = spark.read.parquet(f"{output}/{daily_routes.QUARANTINE_TABLE}")
    assert collect_sorted_rows(quarantined_df.select("dt")) == [("2024-06-31",)]


def test_reload_clears_date_partition_with_no_source_rows(spark, tmp_path, output):
    def load(name: str, partition_dates: list[str], **options) -> list[tuple]:
        source = write_tables(
            tmp_path / name, searches=[search(dt=day) for day in partition_dates]
        )
        result_df = daily_routes.daily_route_searches(
            spark, source, output=output, **options
        )
        return collect_sorted_rows(result_df.select("search_day", "timesnum"))

    first_day = date(2024, 6, 1)
    second_day = date(2024, 6, 2)
    load("whole", ["2024-06-01", "2024-06-02"])
    assert load("purged", [], days=[second_day]) == [(first_day, 1)]
    assert load("restored", ["2024-06-02"], days=[second_day]) == [
        (first_day, 1),
        (second_day, 1),
    ]
    assert load("shrunk", ["2024-06-02"]) == [(second_day, 1)]
