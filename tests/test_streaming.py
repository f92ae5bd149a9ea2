"""Tests that streaming matches batch output regardless of batching, arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from aerotally.sinks.folder import OutputFolder
from aerotally.sinks.metric_store import open_store
from aerotally.sources import open_sources
from aerotally.streaming import landing
from aerotally.streaming.connecting import stream_connecting_share
from aerotally.streaming.demand import stream_destination_demand
from aerotally.streaming.legs import stream_international_legs
from aerotally.streaming.orders import QUARANTINE_TABLE, stream_order_upsert
from aerotally.streaming.reminders import stream_abandoned_searches
from aerotally.streaming.runner import TriggerConfig
from aerotally.streaming.search_ingest import LANDED_TABLE, stream_search_ingest
from aerotally.streaming.top_destinations import stream_searched_destinations
from aerotally.streaming.visits import stream_search_sessions
from tests.support.comparing import collect_sorted_rows
from tests.support.storage import get_file_mtimes
from tests.support.tables import (
    offset_from_noon,
    make_change,
    make_leg,
    make_order,
    search,
    make_store_entry,
)

STREAMED_TABLES = {
    "stream_search_ingest": ["searches"],
    "stream_destination_demand": ["searches"],
    "stream_searched_destinations": ["searches"],
    "stream_search_sessions": ["searches"],
    "stream_international_legs": ["orders", "legs"],
    "stream_connecting_share": ["legs"],
    "stream_order_upsert": ["changes"],
    "stream_abandoned_searches": ["searches", "orders"],
}


def delete_last_checkpoint_commit(output: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(output).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def read_published_metrics(spark, source: str, output: str) -> dict[str, str]:
    return dict(
        open_store(open_sources(spark, source), f"{output}/metric_store")
        .read()
        .collect()
    )


def test_leg_join_handles_hot_keys_before_and_after_restart(spark, tables, output):
    def count_legs_per_order(source: str) -> list[tuple]:
        legs = stream_international_legs(spark, source, output=output)
        return collect_sorted_rows(legs.groupBy("order_id").count())

    assert count_legs_per_order(
        tables(orders=[make_order(2)], legs=[make_leg(1)] * 100 + [make_leg(2)])
    ) == [(2, 1)]
    assert count_legs_per_order(
        tables(orders=[make_order(1)], legs=[make_leg(2)] * 999)
    ) == [(1, 100), (2, 1000)]


def test_ingest_compacts_per_day_without_rewriting_full_files_or_other_partitions(
    spark, tables, output, monkeypatch
):
    def get_partition_mtimes(day: str) -> dict:
        mtimes = get_file_mtimes(Path(output, LANDED_TABLE, f"search_day={day}"))
        return {path: mtimes[path] for path in mtimes if path.suffix == ".parquet"}

    stream_search_ingest(
        spark, tables(searches=[search(), search(dt="2024-05-01")]), output=output
    )
    may_mtimes = get_partition_mtimes("2024-05-01")
    for _ in range(3):
        stream_search_ingest(spark, tables(searches=[search()]), output=output)
    june_mtimes = get_partition_mtimes("2024-06-01")
    assert len(june_mtimes) == 1

    monkeypatch.setattr(landing, "FULL_PART_BYTES", 1)
    assert (
        stream_search_ingest(spark, tables(searches=[search()]), output=output).count()
        == 6
    )
    assert june_mtimes.items() < get_partition_mtimes("2024-06-01").items()
    assert get_partition_mtimes("2024-05-01") == may_mtimes


def test_failed_batch_stops_job_and_is_replayed_on_restart(
    spark, tables, output, monkeypatch
):
    source = tables(changes=[make_change(1, "I", 0), make_change(2, "X", 0)])

    def raise_storage_error(*_):
        raise OSError("storage is unavailable")

    with monkeypatch.context() as patch:
        patch.setattr(OutputFolder, "write", raise_storage_error)
        with pytest.raises(StreamingQueryException, match="storage is unavailable"):
            stream_order_upsert(spark, source, output=output)
    assert spark.streams.active == []

    assert stream_order_upsert(spark, source, output=output).count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/{QUARANTINE_TABLE}").select("op")
    ) == [("X",)]


def test_processing_time_trigger_reads_new_files_until_stopped(spark, tables, output):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not Path(
            output, f"checkpoints/destination_demand/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    source = tables(searches=[search()])
    with ThreadPoolExecutor() as pool:
        trigger = TriggerConfig(every="1 second")
        job = pool.submit(
            stream_destination_demand, spark, source, output=output, pace=trigger
        )
        try:
            wait_for_batch(0)
            tables(searches=[search()])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(job.result().select("timesnum")) == [(2,)] * 4


def test_ingest_drops_late_duplicates_and_keeps_null_search_days(spark, tables, output):
    dated, undated = search(), search(dt="x")
    stream_search_ingest(spark, tables(searches=[dated, undated]), output=output)
    landed = stream_search_ingest(
        spark, tables(searches=[dated, undated]), output=output
    )

    assert collect_sorted_rows(landed.select("search_day")) == [
        (date(2024, 6, 1),),
        (None,),
    ]
    assert sorted(
        path.name for path in Path(output, LANDED_TABLE).glob("search_day=*")
    ) == [
        "search_day=2024-06-01",
        "search_day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_late_search_merges_two_sessions(spark, tables, output):
    searches = [
        search(search_time=offset_from_noon(minutes=minute)) for minute in (0, 60, 200)
    ]
    assert (
        stream_search_sessions(spark, tables(searches=searches), output=output).count()
        == 3
    )

    source = tables(searches=[search(search_time=offset_from_noon(minutes=30))])
    assert collect_sorted_rows(
        stream_search_sessions(spark, source, output=output)
    ) == [
        (1, offset_from_noon(minutes=0), offset_from_noon(minutes=60), 3),
        (1, offset_from_noon(minutes=200), offset_from_noon(minutes=200), 1),
    ]


def test_legs_are_buffered_until_order_header_arrives(spark, tables, output):
    source = tables(orders=[], legs=[make_leg(1), make_leg(2)])
    assert stream_international_legs(spark, source, output=output).count() == 0

    source = tables(orders=[make_order(1)])
    legs = stream_international_legs(spark, source, output=output)
    assert collect_sorted_rows(legs.select("order_id")) == [(1,)]


def test_leg_in_later_batch_marks_order_as_connecting(spark, tables, output):
    source = tables(
        orders=[make_order(1)],
        legs=[make_leg(1)],
        metric_store=[make_store_entry("hotels", "[]")],
    )
    stream_connecting_share(spark, source, output=output)
    assert (
        read_published_metrics(spark, source, output)["connecting_share"]
        == "{'cnt':0,'ordernum':1}"
    )

    stream_connecting_share(
        spark, tables(legs=[make_leg(1, tripsequency=2)]), output=output
    )
    assert read_published_metrics(spark, source, output) == {
        "connecting_share": "{'cnt':1,'ordernum':1}",
        "hotels": "[]",
    }


def test_published_ranking_counts_distinct_users_across_batches(spark, tables, output):
    stream_searched_destinations(spark, tables(searches=[search(uid=1)]), output=output)
    source = tables(searches=[search(uid=1), search(uid=2), search(uid=None)])
    stream_searched_destinations(spark, source, output=output)

    payload = read_published_metrics(spark, source, output)["search_arrcity"]
    assert payload == "[{'cityname':'BBB','peoplesnum':2,'timesnum':4}]"


def test_only_newer_change_restores_deleted_order(spark, tables, output):
    def upsert_and_get_statuses(*changes: dict) -> list[tuple]:
        current_orders = stream_order_upsert(
            spark, tables(changes=list(changes)), output=output
        )
        return collect_sorted_rows(current_orders.select("orderstatue"))

    assert (
        upsert_and_get_statuses(make_change(1, "I", 0), make_change(1, "D", 20)) == []
    )
    assert upsert_and_get_statuses(make_change(1, "U", 10, orderstatue="52")) == []
    assert upsert_and_get_statuses(make_change(1, "U", 30, orderstatue="53")) == [
        ("53",)
    ]


def test_late_purchase_retracts_matching_reminders(spark, tables, output):
    searches = [search(dt=f"2024-06-0{day}") for day in (1, 2, 5, 6)]
    assert (
        stream_abandoned_searches(
            spark, tables(searches=searches), output=output
        ).count()
        == 4
    )

    source = tables(orders=[make_order(1, dt="2024-06-05")])
    reminders = stream_abandoned_searches(spark, source, output=output)
    assert collect_sorted_rows(reminders) == [
        (1, date(2024, 6, 1), 1),
        (1, date(2024, 6, 6), 1),
    ]
