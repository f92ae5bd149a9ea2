"""Tests that query plans read only the source data they need."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.plans.dashboard.catalog import SEARCHED_DESTINATIONS, SEARCHED_ORIGINS
from aerotally.plans.dashboard.restatement import dashboard_restatement
from aerotally.plans.funnel.attribution import last_search_before_order
from aerotally.plans.funnel.visits import search_sessions
from aerotally.plans.quality.filing_delays import count_searches_by_delay
from aerotally.plans.searches.monthly_ranks import monthly_destination_ranks
from aerotally.plans.staging.datasets import StagedDatasets, open_datasets
from aerotally.sinks.folder import OutputFolder
from aerotally.sources import open_sources
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import NOON, offset_from_noon, search


@pytest.fixture
def explain(capsys, configure):
    """Return a function that captures a DataFrame's physical plan as a string."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame passed to ``OutputFolder.write`` during the test."""
    written_dfs = []
    original_write = OutputFolder.write

    def record_write(folder, name, df):
        written_dfs.append(df)
        return original_write(folder, name, df)

    monkeypatch.setattr(OutputFolder, "write", record_write)
    return written_dfs


def parse_table_scan(table: str, plan: str) -> tuple[str, set[str]]:
    """Return the pushed filters and columns read for ``table``, which must be scanned exactly once."""
    (scan,) = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    filters, columns = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", scan
    ).groups()
    return filters, set(re.findall(r"(\w+):", columns))


def test_recent_buyers_pushes_down_filters_to_both_scans(spark, small_sample, explain):
    plan = explain(open_datasets(spark, small_sample).recent_buyers)

    filters, columns = parse_table_scan("airline_orders", plan)
    assert "GreaterThanOrEqual(dt,2024-02-29)" in filters
    assert "In(orderstatue" in filters
    assert columns == {"order_id", "user_id", "orderstatue", "dt"}

    filters, columns = parse_table_scan("order_legs", plan)
    assert "Not(EqualTo(arr_country_type,M))" in filters
    assert columns == {"order_id", "dep_country_type", "arr_country_type"}


def test_unused_order_totals_are_pruned(spark, small_sample, explain):
    plan = explain(open_datasets(spark, small_sample).orders.select("connecting"))
    _, columns = parse_table_scan("order_legs", plan)
    assert columns == {
        "order_id",
        "passenger_uid",
        "dep_country_type",
        "arr_country_type",
    }


def test_ranking_prunes_columns_and_avoids_global_sort(spark, small_sample, explain):
    plan = explain(SEARCHED_DESTINATIONS.compute(open_datasets(spark, small_sample)))
    filters, columns = parse_table_scan("flight_searches", plan)
    assert "EqualTo(interroute,false)" in filters
    assert columns == {"uid", "interroute", "arrcity"}
    assert "TakeOrderedAndProject" in plan


def test_per_group_rankings_apply_limit_before_shuffle(spark, small_sample, explain):
    plan = explain(monthly_destination_ranks(spark, small_sample))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_attribution_scans_search_log_once(spark, small_sample, explain, written):
    result_df = last_search_before_order(spark, small_sample)
    assert parse_table_scan(
        "flight_searches", "".join(map(explain, [*written, result_df]))
    )


def test_both_city_rankings_share_one_scan(
    spark, small_sample, explain, written, output
):
    datasets = StagedDatasets(
        open_sources(spark, small_sample), staging=OutputFolder(spark, output)
    )
    ranking_dfs = [
        metric.compute(datasets) for metric in (SEARCHED_DESTINATIONS, SEARCHED_ORIGINS)
    ]
    _, columns = parse_table_scan(
        "flight_searches", "".join(map(explain, written + ranking_dfs))
    )
    assert columns == {"uid", "interroute", "depcity", "arrcity"}


def test_restatement_shares_scans_between_both_sides(
    spark, small_sample, explain, written
):
    dashboard_restatement(spark, small_sample)
    plans = "".join(map(explain, written))
    # Searches are scanned once each for airports, devices and routes. Legs are scanned
    # twice per side of the restatement: once for orders and once for recent legs.
    assert plans.count("/flight_searches.parquet]") == 3
    assert plans.count("/international_legs]") == 4


def test_sessions_aggregate_searches_before_writing(spark, tables, written):
    searches = [
        search(search_time=offset_from_noon(seconds=second)) for second in range(100)
    ]
    search_sessions(spark, tables(searches=searches))
    assert [df.count() for df in written] == [1]


def test_sessions_shuffle_each_search_at_most_three_times(spark, tables, event_log):
    source = tables(searches=[search(device) for device in range(1000)])
    assert (
        sum(event_log.shuffled_rows(spark, lambda: search_sessions(spark, source)))
        <= 3000
    )


def test_filing_delays_task_size_is_bounded_on_large_input(spark, event_log, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    ids_df = spark.range(600_000).toDF("search_id")
    delays_df = count_searches_by_delay(
        ids_df.withColumn("search_day", F.lit(NOON.date())),
        ids_df.withColumn(
            "received_at", F.lit(str(offset_from_noon(days=2))).cast("timestamp_ntz")
        ),
    )
    assert event_log.busiest_task(spark, lambda: delays_df) <= 500_000
    assert collect_sorted_rows(delays_df.drop("search_month")) == [(2, 600_000, 1.0)]
