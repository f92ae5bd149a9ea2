"""Data skew tests: no task gets all rows of a hot key, even with broadcast joins disabled."""

import pytest
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.jobs import JOBS
from aerotally.operators.joins import skew_join_aggregate
from aerotally.sources import open_sources
from aerotally.sources.schemas import CHANGES, LEG_FEED, LEGS, ORDERS, SEARCHES, TABLES
from tests.support.tables import (
    NOON,
    make_change,
    make_feed_leg,
    make_leg,
    make_order,
    search,
)

HOT_KEY_ROWS = 24_000
NUM_FILES = 8

# Simulate a cluster, with thresholds scaled down to match the small test tables.
SMALL_CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.files.openCostInBytes": "128m",
}

# Jobs that join, sort or maintain state on a potentially skewed key.
SKEW_PRONE_JOBS = [
    "dashboard_refresh",
    "rebooking_effects",
    "fare_model",
    "search_filing_delays",
    "transfer_cities",
    "prior_searches",
    "search_sessions",
    "last_search_before_order",
    "heavy_searchers",
    "round_trip_stays",
    "fare_outliers",
    "order_status_history",
    "leg_feed_replace",
    "traveller_identity_clusters",
    "stream_international_legs",
    "stream_searched_destinations",
    "stream_search_sessions",
]


def replicate_row(
    spark: SparkSession, row: dict, rows: int = HOT_KEY_ROWS, **overrides: Column
) -> DataFrame:
    """Return ``rows`` copies of ``row`` that differ only in the ``overrides`` columns."""
    literal_columns = {name: F.lit(str(value)) for name, value in row.items()}
    return spark.range(rows).withColumns(literal_columns | overrides)


@pytest.fixture(scope="module")
def skewed(spark, small_sample, tmp_path_factory) -> str:
    """Write the small sample plus hot device, account, route and order keys and many duplicates."""
    row_id = F.col("id")
    new_id = row_id + 10**12
    staggered_time = F.lit(str(NOON)).cast("timestamp_ntz") + F.make_dt_interval(
        secs=row_id * 10
    )
    hot_key_dfs = {
        ORDERS: [
            replicate_row(spark, make_order(-1, triptype="RT"), rows=1),
            replicate_row(spark, make_order(-2), rows=1),
            replicate_row(spark, make_order(-3)),
        ],
        LEGS: [
            replicate_row(spark, make_leg(-1), passenger_uid=row_id, price=row_id),
            replicate_row(spark, make_leg(-2)),
            replicate_row(spark, make_leg(-3), rows=1),
        ],
        SEARCHES: [
            replicate_row(
                spark, search(), search_id=new_id, search_time=staggered_time
            ),
            replicate_row(spark, search(), search_id=-new_id, phoneid=new_id),
            replicate_row(spark, search(search_id=-1)),
        ],
        CHANGES: [
            replicate_row(
                spark,
                make_change(-1, "U", 0),
                change_id=new_id,
                changed_at=staggered_time,
            )
        ],
        LEG_FEED: [replicate_row(spark, make_feed_leg(-1, 1), passenger_uid=row_id)],
    }
    data_dir = tmp_path_factory.mktemp("skewed")
    for table in TABLES:
        df = open_sources(spark, small_sample).read(table)
        cast_columns = [F.col(field.name).cast(field.dataType) for field in df.schema]
        for hot_key_df in hot_key_dfs.get(table, []):
            df = df.union(hot_key_df.select(*cast_columns))
        df.repartition(NUM_FILES).write.parquet(f"{data_dir}/{table.name}.parquet")
    return str(data_dir)


@pytest.fixture
def is_spread(spark, skewed, event_log, configure):
    """Return a predicate that checks every task in a job stays well below a hot key's row count."""
    configure(SMALL_CLUSTER_SETTINGS)
    return lambda job: event_log.busiest_task(spark, job) < HOT_KEY_ROWS * 0.75


@pytest.mark.parametrize("name", SKEW_PRONE_JOBS)
def test_job_distributes_hot_keys_across_tasks(spark, skewed, is_spread, name):
    assert is_spread(lambda: JOBS[name](spark, skewed))


def test_legs_stream_handles_order_skew_in_later_run(
    spark, small_sample, skewed, is_spread, output
):
    def append_to_catalog(source: str) -> None:
        for table in (ORDERS, LEGS):
            df = open_sources(spark, source).read(table)
            df.write.mode("append").saveAsTable(f"warming.{table.name}")

    def run_stream() -> DataFrame:
        return JOBS["stream_international_legs"](
            spark, "catalog:warming", output=output
        )

    spark.sql("CREATE DATABASE warming")
    append_to_catalog(small_sample)
    run_stream()
    append_to_catalog(skewed)
    assert is_spread(run_stream)


def test_plain_window_is_skewed(spark, skewed, is_spread):
    previous_search_time = F.lag("search_time").over(
        Window.partitionBy("phoneid").orderBy("search_time")
    )
    assert not is_spread(
        lambda: open_sources(spark, skewed).searches.select(previous_search_time)
    )


def test_skew_join_aggregate_avoids_skew_of_plain_join(spark, skewed, is_spread):
    searches_df = open_sources(spark, skewed).searches
    device_counts_df = searches_df.groupBy("phoneid").count()
    assert is_spread(
        lambda: skew_join_aggregate(searches_df, device_counts_df, "phoneid")
    )
    assert not is_spread(lambda: searches_df.join(device_counts_df, "phoneid"))
