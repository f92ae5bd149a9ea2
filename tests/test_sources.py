"""Tests for reading and validating source tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aerotally.plans.dashboard.metric_jobs import price_bands
from aerotally.plans.dashboard.refresh import dashboard_refresh
from aerotally.plans.quality.source_report import REPORT_TABLE, source_quality_report
from aerotally.plans.staging.jobs import recent_buyers
from aerotally.sources import SchemaError, open_sources
from aerotally.sources.schemas import CHANGES, LEGS, ORDERS
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import make_feed_leg, make_order


def test_quality_report_fails_and_lists_all_schema_errors(
    spark, awkward, tmp_path, output
):
    sources = open_sources(spark, awkward)
    sources.orders.drop("dt").write.parquet(f"{tmp_path}/airline_orders.parquet")
    legs = sources.legs.withColumn("price", F.col("price").cast("double"))
    legs.write.parquet(f"{tmp_path}/order_legs.parquet")
    sources.airports.withColumn("extra", F.lit(1)).write.parquet(
        f"{tmp_path}/airport_info.parquet"
    )

    with pytest.raises(SchemaError) as exc_info:
        source_quality_report(spark, str(tmp_path), output=output)
    assert str(exc_info.value).endswith(
        "airline_orders lacks column dt; order_legs.price is double, expected decimal(18,2); "
        "flight_searches is missing."
    )
    assert not Path(output).exists()


def test_refresh_publishes_nothing_when_source_column_is_missing(spark, tables, output):
    source = tables()
    headers = spark.createDataFrame([make_order(1)]).drop("orderstatue")
    headers.write.mode("overwrite").parquet(f"{source}/{ORDERS.name}.parquet")

    with pytest.raises(SchemaError, match="airline_orders lacks column orderstatue"):
        dashboard_refresh(spark, source, store=output)
    assert not Path(output).exists()


def test_quality_report_is_written(spark, awkward, output):
    source_quality_report(spark, awkward, output=output)
    assert spark.read.parquet(f"{output}/{REPORT_TABLE}").count() == 14


def test_catalog_string_columns_are_cast_on_read(spark, tables):
    # The malformed values are synthetic test data.
    legs = [
        make_feed_leg(1, 1, price="1500"),
        make_feed_leg(2, 1, price="free", dep_time="pending"),
    ]
    file_sources = open_sources(
        spark, tables(orders=[make_order(1), make_order(2)], leg_feed=legs)
    )
    file_sources.orders.createOrReplaceGlobalTempView(ORDERS.name)
    file_sources.leg_feed.createOrReplaceGlobalTempView(LEGS.name)

    assert (
        open_sources(spark, "catalog:global_temp").legs.dtypes
        == file_sources.legs.dtypes
    )
    assert collect_sorted_rows(price_bands(spark, "catalog:global_temp")) == [
        ("1K-2k", 1),
        (None, 1),
    ]
