"""Tests that sketch estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from aerotally.plans.sketches.audiences import (
    estimate_monthly_overlap,
    estimate_rolling_active_devices,
)
from aerotally.plans.sketches.fare_quantiles import (
    approx_fare_quantiles,
    estimate_fare_quantiles,
)
from aerotally.plans.sketches.frequent_routes import (
    approx_frequent_routes,
    find_frequent_routes,
)
from tests.support.comparing import run_query, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=3)


def test_audience_estimates_are_accurate_at_high_cardinality(spark):
    day = F.lit("2024-06-01")
    searches = spark.range(400_000).select(
        F.col("id").alias("phoneid"), day.cast("date").alias("search_day")
    )
    headers = spark.range(300_000, 500_000).select(
        F.col("id").alias("user_id"), day.alias("dt")
    )

    overlap = estimate_monthly_overlap(headers, searches).first()
    assert overlap[1:] == (
        approx_count(400_000),
        approx_count(200_000),
        approx_count(100_000),
    )
    assert estimate_rolling_active_devices(searches).first()[
        "devices_30d"
    ] == approx_count(400_000)


def test_fare_quantiles_are_observed_prices_within_rank_error(spark, source):
    routes = run_query(
        source,
        """
        SELECT dep_code, arr_code, list(price ORDER BY price)
        FROM $international_legs
        WHERE dep_code IS NOT NULL AND arr_code IS NOT NULL AND price IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = collect_sorted_rows(approx_fare_quantiles(spark, source))
    for estimate, (dep_code, arr_code, prices) in zip(estimates, routes, strict=True):
        assert estimate[:3] == (dep_code, arr_code, len(prices))
        for quantile, price in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            rank_error = min(abs(rank - quantile * len(prices)) for rank in ranks)
            assert rank_error <= len(prices) / 100 + 1


def test_fare_quantiles_are_accurate_when_input_exceeds_sketch_capacity(spark):
    price = (F.col("id") * 7919 % 500_000).cast("decimal(18,2)")
    legs = spark.range(500_000).withColumns(
        {"dep_code": F.lit("AAA"), "arr_code": F.lit("BBB"), "price": price}
    )
    estimates = [float(price) for price in estimate_fare_quantiles(legs).first()[3:]]
    assert estimates == pytest.approx([250_000, 450_000, 495_000], abs=5_000)


def assert_frequent_routes_match(
    estimated_rows: list[tuple], exact_rows: list[tuple]
) -> None:
    counts = {row[:2]: row[2] for row in exact_rows}
    total = sum(counts.values())
    routes = [row[:2] for row in estimated_rows]
    assert len(set(routes)) == len(routes)
    assert set(routes) >= {
        route for route, count in counts.items() if count >= 0.002 * total
    }
    for depcity, arrcity, estimate, total_searches in estimated_rows:
        assert total_searches == total
        assert counts[depcity, arrcity] >= 0.0015 * total
        assert abs(estimate - counts[depcity, arrcity]) <= math.ceil(0.0005 * total)


def test_frequent_routes_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_city = F.floor(F.exp(F.col("id") * 7919 % 600_000 / 30_000)).cast("string")
    searches = (
        spark.range(600_000)
        .select(F.lit("AAA"), skewed_city)
        .toDF("depcity", "arrcity")
    )
    exact_rows = collect_sorted_rows(searches.groupBy("depcity", "arrcity").count())
    assert len(exact_rows) > 200_000
    assert_frequent_routes_match(
        collect_sorted_rows(find_frequent_routes(searches)), exact_rows
    )


def test_min_share_below_sketch_error_is_rejected(spark, empty):
    with pytest.raises(ValueError, match="min_share"):
        approx_frequent_routes(spark, empty, min_share=0.0001)
