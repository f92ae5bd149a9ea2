"""Tests for column expressions. The malformed dates and values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aerotally.functions.bands import Bands
from aerotally.functions.cells import AMOUNT, UNSIGNED_INT, TIMESTAMP
from aerotally.functions.dates import (
    HOUR,
    add_months,
    partition_date,
    hours_between,
    is_recent,
    time_bucket,
)
from aerotally.plans.dashboard.order_metrics import (
    LEAD_DAYS_BUCKETS,
    PRICE_BUCKETS,
    TRIP_HOURS_BUCKETS,
)
from aerotally.plans.dashboard.search_metrics import (
    DEVICE_SEARCH_BUCKETS,
    DAYS_TO_ORDER_BUCKETS,
    ORDER_SEARCH_BUCKETS,
)


def evaluate(spark, expression, **columns):
    df = spark.range(1).withColumns(
        {name: F.lit(value) for name, value in columns.items()}
    )
    return df.select(expression).first()[0]


def timestamp_literal(text: str):
    return F.lit(text).cast("timestamp_ntz")


@pytest.mark.parametrize(
    "text",
    [
        "",
        "x",
        "2024-02-30",
        "2024-2-3",
        "20240611",
        "2024/03/05",
        "2024-03-05\n",
        "0000-01-01",
    ],
)
def test_partition_date_is_null_for_invalid_or_malformed_dates(spark, text):
    assert evaluate(spark, partition_date(), dt=text) is None


@pytest.mark.parametrize(
    ("text", "recent"),
    [
        ("2024-02-28", False),
        ("2024-02-29", True),
        ("2031-01-01", True),
        ("2024-06-31", False),
    ],
)
def test_is_recent_applies_only_a_lower_bound(spark, text, recent):
    assert evaluate(spark, is_recent(date(2024, 8, 31), 6), dt=text) is recent


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2024, 8, 31), -6, date(2024, 2, 29)),
        (date(2024, 2, 29), -6, date(2023, 8, 29)),
        (date(2023, 12, 31), 2, date(2024, 2, 29)),
    ],
)
def test_add_months_preserves_day_or_clamps_to_month_end(day, months, expected):
    assert add_months(day, months) == expected


def test_hours_between_ignores_dst_in_session_time_zone(spark):
    new_york_dst_gap_time = timestamp_literal("2024-03-10 02:30:00")
    assert (
        evaluate(
            spark,
            hours_between(
                timestamp_literal("2024-03-10 01:00:00"), new_york_dst_gap_time
            ),
        )
        == 1.5
    )


def test_time_buckets_have_same_width_before_epoch(spark):
    assert (
        evaluate(spark, time_bucket(timestamp_literal("1969-12-31 23:59:59.9"), HOUR))
        == -1
    )
    assert (
        evaluate(spark, time_bucket(timestamp_literal("1970-01-01 00:59:59.9"), HOUR))
        == 0
    )


@pytest.mark.parametrize(
    ("kind", "cell", "value", "malformed"),
    [
        (UNSIGNED_INT, " 007 ", 7, False),
        (UNSIGNED_INT, " NULL", None, False),
        (UNSIGNED_INT, "", None, False),
        (UNSIGNED_INT, "２", None, True),
        (UNSIGNED_INT, "1234567890", None, True),
        (AMOUNT, "-12.5", Decimal("-12.50"), False),
        (AMOUNT, "1e3", None, True),
        (AMOUNT, "1,280.00", None, True),
        (TIMESTAMP, "2024-03-05", None, True),
        (TIMESTAMP, "2024-02-30 08:15:00", None, True),
    ],
)
def test_raw_values_are_parsed_strictly(spark, kind, cell, value, malformed):
    assert evaluate(spark, kind.parse(F.lit(cell))) == value
    assert evaluate(spark, kind.is_malformed(F.lit(cell))) is malformed


@pytest.mark.parametrize(
    ("bands", "extremes"),
    [
        (LEAD_DAYS_BUCKETS, [-5, 2, 3, 6, 7, 14, 15, 29, 30, 59, 60, 999]),
        (
            TRIP_HOURS_BUCKETS,
            [-1, 2.99, 3, 4.99, 5, 9.99, 10, 14.99, 15, 23.99, 24, 999],
        ),
        (
            PRICE_BUCKETS,
            [-1, 999.99, 1000, 1999.99, 2000, 2999.99, 3000, 3999.99, 4000, 1e9],
        ),
        (DEVICE_SEARCH_BUCKETS, [1, 1, 2, 5, 6, 10, 11, 999]),
        (ORDER_SEARCH_BUCKETS, [1, 4, 5, 9, 10, 19, 20, 49, 50, 51]),
        (DAYS_TO_ORDER_BUCKETS, [0, 3, 4, 7, 8, 15, 16, 30, 31, 60, 61, 999]),
    ],
)
def test_dashboard_buckets_label_boundary_values(spark, bands, extremes):
    labels = evaluate(
        spark, F.array(*[bands.label(F.lit(value)) for value in [*extremes, None]])
    )
    assert labels == [label for label in bands.labels for _ in range(2)] + [None]


def test_bucket_boundaries_must_be_ascending():
    with pytest.raises(ValueError, match="ascend"):
        Bands({"high": 5, "low": 1}, "rest")
