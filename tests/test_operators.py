"""Tests for general-purpose operators against brute-force reference implementations."""

from collections import Counter
from datetime import timedelta
from itertools import product
from random import Random
from statistics import median_high, median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerotally.operators import cooccurrence as cooccurrence_module
from aerotally.operators.asof import asof_join
from aerotally.operators.cooccurrence import build_baskets, cooccurrence
from aerotally.operators.intervals import overlapping_intervals
from aerotally.operators.median import middle_values
from aerotally.operators.minima import min_per_key
from aerotally.operators.ranking import last_per_group, top_n, top_n_per_group
from aerotally.operators.salting import find_hot_keys
from aerotally.operators.scan import (
    lead_scan,
    group_sum,
    lag_scan,
    running_sum,
    scan_in_blocks,
)
from aerotally.operators.sessions import merge_spans, bucket_spans
from tests.support.comparing import sort_rows, collect_sorted_rows
from tests.support.tables import offset_from_noon


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_scans_match_window_functions_for_any_block_width(spark, block_width):
    rng = Random(1)
    rows = [
        (key, position, rng.randrange(-5, 9))
        for key, size in [("big", 80), ("small", 3), ("single", 1)]
        for position in rng.sample(range(-50, 150), size)
    ]
    df = spark.createDataFrame(rows, "key string, position int, value long")
    window = Window.partitionBy("key").orderBy("position")
    expected_df = df.select(
        "*",
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy("key")),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )

    actual_df = scan_in_blocks(
        df,
        ["key"],
        ["position"],
        F.floor(F.col("position") / block_width),
        so_far=running_sum("value"),
        total=group_sum("value"),
        before=lag_scan("value"),
        after=lead_scan("value"),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_middle_values_match_exact_low_and_high_medians(spark):
    rng = Random(2)
    groups = {
        size: [rng.randrange(400) for _ in range(size)] for size in (1, 2, 3, 10, 501)
    }
    groups[0] = [0, 0, 7, 7]
    histogram_df = spark.createDataFrame(
        [
            (key, *entry)
            for key, values in groups.items()
            for entry in Counter(values).items()
        ],
        "key int, value int, times long",
    )
    assert collect_sorted_rows(
        middle_values(histogram_df, ["key"], "value", "times")
    ) == sorted(
        (key, median_low(values), median_high(values)) for key, values in groups.items()
    )


def test_asof_join_finds_latest_event_at_or_before_each_row(spark):
    rng = Random(3)

    def generate_key_and_time():
        time = (
            offset_from_noon(minutes=20 * rng.randrange(60))
            if rng.random() < 0.9
            else None
        )
        return rng.choice([None, 1, 1, 1, 2, rng.randrange(9)]), time

    rows = [(i, *generate_key_and_time()) for i in range(150)]
    events = [(*generate_key_and_time(), i) for i in range(80)]

    def find_latest_event(key, time):
        if key is None or time is None:
            return None, None
        candidates = [
            (t, tag) for k, t, tag in events if k == key and t is not None and t <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = asof_join(
        spark.createDataFrame(rows, "id int, key int, time timestamp_ntz"),
        spark.createDataFrame(events, "key int, happened timestamp_ntz, tag int"),
        "key",
        "time",
        event_time="happened",
    )
    assert collect_sorted_rows(joined_df) == [
        (*row, *find_latest_event(*row[1:])) for row in rows
    ]


def test_overlapping_intervals_with_widely_varying_lengths(spark):
    rng = Random(4)
    lengths = [timedelta(microseconds=n) for n in (1, 2**32, 2**32 + 1)]
    lengths += [timedelta(hours=n) for n in (1, 1, 2, 30, 500_000)]
    starts = [
        offset_from_noon(hours=rng.choice([-500_000, *range(100)])) for _ in range(90)
    ]
    rows = [
        (n % 2, n, start, start + rng.choice(lengths)) for n, start in enumerate(starts)
    ]
    intervals_df = spark.createDataFrame(
        rows, "key int, id int, start timestamp_ntz, end timestamp_ntz"
    )

    overlaps_df = overlapping_intervals(intervals_df, "key", "start", "end")
    assert collect_sorted_rows(
        overlaps_df.select("earlier.id", F.col("later.id").alias("later_id"))
    ) == sorted(
        (left[1], right[1])
        for left, right in product(rows, rows)
        if left[0] == right[0] and left[2] <= right[2] < left[3]
    )


def test_session_continues_when_inactivity_equals_gap(spark):
    times = [
        offset_from_noon(),
        offset_from_noon(),
        offset_from_noon(minutes=30),
        offset_from_noon(minutes=59),
        offset_from_noon(minutes=89, microseconds=1),
    ]
    events_df = spark.createDataFrame(
        [(1, time) for time in times] + [(2, offset_from_noon(minutes=70))],
        "key int, time timestamp_ntz",
    )
    gap = timedelta(minutes=30)
    spans_df = bucket_spans(events_df, "key", "time", gap, count_as="events")
    assert collect_sorted_rows(merge_spans(spans_df, "key", gap, "events")) == [
        (1, times[0], times[3], 4),
        (1, times[4], times[4], 1),
        (2, offset_from_noon(minutes=70), offset_from_noon(minutes=70), 1),
    ]


@pytest.mark.parametrize(("tile", "held"), [(3, 20), (3, 1000), (1000, 1000)])
def test_cooccurrence_counts_shared_baskets_for_any_tile_size(
    spark, monkeypatch, tile, held
):
    monkeypatch.setattr(cooccurrence_module, "CELLS_HELD", held)
    monkeypatch.setattr(cooccurrence_module, "BASKETS_PER_TILE", tile)
    monkeypatch.setattr(cooccurrence_module, "ITEMS_PER_TILE", tile)
    rng = Random(5)
    rows = [(rng.randrange(25), rng.choice(["", "é", *"abcdefgh"])) for _ in range(120)]
    expected = Counter(
        (left[1], right[1])
        for left, right in product(set(rows), repeat=2)
        if left[0] == right[0]
    )

    baskets_df = build_baskets(
        spark.createDataFrame(rows, "owner int, item string"), "owner", "item"
    )
    assert collect_sorted_rows(cooccurrence(baskets_df)) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_hot_key_salt_count_scales_with_row_share(spark):
    keys = (
        [(1,)] * 160 + [(None,)] * 11 + [(2,)] * 10 + [(key,) for key in range(3, 142)]
    )
    assert collect_sorted_rows(
        find_hot_keys(spark.createDataFrame(keys, "key int"), "key")
    ) == [(1, 16), (None, 2)]


@pytest.mark.parametrize("flooded", [[], [7], [None], [7, None]])
def test_min_per_key_aggregates_all_rows_regardless_of_skew(spark, flooded):
    rng = Random(1)
    keys = [None, *range(500)] * 2 + flooded * 10_000
    rows = [
        (key, rng.randrange(10**9), rng.choice([None, rng.randrange(10**9)]))
        for key in keys
    ]
    groups = {}
    for key, *values in rows:
        groups.setdefault(key, []).append(values)
    expected = [
        (
            key,
            *(
                min(set(column) - {None}, default=None)
                for column in zip(*group, strict=True)
            ),
        )
        for key, group in groups.items()
    ]
    df = spark.createDataFrame(rows, "key int, full int, sparse int")
    assert collect_sorted_rows(min_per_key(df, "key")) == sort_rows(expected)


def test_ranking_breaks_ties_by_name_ascending_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, 5), (1, "b", 5), (1, "a", 5), (1, "z", 9), (2, None, 1)],
        "group int, name string, size int",
    )
    assert [row["name"] for row in top_n(df, "size", "name", 3).collect()] == [
        "z",
        "a",
        "b",
    ]
    assert collect_sorted_rows(
        top_n_per_group(df, "group", "size", "name", 2).drop("size")
    ) == [
        (1, "a", 2),
        (1, "z", 1),
        (2, None, 1),
    ]


def test_last_per_group_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("x", 1, 1), (None, 1, 2)], "value string, key int, version int"
    )
    assert collect_sorted_rows(last_per_group(df, ["key"], ["version"])) == [
        (None, 1, 2)
    ]
