"""Tests for rendezvous hashing: shard balance, minimal reassignment and contiguous slots."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerotally.llm.sharding import (
    assign_shards,
    equal_weights,
    shard_for_key,
    write_shards,
)
from tests.llm.support import create_documents_df, make_edge_case_rows, collect_records
from tests.support.comparing import collect_sorted_rows

NUM_KEYS = 20_000


def collect_shard_assignments(spark, *layouts: dict[int, float]) -> list[tuple]:
    shard_cols = [
        shard_for_key(F.col("id"), layout).alias(str(i))
        for i, layout in enumerate(layouts)
    ]
    return collect_sorted_rows(spark.range(NUM_KEYS).select(*shard_cols))


def assert_contiguous_slots(assignments: list[tuple[int, int]]) -> None:
    sizes = sorted(Counter(shard for shard, _ in assignments).items())
    assert sorted(assignments) == [
        (shard, slot) for shard, size in sizes for slot in range(size)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard for (shard,) in collect_shard_assignments(spark, {3: 1, 7: 2, 9: 5})
    )
    assert dict(sizes) == pytest.approx(
        {3: NUM_KEYS / 8, 7: NUM_KEYS / 4, 9: NUM_KEYS * 5 / 8}, rel=0.06
    )


def test_adding_shard_reassigns_only_its_share_of_keys(spark):
    target_shards = [
        new
        for old, new in collect_shard_assignments(
            spark, equal_weights(24), equal_weights(25)
        )
        if old != new
    ]
    assert set(target_shards) == {24}
    assert len(target_shards) == pytest.approx(NUM_KEYS / 25, rel=0.12)


def test_keys_move_only_from_removed_shard_or_to_upweighted_shard(spark):
    assignments = collect_shard_assignments(
        spark, equal_weights(3), {0: 1, 2: 1}, {0: 1, 1: 2, 2: 1}
    )
    assert {
        before for before, after_removal, _ in assignments if before != after_removal
    } == {1}
    assert {
        after_reweight
        for before, _, after_reweight in assignments
        if before != after_reweight
    } == {1}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    def collect_layout(num_partitions: int) -> list[tuple]:
        keys_df = spark.range(NUM_KEYS, numPartitions=num_partitions)
        return collect_sorted_rows(assign_shards(keys_df, equal_weights(3), key="id"))

    assignments = collect_layout(1)
    assert assignments == collect_layout(7)
    assert_contiguous_slots([row[1:] for row in assignments])


def test_edge_case_rows_are_sharded_by_key_with_unique_slots(spark):
    rows = [
        *make_edge_case_rows("text " * 100_000),
        *[(7, "copy")] * 300,
        *[(None, "")] * 300,
    ]
    assignments = collect_records(
        assign_shards(
            create_documents_df(spark, rows, "shard", "slot"), equal_weights(4)
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in assignments) == Counter(rows)
    assert len({(row["doc_id"], row["shard"]) for row in assignments}) == len(
        dict(rows)
    )
    assert_contiguous_slots([(row["shard"], row["slot"]) for row in assignments])


def test_shards_are_written_in_slot_order(spark, output):
    write_shards(assign_shards(spark.range(500), equal_weights(2), key="id"), output)
    slots_per_shard = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        for shard_dir in Path(output).glob("shard=*")
    ]
    assert sum(map(len, slots_per_shard)) == 500
    assert all(slots == list(range(len(slots))) for slots in slots_per_shard)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(assign_shards(create_documents_df(spark, []), equal_weights(2)))
        == []
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: float("nan")}])
def test_weights_must_be_positive(spark, weights):
    with pytest.raises(ValueError, match="positive"):
        shard_for_key(F.col("id"), weights)
