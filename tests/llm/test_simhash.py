"""Tests for SimHash fingerprints and near-duplicate groups against brute-force comparison."""

from collections import Counter
from collections.abc import Iterable
from itertools import combinations
from random import Random

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerotally.llm.anchor_points import find_near_duplicate_edges
from aerotally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    collect_records,
)
from tests.support.comparing import collect_sorted_rows


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def brute_force_hamming_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def groups(nodes: set[int], edges: Iterable[tuple[int, int]]) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


@given(st.text("aAÉb \t\n\x0b\x1c ", max_size=30))
@settings(database=None, deadline=None)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(4, text.encode()) == reference_simhash(text)


@pytest.mark.parametrize(
    ("distance", "tile"), [(4, 2048), (4, 16), (3, 2048), (1, 2048), (0, 16)]
)
def test_anchor_edges_give_same_components_as_brute_force(
    spark, configure, distance, tile
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
        )

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        flip_random_bits(centre, num_bits)
        for centre in centres
        for num_bits in (0, distance, distance + 1)
    }
    fingerprints |= {flip_random_bits(0, rng.randint(0, 5)) for _ in range(200)}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints_df, distance, tile)
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, brute_force_hamming_pairs(fingerprints, distance)
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    rows = [(1 << i | 1 << j,) for i, j in combinations(range(60), 2)]
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(rows, "fingerprint long"), 4, 2048
    )
    assert len(rows) - 1 <= edges_df.count() < 50 * len(rows)


@pytest.mark.parametrize(("distance", "tile"), [(4, 2), (4, 128), (5, 128), (7, 128)])
def test_finds_pairs_across_sparse_and_dense_buckets(spark, distance, tile):
    rng = Random(tile)
    centres = [rng.getrandbits(64) for _ in range(500)] + [0, 2**63, 2**64 - 1] * 150
    masks = [sum(1 << bit for bit in rng.sample(range(64), distance)) for _ in centres]
    fingerprints = {
        to_signed_int64(centre ^ bits)
        for centre, mask in zip(centres, masks)
        for bits in (0, mask)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        find_near_duplicate_edges(fingerprints_df, distance, tile)
    )
    assert groups(fingerprints, edges) == groups(
        fingerprints, brute_force_hamming_pairs(fingerprints, distance)
    )


def test_shuffled_rows_per_fingerprint_stay_well_below_anchor_count(spark, event_log):
    fingerprints_df = spark.range(20_000).select(F.xxhash64("id").alias("fingerprint"))
    assert (
        sum(
            event_log.shuffled_rows(
                spark, lambda: find_near_duplicate_edges(fingerprints_df, 4, 2048)
            )
        )
        < 20 * 20_000
    )


@pytest.mark.parametrize("tile", [1, 2048])
def test_groups_null_empty_and_duplicate_rows_at_any_tile_size(spark, tile):
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (3, "one"),
        (3, "two"),
        (None, "two"),
        (None, "three"),
    ]
    groups_df = near_duplicate_groups(create_documents_df(spark, rows), tile=tile).drop(
        "fingerprint"
    )
    expected = [(1, 1), (2, 1), (3, 3), (3, 3), (3, 3), (None, 3), (None, None)]
    assert Counter(collect_sorted_rows(groups_df)) == Counter(expected)


def test_group_id_is_minimum_doc_id(spark):
    rng = Random(2)
    base_text = prose(rng, 600)
    rows = [(20 - i, f"{base_text} {prose(rng, i)}") for i in range(12)]
    rows += [
        (30, prose(rng, 20_000)),
        (None, "alone"),
        *make_edge_case_rows(base_text.upper()),
    ]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    components = groups(
        set(fingerprints.values()),
        brute_force_hamming_pairs(set(fingerprints.values()), 4),
    )

    def get_group_id(text: str | None) -> int | None:
        doc_ids = {
            doc_id
            for doc_id, other_text in rows
            if fingerprints[other_text] in components[fingerprints[text]]
        }
        return min(doc_ids - {None}, default=None)

    result = collect_sorted_rows(
        near_duplicate_groups(
            create_documents_df(spark, rows, "fingerprint", "component")
        )
    )
    assert Counter(result) == Counter(
        (doc_id, fingerprints[text], get_group_id(text)) for doc_id, text in rows
    )
    assert len(components[fingerprints[base_text.upper()]]) > 3


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(Random(3), 3000)
    deduplicated = collect_records(
        drop_near_duplicates(
            create_documents_df(
                spark, [(None, "alone")] * 2 + make_edge_case_rows(text)
            )
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        [(None, "alone"), (901, None), (904, text)]
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(near_duplicate_groups(create_documents_df(spark, []))) == []
    )
