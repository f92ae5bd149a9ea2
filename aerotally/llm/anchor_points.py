"""Hamming-distance similarity join of 64-bit fingerprints, using a covering code as anchor points.

The method is from Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce" (ICDT 2014). Every value is within the covering radius of its *home* anchor, where it is
on the *build* side of the join (``is_resident``). If it also *probes* every anchor within that
radius plus the threshold, it reaches the home anchor of each near duplicate, so comparing the probe
and build sides at each anchor finds every near-duplicate pair.

One code over all 64 bits would replicate a fingerprint to tens of thousands of anchors. But if two
fingerprints differ in at most four bits, they differ in at most two of the first 31 or at most one
of the next 31. Each such block is covered by the perfect Hamming code of length 31, with radius 1
and 2**26 anchors. That gives 172 probes, of which half suffice: a pair only needs to be compared
once, at the larger of its two home anchors.

Anchors with the same leading bits form a *bucket* (the ``district`` column), and a fingerprint's
anchors fall into few buckets. So one *replica* is shuffled to each bucket and expanded into probes
locally. Probes are shuffled individually only for hot buckets that are too large for one task.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.scratch import materialize
from aerotally.llm.spans import find_equal_runs

BLOCK_BITS = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7
FINGERPRINTS_PER_TASK = 10_000
FINGERPRINTS_PER_STEP = 2048
COMPARISONS_PER_STEP = 1 << 19

EDGE_SCHEMA = "one long, other long"

# Two equal-length fingerprint arrays to compare element-wise.
CandidatePairs = tuple[np.ndarray, np.ndarray]


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges (``one``, ``other``) whose connected components are the near-duplicate clusters.

    ``fingerprints_df`` must have a ``fingerprint`` column of distinct values, and is read several
    times. Tasks reduce their matches to a spanning forest, so a dense cluster does not emit all its
    pairs. A bucket is hot if it has more than ``tile_size`` build rows, or more replicas than
    ``tile_size`` fingerprints have anchors. In a hot bucket, an anchor with more than ``tile_size``
    build or probe rows is split into a grid of cells of about that size.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE} bits.")
    # Exceeding both thresholds takes more than ``max_distance`` differing bits.
    thresholds = max_distance // 2, (max_distance - 1) // 2
    flips = [
        _build_flip_masks(COVERING_RADIUS + threshold)
        for threshold in thresholds
        if threshold >= 0
    ]
    num_fingerprints = fingerprints_df.count()
    width = _choose_bucket_width(num_fingerprints, tile_size)
    replicas_df = fingerprints_df.mapInArrow(
        partial(_assign_buckets, flips, width),
        "district int, fingerprint long, is_resident boolean",
    )
    hot_buckets_df = _find_hot_buckets(
        replicas_df, max_residents=tile_size, max_trips=tile_size * flips[0].shape[1]
    )

    # Each replica expands into several probes, so shuffle size is a poor guide to the task count.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    edges_df = (
        replicas_df.join(hot_buckets_df, "district", "anti")
        .repartition(
            max(num_partitions, math.ceil(num_fingerprints / FINGERPRINTS_PER_TASK)),
            "district",
        )
        .sortWithinPartitions("district")
        .mapInArrow(
            partial(_compare_within_buckets, flips, width, max_distance), EDGE_SCHEMA
        )
    )
    if hot_buckets_df.isEmpty():
        return edges_df

    anchor_rows_df = fingerprints_df.mapInArrow(
        partial(_replicate_to_anchors, flips),
        "anchor int, fingerprint long, is_resident boolean",
    ).join(hot_buckets_df, F.shiftright("anchor", width) == F.col("district"), "semi")
    cells_df = (
        _split_hot_anchors(anchor_rows_df, tile_size)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return edges_df.union(
        cells_df.mapInArrow(partial(_compare_within_cells, max_distance), EDGE_SCHEMA)
    )


def _choose_bucket_width(num_fingerprints: int, tile_size: int) -> int:
    """Return how many low anchor bits to drop so buckets average at most half a tile of build rows."""
    prefix_bits = (2 * num_fingerprints // tile_size).bit_length()
    # An anchor's 16th and 24th bits are parities of the preceding bits, so they split no buckets.
    return max(BLOCK_BITS - prefix_bits - (prefix_bits > 15) - (prefix_bits > 22), 0)


def _find_hot_buckets(
    replicas_df: DataFrame, max_residents: int, max_trips: int
) -> DataFrame:
    is_hot = (F.count_if("is_resident") > max_residents) | (F.count("*") > max_trips)
    buckets_df = replicas_df.groupBy("district").agg(is_hot.alias("is_busy"))
    return materialize(
        buckets_df.filter("is_busy").select("district").hint("rebalance")
    )


def _compute_syndromes(blocks: np.ndarray) -> np.ndarray:
    """Return the XOR of the 1-based positions of each block's set bits. Anchors have syndrome 0."""
    syndromes = np.zeros_like(blocks)
    for bit in range(BLOCK_BITS):
        syndromes ^= (blocks >> bit & 1) * (bit + 1)
    return syndromes


def _build_flip_masks(radius: int) -> np.ndarray:
    """Build a table, by syndrome, of XOR masks of up to ``radius`` bits that yield an anchor.

    Masks are in ascending order of Hamming weight. Short rows are padded with their first mask,
    which yields the home anchor.
    """
    masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(radius + 1)
            for bits in combinations(range(BLOCK_BITS), weight)
        ]
    )
    syndromes = _compute_syndromes(masks)
    rows = [masks[syndromes == syndrome] for syndrome in range(BLOCK_BITS + 1)]
    max_length = max(map(len, rows))
    padded = [
        np.pad(row, (0, max_length - len(row)), constant_values=row[0]) for row in rows
    ]
    return np.array(padded, np.int32)


def _find_anchors(
    flips: list[np.ndarray], number: int, prints: np.ndarray
) -> np.ndarray:
    """Return one row per fingerprint of the anchors near its block ``number``, home anchor first.

    Anchors of the second block are negative.
    """
    blocks = prints >> (number * BLOCK_BITS) & (1 << BLOCK_BITS) - 1
    tagged_blocks = (blocks | number << BLOCK_BITS).astype(np.int32)
    return tagged_blocks[:, None] ^ flips[number][_compute_syndromes(blocks)]


def _build_probes(
    anchors: np.ndarray, prints: np.ndarray, among: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return each probe's anchor and fingerprint. Only the home and larger anchors are probed."""
    is_probed = anchors > anchors[:, :1]
    is_probed[:, 0] = True
    indices = np.flatnonzero(is_probed & among)
    return anchors.ravel()[indices], prints[indices // anchors.shape[1]]


def _split_into_chunks(prints: np.ndarray) -> list[np.ndarray]:
    return np.split(
        prints, range(FINGERPRINTS_PER_STEP, len(prints), FINGERPRINTS_PER_STEP)
    )


def _with_anchors(
    flips: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of fingerprints with their anchors, once per block."""
    for batch in batches:
        for fingerprints in _split_into_chunks(batch["fingerprint"].to_numpy()):
            for block_index in range(len(flips)):
                yield fingerprints, _find_anchors(flips, block_index, fingerprints)


def _assign_buckets(
    flips: list[np.ndarray], width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fingerprints, anchors in _with_anchors(flips, batches):
        # Anchors below the home anchor are never probed, so its bucket sorts first in each row.
        buckets = np.sort(np.maximum(anchors, anchors[:, :1]) >> width)
        is_new_bucket = np.ones(buckets.shape, bool)
        is_new_bucket[:, 1:] = buckets[:, 1:] != buckets[:, :-1]
        rows, columns = is_new_bucket.nonzero()
        replicas = [buckets[is_new_bucket], fingerprints[rows], columns == 0]
        yield pa.record_batch(replicas, ["district", "fingerprint", "is_resident"])


def _replicate_to_anchors(
    flips: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "fingerprint", "is_resident"]
    for fingerprints, anchors in _with_anchors(flips, batches):
        probe_keys, probe_values = _build_probes(anchors, fingerprints)
        yield pa.record_batch(
            [anchors[:, 0], fingerprints, np.ones(len(fingerprints), bool)], names
        )
        yield pa.record_batch(
            [probe_keys, probe_values, np.zeros(len(probe_values), bool)], names
        )


def _split_hot_anchors(anchor_rows_df: DataFrame, tile_size: int) -> DataFrame:
    """Assign a ``cell`` key, salting hot anchors over a grid.

    Build records are replicated across one grid row, and probe records across one grid column.
    """
    is_build = F.col("is_resident")
    grid_sizes_df = anchor_rows_df.groupBy("anchor").agg(
        F.ceil(F.count_if(is_build) / tile_size).alias("rows"),
        F.ceil(F.count_if(~is_build) / tile_size).alias("columns"),
    )
    hot_anchors_df = materialize(
        grid_sizes_df.filter(F.col("columns") > 1).hint("rebalance")
    )

    def explode_salts(size_col: str, is_hashed: Column) -> Column:
        size = F.greatest(size_col, F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("fingerprint"), size))
        return F.explode(
            F.when(is_hashed, salt).otherwise(F.sequence(F.lit(0), size - 1))
        )

    return (
        anchor_rows_df.join(hot_anchors_df, "anchor", "left")
        .withColumn("row", explode_salts("rows", is_build))
        .withColumn("column", explode_salts("columns", ~is_build))
        .select(
            F.xxhash64("anchor", "row", "column").alias("cell"), "fingerprint", is_build
        )
    )


def _compare_within_buckets(
    flips: list[np.ndarray],
    width: int,
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def generate_candidates(
        bucket: int, fingerprints: np.ndarray, is_build: np.ndarray
    ) -> Iterator[CandidatePairs]:
        get_anchors = partial(_find_anchors, flips, int(bucket < 0))
        build_keys = get_anchors(fingerprints[is_build])[:, 0]
        order = build_keys.argsort()
        build_keys = build_keys[order]
        build_values = fingerprints[is_build][order]
        for probe_values in _split_into_chunks(fingerprints):
            anchors = get_anchors(probe_values)
            probes = _build_probes(
                anchors, probe_values, among=(anchors >> width) == bucket
            )
            yield from _generate_candidate_pairs(build_keys, build_values, *probes)

    for table in _rebatch_by_key(batches, "district"):
        buckets, fingerprints, is_build = [
            column.to_numpy() for column in table.columns
        ]
        for start, stop in zip(*find_equal_runs(buckets)):
            candidates = generate_candidates(
                buckets[start], fingerprints[start:stop], is_build[start:stop]
            )
            yield _build_edges(max_distance, candidates)


def _compare_within_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_key(batches, "cell"):
        cells, fingerprints, is_build = [column.to_numpy() for column in table.columns]
        probes = cells[~is_build], fingerprints[~is_build]
        yield _build_edges(
            max_distance,
            _generate_candidate_pairs(cells[is_build], fingerprints[is_build], *probes),
        )


def _build_edges(
    max_distance: int, candidates: Iterator[CandidatePairs]
) -> pa.RecordBatch:
    """Build a spanning forest of the candidate pairs within Hamming distance ``max_distance``."""
    edges = np.empty((2, 0), np.int64)
    for src, dst in candidates:
        distance = np.bitwise_count((src ^ dst).view(np.uint64))
        is_match = (distance > 0) & (distance <= max_distance)
        edges = _spanning_forest(np.hstack([edges, [src[is_match], dst[is_match]]]))
    return pa.record_batch(list(edges), ["one", "other"])


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no ``key_col`` value spans two output tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = find_equal_runs(batch[key_col].to_numpy())[0][-1]
        if last_start:
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_start)])
            buffer = []
        buffer.append(batch.slice(last_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _generate_candidate_pairs(
    build_keys: np.ndarray,
    build_values: np.ndarray,
    probe_keys: np.ndarray,
    probe_values: np.ndarray,
) -> Iterator[CandidatePairs]:
    """Join probe and build fingerprints by key in bounded chunks. ``build_keys`` must be sorted."""
    offsets = np.searchsorted(build_keys, probe_keys)
    counts = np.searchsorted(build_keys, probe_keys, "right") - offsets
    for start, stop in zip(*find_equal_runs(counts.cumsum() // COMPARISONS_PER_STEP)):
        repeats = counts[start:stop]
        build_indices = np.arange(repeats.sum()) + np.repeat(
            offsets[start:stop] + repeats - repeats.cumsum(), repeats
        )
        yield np.repeat(probe_values[start:stop], repeats), build_values[build_indices]


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        left, right = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return np.array([nodes[is_non_root], nodes[roots][is_non_root]])
