"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002).

Fingerprints are deduplicated first, so a text copied a million times becomes a single vertex.
Distinct fingerprints are compared at anchor points, and the resulting edges are grouped into
connected components.
"""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.anchor_points import find_near_duplicate_edges
from aerotally.llm.batches import value_udf
from aerotally.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_text,
    deduplicate_and_join,
    unused_column_name,
)
from aerotally.llm.scratch import materialize
from aerotally.operators.components import connected_components
from aerotally.operators.joins import skew_join_aggregate

SHINGLE_SEED = 42
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4, tile: int = 2048
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row of ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component, or null if no member has an id. Null and blank
    texts have fingerprint 0 and are linked like any others. ``tile`` limits the comparisons per
    unit of work and does not affect the result.
    """
    members = _assign_components(docs, shingle_words, max_distance, tile)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join_aggregate(members, component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4, tile: int = 2048
) -> DataFrame:
    """Keep one unmodified row of ``docs`` from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with null ids ordered last. Ties between rows with the
    same id and text are broken arbitrarily.
    """
    members = _assign_components(docs, shingle_words, max_distance, tile)
    key_name = unused_column_name(docs)
    min_key = F.min_by(
        F.struct(*DOCUMENT_KEY_COLUMNS),
        F.struct(F.isnull("doc_id"), *DOCUMENT_KEY_COLUMNS),
    )
    canonical_keys = materialize(
        members.groupBy("component").agg(min_key.alias(key_name)).select(key_name)
    )
    join_key = F.struct(
        *[value.alias(field) for field, value in document_key().items()]
    )
    return deduplicate_and_join(docs, join_key, canonical_keys, key_name)


def fingerprint(shingle_words: int, text: bytes) -> int:
    """Compute the signed 64-bit SimHash as the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    boundaries = (
        np.frombuffer(b" " + normalized + b" ", np.uint8) == ord(" ")
    ).nonzero()[0]
    stops = boundaries[min(shingle_words, len(boundaries) - 1) :] - 1
    digest = xxhash.xxh64_digest
    hashes = [
        digest(normalized[a:b], SHINGLE_SEED)
        for a, b in zip(boundaries.tolist(), stops.tolist())
    ]
    # Building a histogram for each of the eight bytes is cheaper than counting 64 bits separately.
    bins = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, 8) + np.arange(
        0, 2048, 256
    )
    bit_counts = (
        np.bincount(bins.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile: int
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component``, the smallest fingerprint in its group."""
    fingerprint_udf = value_udf(partial(fingerprint, shingle_words), "long")
    fingerprints = materialize(
        select_keyed_text(docs).select(
            *DOCUMENT_KEY_COLUMNS, fingerprint_udf("text").alias("fingerprint")
        )
    )
    # Each fingerprint explodes into many rows, so input size is a poor guide to the partition count.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").distinct()
    ).repartition(n_partitions)
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, tile)
    )
    members = fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return members.withColumn("component", F.coalesce("component", "fingerprint"))
