"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are winnowed the same way, so a shared window is guaranteed to produce
a shared fingerprint. After joining on fingerprints, each hit is expanded in both directions to the
full windows it represents. These are compared word for word, and overlapping matches are merged
into maximal spans.

Almost all corpus fingerprints have no match. A size-bounded bitmap of benchmark fingerprints
filters out most of them before the join. It allows false positives but no false negatives.
"""

import re
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import flat_map, value_udf
from aerotally.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    join_lookup,
    document_key,
    select_keyed_text,
    join_keys_by_name,
    text_bytes,
)
from aerotally.llm.scratch import materialize
from aerotally.llm.spans import SPANS_SCHEMA, merged
from aerotally.llm.winnowing import gram_size_for_window, hash_items, winnow
from aerotally.operators.joins import skew_join_aggregate

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())

BITS_PER_FINGERPRINT = 1024
MAX_BITMAP_BITS = 1 << 27
HITS_SCHEMA = "array<struct<key: long, length: int, start: int, words: array<binary>>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Report the overlap of each row of ``docs`` with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is
    a hit if it is part of a sequence matching ``window`` consecutive words of an item, or an entire
    shorter item. The output columns are ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` (word
    index ranges) and the sorted ``item_ids``.

    Null and empty texts on either side have no words and never match. Duplicate item IDs are listed
    once. Items with a null ID produce hits but are omitted from ``item_ids``.
    """
    word_counts, shared_windows = _find_shared_windows(docs, benchmark, window)
    doc_hits = shared_windows.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "stop")).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    doc_hits = doc_hits.withColumn(
        "hit_spans", value_udf(merged, SPANS_SCHEMA)("hit_spans")
    )
    spans = F.coalesce("hit_spans", F.array())
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return join_lookup(
        word_counts, doc_hits, join_keys_by_name(*DOCUMENT_KEY_COLUMNS)
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_contamination`` hits, unchanged."""
    _, shared_windows = _find_shared_windows(docs, benchmark, window)
    return join_lookup(
        docs,
        materialize(shared_windows.select(*DOCUMENT_KEY_COLUMNS).distinct()),
        document_key(),
        "left_anti",
    )


def _find_shared_windows(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` per document, and the matching windows with their ``item_ids``."""
    item_windows = flat_map(
        benchmark.select("item_id", text_bytes().alias("text")),
        partial(_item_windows, window),
        ["text"],
        "key long, length int, words array<binary>",
        ["item_id"],
    )
    item_windows = materialize(item_windows)
    lengths, n_keys = item_windows.agg(
        F.collect_set("length"), F.approx_count_distinct("key")
    ).first()
    bitmap = _broadcast_bitmap(
        item_windows, min(n_keys * BITS_PER_FINGERPRINT, MAX_BITMAP_BITS)
    )

    scan_udf = value_udf(
        partial(_find_candidate_hits, lengths, bitmap),
        f"n_words long, hits {HITS_SCHEMA}",
    )
    scanned = select_keyed_text(docs).withColumn("found", scan_udf("text"))
    scanned = materialize(scanned.select(*DOCUMENT_KEY_COLUMNS, "found.*"))
    hits = scanned.select(*DOCUMENT_KEY_COLUMNS, F.inline("hits")).join(
        item_windows, ["key", "length"], "left_semi"
    )

    shift, length = F.col("shift"), F.col("length")
    candidates = hits.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("words") - length))
    )
    candidates = candidates.select(
        *DOCUMENT_KEY_COLUMNS,
        "key",
        (F.col("start") + shift).alias("start"),
        (F.col("start") + shift + length).alias("stop"),
        F.slice("words", shift + 1, length).alias("words"),
    )
    # Aggregate first to avoid join fan-out: thousands of items may start with the same instruction.
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    distinct_windows = item_windows.groupBy("key", "words").agg(item_ids)
    return scanned.drop("hits"), skew_join_aggregate(
        candidates, distinct_windows, ["key", "words"]
    )


def _item_windows(window: int, text: bytes) -> tuple:
    """Return the fingerprints, lengths and words of a benchmark item's distinct windows."""
    words = text.translate(NORMALIZATION_TABLE).split()
    if not words:
        return [], [], []
    length = min(window, len(words))
    fingerprints = winnow(hash_items(words), gram_size_for_window(length), length)
    keys = np.repeat(fingerprints.key, fingerprints.stop - fingerprints.start).tolist()
    windows = {
        tuple(words[start : start + length]): key for start, key in enumerate(keys)
    }
    return list(windows.values()), [length] * len(windows), list(windows)


def _broadcast_bitmap(windows: DataFrame, n_bits: int) -> Broadcast:
    """Broadcast a bitmap of about ``n_bits`` bits, indexed by fingerprint modulo its size."""
    bitmap = np.zeros(n_bits // 64 + 1, np.int64)
    cell_index = F.pmod(F.shiftright("key", 6), len(bitmap)).alias("cell")
    bit_mask = F.expr("shiftleft(1L, int(key & 63))")
    cells = windows.groupBy(cell_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitmap)


def _find_candidate_hits(lengths: list[int], bitmap: Broadcast, text: bytes) -> tuple:
    """Winnow at each window length and return the word count and candidate hits with context."""
    words = text.translate(NORMALIZATION_TABLE).split()
    hashes = hash_items(words)
    cells = bitmap.value
    hits = []
    for length in lengths:
        keys, _, starts, stops = winnow(hashes, gram_size_for_window(length), length)
        for hit in (cells[(keys >> 6) % len(cells)] >> (keys & 63) & 1).nonzero()[0]:
            context = words[starts[hit] : stops[hit] + length - 1]
            hits.append((keys[hit], length, starts[hit], context))
    return len(words), hits
