"""Exact substring deduplication using suffix automata over sharded reference text.

The reference text is split into small shards, each with its own suffix automaton. Running a query
passage through an automaton gives its matching statistics, and maximal matches of at least
``min_words`` words are removed.

Matching every document against every shard would be quadratic, so passages are routed by winnowing.
The text around the first occurrence of a repeated fingerprint is a reference passage. The text
around a later occurrence is a query passage, routed only to the shard that holds the first. Matches
are therefore always against earlier text, and are verified on the actual words: a fingerprint match
alone removes nothing.

Windows with no match in their shard may still duplicate each other. They are reprocessed, routed by
a hash of the full window, until none remain. Two passes are enough unless hashes collide.

The automata with the most query text are broadcast, up to ``broadcast_bytes``, so their query
passages need no shuffle. The remaining shards are shuffled to the same tasks as their queries.
"""

import math
import pickle
import zlib
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerotally.llm.batches import flat_map_batch, flat_map, value_udf
from aerotally.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    join_lookup,
    document_key,
    select_keyed_text,
    deduplicate_and_join,
    with_struct_fields,
)
from aerotally.llm.scratch import materialize
from aerotally.llm.spans import SPANS_SCHEMA, find_equal_runs, merged
from aerotally.llm.suffix_automaton import (
    MAX_BYTES_PER_WORD,
    SuffixAutomaton,
    build_automaton,
)
from aerotally.llm.winnowing import (
    gram_size_for_window,
    hash_items,
    winnow,
    with_first_occurrence,
)
from aerotally.operators.joins import skew_join_aggregate
from aerotally.sinks.folder import OutputFolder, scratch_folder

# A passage is part of a document; its offset is the number of words before it.
PASSAGE_KEY_COLUMNS = (*DOCUMENT_KEY_COLUMNS, "offset")
# Maximal matches have null text. Unmatched spans keep their text for the next pass.
MATCH_RESULT_SCHEMA = "offset int, stop int, text binary"

# Blocks of this many consecutive words share a shard, so a duplicate is routed to few shards.
BLOCK_WORDS = 1024
# Approximate limit on query bytes per task, as a multiple of the shard size.
SHARD_LOADS_PER_SALT = 8
MAX_BROADCAST_SHARDS = 1024
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_words: int = 20,
    shard_bytes: int = 256 << 10,
    broadcast_bytes: int = 48 << 20,
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also start at an earlier position.

    Words are split on ASCII whitespace and compared exactly. "Earlier" means in a document with a
    smaller id, or at a smaller offset in the same document. Spans are matched against the original
    input, so the first occurrence of a passage is kept.

    ``text`` is replaced; the remaining text keeps its whitespace, and nulls stay null. The added
    columns are ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (word index
    ranges). No rows are dropped, and duplicate rows are not matched against each other.
    ``shard_bytes`` and ``broadcast_bytes`` only affect how the work is distributed.
    """
    scratch = scratch_folder(docs.sparkSession)
    passages = select_keyed_text(docs).withColumn("offset", F.lit(0))
    gram_size = gram_size_for_window(min_words)
    matches = None
    for iteration in count():
        routed = _route_passages(passages, gram_size, min_words, scratch)
        match_results = _match_passages(routed, min_words, shard_bytes, broadcast_bytes)
        results = materialize(match_results, scratch, f"outcomes-{iteration}")
        scratch.drop("routed")
        new_matches = results.where(F.col("text").isNull())
        matches = matches.union(new_matches) if iteration else new_matches
        passages = results.where(F.col("text").isNotNull()).drop("stop")
        gram_size = min_words
        if passages.isEmpty():
            break

    span = F.struct(F.col("offset").alias("start"), "stop")
    spans = matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(span).alias("removed_spans")
    )
    remove_spans_udf = value_udf(
        _remove_spans,
        f"text binary, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}",
    )
    with_spans = join_lookup(docs, spans, document_key())
    cleaned = with_struct_fields(
        with_spans, remove_spans_udf(F.col("text").cast("binary"), "removed_spans")
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _route_passages(
    passages: DataFrame, gram_size: int, window: int, scratch: OutputFolder
) -> DataFrame:
    """Extract candidate duplicate segments, each with the ``block`` it belongs to or queries."""

    def compute_fingerprints(text: bytes) -> tuple[np.ndarray, ...]:
        winnowed = winnow(hash_items(text.split()), gram_size, window)
        return winnowed.key, winnowed.start, winnowed.stop

    fingerprints = flat_map(
        passages,
        compute_fingerprints,
        ["text"],
        "key long, start int, stop int",
        PASSAGE_KEY_COLUMNS,
    )
    repeated = with_first_occurrence(
        materialize(fingerprints, scratch, "fingerprints"),
        [*PASSAGE_KEY_COLUMNS, "start"],
    )
    first_offset = F.col("first.offset") + F.col("first.start")
    block = F.xxhash64(
        "first.doc_id", "first.variant", F.floor(first_offset / BLOCK_WORDS)
    )
    route = F.struct("start", "stop", block.alias("block"), "is_first")
    routes = repeated.groupBy(*PASSAGE_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(route)).alias("routes")
    )
    passage_key = F.struct(*PASSAGE_KEY_COLUMNS).alias("passage")
    routes = materialize(routes.select(passage_key, "routes"), scratch, "routes")
    scratch.drop("fingerprints")

    # Deduplicate so that a heavily repeated row is added to its shard only once.
    segments = flat_map(
        deduplicate_and_join(passages, passage_key, routes, "passage"),
        partial(_split_by_route, window),
        ["offset", "text", "routes"],
        "offset int, block long, is_reference boolean, words int, text binary",
        DOCUMENT_KEY_COLUMNS,
    )
    routed = materialize(
        segments.withColumn("bytes", F.length("text")), scratch, "routed"
    )
    scratch.drop("routes")
    return routed


def _split_by_route(
    window: int, offset: int, text: bytes, routes: list[dict]
) -> list[tuple]:
    """Split a passage into one segment per run of consecutive windows with the same route."""
    runs: list[list] = []
    for route in routes:
        route_key = route["block"], route["is_first"]
        if runs and runs[-1][1:] == [route["start"], route_key]:
            runs[-1][1] = route["stop"]
        else:
            runs.append([route["start"], route["stop"], route_key])
    words, segments = text.split(), []
    for start, stop, route_key in runs:
        segment = words[start : stop + window - 1]
        segments.append((offset + start, *route_key, len(segment), b" ".join(segment)))
    return list(zip(*segments))


def _match_passages(
    routed: DataFrame, window: int, shard_bytes: int, broadcast_bytes: int
) -> DataFrame:
    """Match each query passage against the automaton of its shard."""
    is_reference = F.col("is_reference")
    size = F.col("bytes")
    reference_bytes = routed.where(is_reference).agg(F.sum(size)).first()[0] or 1
    routed = routed.withColumn(
        "shard", F.pmod("block", math.ceil(reference_bytes / shard_bytes))
    )
    max_automaton_bytes = size + (F.col("words") + 1) * MAX_BYTES_PER_WORD
    shard_stats = routed.groupBy("shard").agg(
        F.sum(F.when(is_reference, max_automaton_bytes)).alias("automaton_bytes"),
        F.sum(F.when(~is_reference, size)).alias("visitor_bytes"),
    )
    shard_stats = shard_stats.where(F.col("visitor_bytes") > 0)

    is_broadcast = F.col("shard").isin(
        _select_broadcast_shards(shard_stats, broadcast_bytes)
    )
    broadcast_results = _match_by_broadcast(routed.where(is_broadcast), window)
    n_salts = F.ceil(
        F.col("visitor_bytes") / (SHARD_LOADS_PER_SALT * shard_bytes)
    ).alias("lanes")
    remaining = skew_join_aggregate(
        routed.where(~is_broadcast), shard_stats.select("shard", n_salts), "shard"
    )
    return broadcast_results.union(
        _match_with_salting(remaining, window, broadcast_results.schema)
    )


def _select_broadcast_shards(shard_stats: DataFrame, budget: int) -> list[int]:
    """Select the most queried shards whose automata are guaranteed to fit in ``budget`` total bytes."""
    selected = []
    for row in shard_stats.orderBy(F.desc("visitor_bytes"), "shard").take(
        MAX_BROADCAST_SHARDS
    ):
        if row.automaton_bytes <= budget:
            budget -= row.automaton_bytes
            selected.append(row.shard)
    return selected


def _match_by_broadcast(routed: DataFrame, window: int) -> DataFrame:
    """Match against broadcast automata, which are built on executors and deserialized lazily."""

    def build_serialized_automaton(reference: pa.Table) -> pa.Table:
        automaton = build_automaton(reference["text"].to_pylist())
        serialized = zlib.compress(pickle.dumps(tuple(automaton)), zlib.Z_BEST_SPEED)
        return pa.table({"shard": reference["shard"][:1], "automaton": [serialized]})

    reference = routed.where("is_reference").select("shard", "text")
    automata_df = reference.groupBy("shard").applyInArrow(
        build_serialized_automaton, "shard long, automaton binary"
    )
    broadcast_automata = routed.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )
    cache: dict[int, SuffixAutomaton] = {}

    def match_query(shard: int, offset: int, text: bytes) -> list[tuple]:
        if shard not in cache:
            cache[shard] = SuffixAutomaton(
                *pickle.loads(zlib.decompress(broadcast_automata.value[shard]))
            )
        return _match_passage(cache[shard], window, offset, text)

    queries = routed.where(~F.col("is_reference"))
    return flat_map(
        queries,
        match_query,
        ["shard", "offset", "text"],
        MATCH_RESULT_SCHEMA,
        DOCUMENT_KEY_COLUMNS,
    )


def _match_with_salting(
    routed: DataFrame, window: int, schema: StructType
) -> DataFrame:
    """Match each shard's queries in ``lanes`` salt buckets, replicating its reference text to each."""
    arrow_schema = to_arrow_schema(schema)

    def match_bucket(bucket: pa.Table) -> pa.Table:
        is_reference = bucket["is_reference"].to_numpy()
        automaton = build_automaton(bucket.filter(is_reference)["text"].to_pylist())
        match_query = partial(_match_passage, automaton, window)
        results = [
            flat_map_batch(
                queries,
                match_query,
                ["offset", "text"],
                DOCUMENT_KEY_COLUMNS,
                arrow_schema,
            )
            for queries in bucket.filter(~is_reference).to_batches()
        ]
        return pa.Table.from_batches(results, arrow_schema)

    all_salts = F.sequence(F.lit(0), F.col("lanes") - 1)
    query_salt = F.array(F.pmod(F.xxhash64(*PASSAGE_KEY_COLUMNS), "lanes"))
    salt = F.explode(
        F.when(F.col("is_reference"), all_salts).otherwise(query_salt)
    ).alias("lane")
    salted = routed.select("shard", salt, "is_reference", *PASSAGE_KEY_COLUMNS, "text")
    return salted.groupBy("shard", "lane").applyInArrow(match_bucket, schema)


def _match_passage(
    automaton: SuffixAutomaton, window: int, offset: int, text: bytes
) -> list[tuple]:
    """Return the maximal spans covered by a query's matched windows and by its unmatched windows.

    Overlapping unmatched windows are merged so that the next pass never gets more text than this
    one, which would otherwise happen when every second window of a periodic text matches.
    """
    words = text.split()
    is_matched = automaton.matching_statistics(words)[window - 1 :] >= window
    matched, unmatched = [], []
    for start, stop in np.column_stack(find_equal_runs(is_matched)).tolist():
        spans = matched if is_matched[start] else unmatched
        if spans and start < spans[-1][1]:
            spans[-1][1] = stop + window - 1
        else:
            spans.append([start, stop + window - 1])
    results = [(offset + a, offset + b, None) for a, b in matched]
    results += [(offset + a, offset + b, b" ".join(words[a:b])) for a, b in unmatched]
    return list(zip(*results))


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> tuple:
    """Remove the words in each span, along with their trailing whitespace."""
    if not text:
        return text, 0, 0, []
    is_space = IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append((is_space[:-1] > is_space[1:]).nonzero()[0], len(text))
    removed = merged(spans)
    bounds = [0, *[word_starts[index] for span in removed for index in span], len(text)]
    cleaned = b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )
    return (
        cleaned,
        len(word_starts) - 1,
        sum(stop - start for start, stop in removed),
        removed,
    )
