"""Deduplicate repeated runs of lines, such as menus, footers and license blocks.

Each document's line hashes are winnowed. Every occurrence of a fingerprint is joined to its first
occurrence, and the match is extended in both directions. Each fingerprint carries the hashes of the
surrounding lines covered by its windows, so extension does not need the text. Overlapping matches
from adjacent fingerprints are merged into maximal runs.

Two later occurrences may share a run that is absent from the first. To find these as well, windows
not covered by the extended match are joined again, using all their line hashes as the join key.

Runs of one or two lines are shorter than a window, so they are joined directly to their first
occurrence on their line hashes.
"""

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import flat_map, value_udf
from aerotally.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    join_lookup,
    document_key,
    select_keyed_text,
    with_struct_fields,
)
from aerotally.llm.scratch import materialize
from aerotally.llm.spans import SPANS_SCHEMA, merged
from aerotally.llm.winnowing import (
    gram_size_for_window,
    hash_items,
    winnow,
    with_first_occurrence,
)
from aerotally.operators.joins import skew_join_aggregate

WINNOWED_LINES = 3
# Size and frequency limits for lines like "Yes." that unrelated texts may share by chance.
MAX_CHANCE_MATCH_BYTES = 12
MAX_CHANCE_MATCH_OCCURRENCES = 3


def remove_repeated_lines(
    docs: DataFrame, *, min_lines: int | None = None
) -> DataFrame:
    """Remove repeated runs of one or more lines from ``docs``, keeping the first occurrence.

    Only chance matches are exempt: one or two lines that total at most ``MAX_CHANCE_MATCH_BYTES``
    and occur at most ``MAX_CHANCE_MATCH_OCCURRENCES`` times. If ``min_lines`` is set, a repeated
    run is instead removed exactly when it has at least that many lines, regardless of byte size or
    frequency.

    Lines are split on line feeds, stripped of surrounding whitespace and compared by 64-bit hash.
    Blank lines neither count toward nor break a run, and are removed if inside a removed run.
    Occurrences are ordered by document ID, then by position within the document.

    ``text`` is overwritten, preserving nulls. The added columns count only non-blank lines:
    ``n_lines`` (before removal), ``n_removed`` and ``removed_runs`` (line index ranges). No rows
    are dropped, and duplicate rows are not deduplicated against each other.
    """
    if min_lines is None:
        repeats = _find_long_repeats(docs, WINNOWED_LINES).unionByName(
            _find_short_repeats(docs)
        )
    else:
        repeats = _find_long_repeats(docs, min_lines)
    spans = F.collect_set(F.struct("start", "stop"))
    runs = repeats.groupBy(*DOCUMENT_KEY_COLUMNS).agg(spans.alias("removed_runs"))
    delete_udf = value_udf(
        _delete,
        f"text binary, n_lines long, n_removed long, removed_runs {SPANS_SCHEMA}",
    )
    docs_with_runs = join_lookup(docs, runs, document_key())
    cleaned = with_struct_fields(
        docs_with_runs, delete_udf(F.col("text").cast("binary"), "removed_runs")
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _find_long_repeats(docs: DataFrame, min_lines: int) -> DataFrame:
    """Return ranges covering all but the first occurrence of each run of ``min_lines`` lines."""
    fingerprints = flat_map(
        select_keyed_text(docs),
        partial(_fingerprints, gram_size_for_window(min_lines), min_lines),
        ["text"],
        "key long, line int, above array<long>, below array<long>",
        DOCUMENT_KEY_COLUMNS,
    )
    repeats = with_first_occurrence(
        materialize(fingerprints), [*DOCUMENT_KEY_COLUMNS, "line", "above", "below"]
    ).filter("not is_first")
    matches = materialize(
        repeats.select(
            *DOCUMENT_KEY_COLUMNS,
            (F.col("line") - _match_length("above")).alias("start"),
            (F.col("line") + _match_length("below")).alias("stop"),
            (F.col("line") - F.size("above")).alias("top"),
            F.concat(F.reverse("above"), "below").alias("lines"),
        )
    )
    long_matches = matches.filter(F.col("stop") - F.col("start") >= min_lines).drop(
        "top", "lines"
    )
    return long_matches.unionByName(_find_repeats_beyond_match(matches, min_lines))


def _find_short_repeats(docs: DataFrame) -> DataFrame:
    """Return ranges covering repeats of one- or two-line runs, excluding chance matches."""
    schema = "key long, start int, stop int, is_tiny boolean"
    runs = materialize(
        flat_map(
            select_keyed_text(docs),
            _extract_short_runs,
            ["text"],
            schema,
            DOCUMENT_KEY_COLUMNS,
        )
    )
    repeats = materialize(
        with_first_occurrence(runs, [*DOCUMENT_KEY_COLUMNS, "start"])
        .filter("not is_first")
        .select(runs.columns)
    )
    tiny_repeats = repeats.filter("is_tiny")
    # Count duplicate rows once, and add 1 for the first occurrence, which was filtered out above.
    frequent_keys = (
        tiny_repeats.distinct()
        .groupBy("key")
        .count()
        .filter(F.col("count") + 1 > MAX_CHANCE_MATCH_OCCURRENCES)
    )
    boilerplate = skew_join_aggregate(tiny_repeats, frequent_keys.select("key"), "key")
    return (
        repeats.filter("not is_tiny")
        .unionByName(boilerplate)
        .select(*DOCUMENT_KEY_COLUMNS, "start", "stop")
    )


def _extract_short_runs(text: bytes) -> tuple:
    """Extract each line, and each line pair over the chance-match size limit with a line within it.

    Any other pair is kept or removed based on its individual lines, so it needs no separate key.
    """
    lines = _non_blank_lines(text)
    sizes = list(map(len, lines))
    pair_starts = [
        start
        for start, pair_sizes in enumerate(pairwise(sizes))
        if min(pair_sizes) <= MAX_CHANCE_MATCH_BYTES < sum(pair_sizes)
    ]
    keys = hash_items(
        lines + [b"\n".join(lines[start : start + 2]) for start in pair_starts]
    )
    starts = [*range(len(lines)), *pair_starts]
    stops = [*range(1, len(lines) + 1), *(start + 2 for start in pair_starts)]
    is_tiny = [size <= MAX_CHANCE_MATCH_BYTES for size in sizes] + [False] * len(
        pair_starts
    )
    return keys.view(np.int64), starts, stops, is_tiny


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in map(bytes.strip, text.split(b"\n")) if line]


def _fingerprints(gram: int, window: int, text: bytes) -> tuple:
    """Return each fingerprint's key, position, and the line hashes before and from there on."""
    hashes = hash_items(_non_blank_lines(text))
    fingerprints = winnow(hashes, gram, window)
    signed_hashes = hashes.view(np.int64).tolist()
    positions = fingerprints.position.tolist()
    above = [
        signed_hashes[start:pos][::-1]
        for start, pos in zip(fingerprints.start.tolist(), positions)
    ]
    below = [
        signed_hashes[pos : stop + window - 1]
        for pos, stop in zip(positions, fingerprints.stop.tolist())
    ]
    return fingerprints.key, fingerprints.position, above, below


def _match_length(side: str) -> Column:
    """Count consecutive lines matching the first occurrence on one side of the fingerprint."""
    is_match = F.zip_with(
        side, f"first.{side}", lambda current, first: current.eqNullSafe(first)
    )
    return (F.array_position(F.array_append(is_match, False), False) - 1).cast("int")


def _find_repeats_beyond_match(matches: DataFrame, window: int) -> DataFrame:
    """Find repeats among the windows that extend beyond their matched range."""
    top, line = F.col("top"), F.col("line")
    windows = (
        matches.withColumn(
            "line", F.explode(F.sequence(top, top + F.size("lines") - window))
        )
        .filter((line < F.col("start")) | (line + window > F.col("stop")))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            line,
            F.slice("lines", line - top + 1, window).alias("key"),
        )
    )
    repeats = with_first_occurrence(windows, [*DOCUMENT_KEY_COLUMNS, "line"]).filter(
        "not is_first"
    )
    return repeats.select(
        *DOCUMENT_KEY_COLUMNS, line.alias("start"), (line + window).alias("stop")
    )


def _delete(text: bytes | None, runs: list[dict] | None) -> tuple:
    if not text:
        return text, 0, 0, []
    lines = text.split(b"\n")
    non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
    removed_runs = merged(runs)
    kept_lines = []
    cursor = 0
    for start, stop in removed_runs:
        kept_lines += lines[cursor : non_blank_indices[start]]
        cursor = non_blank_indices[stop - 1] + 1
    n_removed = sum(stop - start for start, stop in removed_runs)
    return (
        b"\n".join(kept_lines + lines[cursor:]),
        len(non_blank_indices),
        n_removed,
        removed_runs,
    )
