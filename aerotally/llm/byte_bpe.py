"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: two encodings can be combined into the encoding of the concatenated text
by re-encoding only a window around their boundary. Each text is therefore split recursively, the
halves are encoded, and the results are combined bottom-up. Standard BPE, which is quadratic, runs
only on leaves and boundary windows. The reduction is vectorized over a batch's distinct pieces.

Combining is exact because a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of its own bytes. (The first merge across two adjacent tokens would
also occur with that pair in isolation.) If re-encoding preserves a window's first and last tokens,
every pair outside it is unchanged and the result is correct. Otherwise the window is doubled.

Merges never cross a boundary between split pattern matches, so those encodings are simply
concatenated. Decoding only requires concatenation at any boundary.
"""

import base64
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import batch_udf
from aerotally.llm.frames import text_bytes, with_struct_fields
from aerotally.llm.pieces import (
    END_OF_PIECE,
    build_character_classes,
    find_piece_starts,
)
from aerotally.llm.spans import find_equal_runs

MAX_RANK_FILE_BYTES = 32 << 20
LEAF_CHARACTERS = 1 << 22
LEAF_BYTES = 8
LEAF_TOKENS = 1 << 12

# Encodings store one marker per byte: the token ID at a token's first byte, and INSIDE elsewhere.
INSIDE = -1
NO_MERGE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """BPE lookup tables.

    ``tokens`` is indexed by token ID. ``merged`` holds the resulting token ID for each entry in
    ``pairs``, followed by a ``NO_MERGE`` sentinel.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    kinds: np.ndarray

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token IDs for each text."""
        if sum(map(len, texts)) > LEAF_CHARACTERS:
            if midpoint := len(texts) // 2:
                return self.encode(texts[:midpoint]) + self.encode(texts[midpoint:])
            if boundary := END_OF_PIECE.search(texts[0], len(texts[0]) // 2):
                halves = [texts[0][: boundary.end()], texts[0][boundary.end() :]]
                return [np.concatenate(self.encode(halves))]
        return self._encode_pieces(texts)

    def decode(self, ids: pa.Array) -> bytes:
        """Decode ``ids`` to bytes, raising an error for null or unknown token IDs."""
        if len(ids) > LEAF_TOKENS:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        tokens = self.tokens.take(ids)
        if tokens.null_count:
            raise ValueError("An id is null or stands for no token.")
        return tokens.buffers()[2].to_pybytes()[: tokens.total_values_length]

    def reduce(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token IDs for each piece. ``pieces`` must be an unsliced binary array."""
        offsets = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1)
        byte_ids = self.byte_ids.take(
            np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
        )
        markers = byte_ids.copy()
        self._reduce(byte_ids, markers, offsets[:-1], offsets[1:])
        token_starts = (markers != INSIDE).nonzero()[0]
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets), markers[token_starts]
        )

    def _encode_pieces(self, texts: list[str]) -> list[np.ndarray]:
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        starts = find_piece_starts(joined, text_offsets, self.kinds)
        data = joined.encode()
        is_char_start = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        byte_offsets = np.append(is_char_start.nonzero()[0][starts], len(data)).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.binary(), len(starts), buffers
        ).dictionary_encode()
        encoded = self.reduce(pieces.dictionary).take(pieces.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(starts, text_offsets)
        ]
        return np.split(encoded.values.to_numpy(), token_offsets)[1:-1]

    def _reduce(
        self,
        byte_ids: np.ndarray,
        markers: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> None:
        """Recursively encode the given ranges of ``byte_ids``, updating ``markers`` in place."""
        is_leaf = stops - starts <= LEAF_BYTES
        positions, window_ids = _expand_ranges(starts[is_leaf], stops[is_leaf])
        markers[positions] = self._merge(byte_ids[positions], window_ids)
        if not is_leaf.all():
            starts, stops = starts[~is_leaf], stops[~is_leaf]
            mids = starts + (stops - starts) // 2
            self._reduce(
                byte_ids, markers, np.append(starts, mids), np.append(mids, stops)
            )
            self._join(byte_ids, markers, np.array([starts, mids, stops]))

    def _join(
        self, byte_ids: np.ndarray, markers: np.ndarray, nodes: np.ndarray
    ) -> None:
        """Combine each node's encoded halves. ``nodes`` has rows of starts, midpoints and stops."""
        offsets = np.append((markers != INSIDE).nonzero()[0], len(markers))
        nodes, radius = np.searchsorted(offsets, nodes), 2
        while nodes.size:
            start, mid, stop = nodes
            low = np.maximum(mid - radius, start)
            high = np.minimum(mid + radius, stop)
            positions, window_ids = _expand_ranges(offsets[low], offsets[high])
            reencoded = self._merge(byte_ids[positions], window_ids)

            unchanged, (window_starts, _) = reencoded == markers[
                positions
            ], find_equal_runs(window_ids)
            left_stable = (low == start) | unchanged[window_starts]
            right_stable = (high == stop) | unchanged[
                window_starts + offsets[high - 1] - offsets[low]
            ]
            is_stable = left_stable & right_stable
            markers[positions[is_stable[window_ids]]] = reencoded[is_stable[window_ids]]
            nodes, radius = nodes[:, ~is_stable], 2 * radius

    def _merge(self, ids: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Apply all BPE merges within each window, lowest rank first, and return the markers."""
        markers = ids.copy()
        positions = np.arange(len(ids), dtype=np.int32)
        ranks = np.full(len(ids), NO_MERGE, np.int32)
        stale = positions[:-1]
        while len(positions):
            stale = stale[window_ids[stale] == window_ids[stale + 1]]
            pairs = _pack_pair(
                markers[positions[stale]].astype(np.int64),
                markers[positions[stale + 1]],
            )
            ranks[stale] = self.merged[self.pairs.get_indexer(pairs)]

            starts, stops = find_equal_runs(window_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), stops - starts)
            is_active = min_ranks != NO_MERGE
            selected = _drop_overlapping_pairs(
                (is_active & (ranks == min_ranks)).nonzero()[0]
            )
            markers[positions[selected]], markers[positions[selected + 1]] = (
                ranks[selected],
                INSIDE,
            )

            is_stale = np.zeros(len(positions), bool)
            is_stale[selected] = is_stale[selected - 1] = True
            ranks[selected] = NO_MERGE
            is_active[selected + 1] = False
            active = is_active.nonzero()[0]
            positions = positions[active]
            window_ids = window_ids[active]
            ranks = ranks[active]
            stale = is_stale[active[:-1]].nonzero()[0]
        return markers


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank (also its ID) per line."""
    if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor.")
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_vocabulary(ranks: Mapping[bytes, int]) -> Vocabulary:
    """Build a vocabulary from ``ranks``, which must be consistent with BPE training.

    Every byte must be a token, and every other token must result from applying lower-ranked merges
    to its bytes. A merge then never enables a lower-ranked one, so all merges of the same rank can
    be applied at once.
    """
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("Some single byte is no token.")
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    merge_ranks = {
        token: rank if len(token) > 1 else -1 for token, rank in ranks.items()
    }
    merges = {}
    for token, rank in ranks.items():
        tokens[rank] = token
        for i in range(1, len(token)):
            if (
                merge_ranks.get(token[:i], rank) < rank
                and merge_ranks.get(token[i:], rank) < rank
            ):
                merges[_pack_pair(ranks[token[:i]], ranks[token[i:]])] = rank
    vocabulary = Vocabulary(
        pa.array(tokens, pa.binary()),
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        pd.Index(np.fromiter(merges, np.int64)),
        np.array([*merges.values(), NO_MERGE], np.int32),
        build_character_classes(),
    )
    all_tokens = pa.array(filter(None, ranks), pa.binary())
    if len(vocabulary.reduce(all_tokens).values) != len(all_tokens):
        raise ValueError(
            "Some token cannot be reached by merging tokens of lower rank."
        )
    return vocabulary


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text``. Null or empty text yields an empty array.

    No special tokens are used. Invalid UTF-8 is treated as the Unicode replacement character.
    """
    return docs.withColumn(
        "token_ids",
        _make_tokenizer_udf(docs, vocabulary, _encode, "array<int>")(text_bytes()),
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, preserving nulls."""
    return rows.withColumn(
        "decoded",
        _make_tokenizer_udf(rows, vocabulary, _decode, "binary")(F.col("token_ids")),
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    def encode_and_decode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
        ids = _encode(vocabulary, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(vocabulary, ids)], ["token_ids", "decoded"]
        )

    udf = _make_tokenizer_udf(
        docs, vocabulary, encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return with_struct_fields(docs, udf(text_bytes()))


def _make_tokenizer_udf(
    rows: DataFrame,
    vocabulary: Vocabulary,
    step: Callable[[Vocabulary, pa.Array], pa.Array],
    return_type: str,
) -> Callable[..., Column]:
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    return batch_udf(
        lambda values: step(Vocabulary(*broadcast_vocab.value), values), return_type
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = vocabulary.encode(
        [text.decode(errors="replace") for text in texts.to_pylist()]
    )
    return pa.array(ids, pa.list_(pa.int32()))


def _decode(vocabulary: Vocabulary, rows: pa.Array) -> pa.Array:
    decoded = [vocabulary.decode(ids.values) if ids.is_valid else None for ids in rows]
    return pa.array(decoded, pa.binary())


def _pack_pair(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    return left << 32 | right


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the given ranges and the index of the range it belongs to."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return np.arange(len(range_ids)) + (stops - sizes.cumsum())[range_ids], range_ids


def _drop_overlapping_pairs(pair_positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), leftmost first."""
    indices = np.arange(len(pair_positions))
    run_starts, run_stops = find_equal_runs(pair_positions - indices)
    return pair_positions[
        (indices - np.repeat(run_starts, run_stops - run_starts)) & 1 == 0
    ]
