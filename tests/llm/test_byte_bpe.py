"""Tests that tree-reduction BPE matches tiktoken's token ids and decodes to the original bytes."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotally.llm import byte_bpe
from aerotally.llm.byte_bpe import (
    build_vocabulary,
    decode,
    encode,
    read_ranks,
    round_trip,
)
from aerotally.llm.pieces import SPLIT_PATTERN, find_piece_starts
from aerotally.llm.tables import RANK_FILE, load_vocabulary
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    collect_records,
)

EDGE_CASE_TEXT = st.text("  ''stremvld1²._\n\t\x00\x1c\x85 é中😀", max_size=24)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    ranks = read_ranks(Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("plain", **options).encode_ordinary


@given(st.lists(EDGE_CASE_TEXT, max_size=5))
@settings(database=None, deadline=None, max_examples=300)
def test_pretokenization_matches_split_pattern_per_text(vocabulary, texts):
    joined = "".join(texts)
    starts = find_piece_starts(
        joined, np.cumsum([0, *map(len, texts)]), vocabulary.kinds
    ).tolist()
    pieces = [joined[start:stop] for start, stop in zip(starts, [*starts[1:], None])]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@given(
    st.lists(
        EDGE_CASE_TEXT | st.text("aeht", max_size=80) | st.text("!.", max_size=80),
        max_size=5,
    )
)
@settings(database=None, deadline=None)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("unit", ["a", " ", "ab", "0", "中", "the ", "<|endoftext|>"])
def test_long_runs_match_tiktoken_across_leaf_boundaries(
    vocabulary, expected_ids, monkeypatch, unit
):
    monkeypatch.setattr(byte_bpe, "LEAF_CHARACTERS", 1000)
    texts = [f" {unit * 3001}x", unit]
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == list(
        map(expected_ids, texts)
    )


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    rows = [
        (1, prose(Random(1), 100_000)),
        *make_edge_case_rows("It's 2 o'clock,\r\n naïve 中文"),
    ]
    docs = create_documents_df(spark, rows, "token_ids", "decoded")
    for result in decode(encode(docs, vocabulary), vocabulary), round_trip(
        docs, vocabulary
    ):
        result = collect_records(result)
        assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
        for row in result:
            assert row["token_ids"] == expected_ids(row["text"] or "")
            assert row["decoded"] == (row["text"] or "").encode()


def test_handles_empty_input_and_null_token_ids(spark, vocabulary):
    assert collect_records(round_trip(create_documents_df(spark, []), vocabulary)) == []
    null_ids_df = spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS token_ids")
    assert collect_records(decode(null_ids_df, vocabulary)) == [
        {"token_ids": None, "decoded": None}
    ]


def test_decode_rejects_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([10**6]))


def test_build_vocabulary_rejects_unreachable_merge_ranks():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="cannot be reached"):
        build_vocabulary(byte_ranks | {b"abc": 256, b"ab": 257})
