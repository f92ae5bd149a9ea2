"""Tests for winnowing, suffix automata and substring deduplication against brute force."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerotally.llm.substring_dedup import remove_repeated_spans
from aerotally.llm.suffix_automaton import build_automaton
from aerotally.llm.winnowing import gram_size_for_window, hash_items, winnow
from tests.llm.support import (
    get_covered_positions,
    create_documents_df,
    sort_distinct_documents,
    make_edge_case_rows,
    prose,
    collect_records,
    find_repeated_positions,
)

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


@given(WORDS, st.integers(1, 7))
@settings(database=None, deadline=None)
def test_each_window_has_one_content_defined_fingerprint(words, window_size):
    fingerprints, starts = {}, []
    for key, position, first_start, stop in zip(
        *winnow(hash_items(words), gram_size_for_window(window_size), window_size)
    ):
        for start in range(first_start, stop):
            starts.append(start)
            fingerprint = key, position - start
            assert (
                fingerprints.setdefault(
                    tuple(words[start : start + window_size]), fingerprint
                )
                == fingerprint
            )
    assert starts == list(range(len(words) - window_size + 1))


@given(st.lists(WORDS, max_size=3), WORDS)
@settings(database=None, deadline=None)
def test_matching_statistics_give_longest_match_within_one_passage(passages, words):
    def is_substring(span: list[bytes]) -> bool:
        return not span or any(
            b"".join(span) in b"".join(passage) for passage in passages
        )

    automaton = build_automaton(b" ".join(passage) for passage in passages)
    assert automaton.matching_statistics(words).tolist() == [
        max(
            length
            for length in range(stop + 1)
            if is_substring(words[stop - length : stop])
        )
        for stop in range(1, len(words) + 1)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 100_000, 1 << 30])
def test_span_removal_matches_brute_force_at_any_broadcast_limit(
    spark, broadcast_bytes
):
    rng = Random(1)
    long_text = prose(rng, 3000)
    rows = [(doc_id, " ".join(rng.choices("abc", k=60))) for doc_id in range(-20, 20)]
    rows += [
        (30, "x y " * 200),
        (31, f"{long_text}\n{prose(rng, 100_000)}\t{long_text}"),
    ]
    rows += make_edge_case_rows(prose(rng, 30))
    docs_df = create_documents_df(spark, rows, "removed_spans", "N_WORDS").withColumn(
        "before", F.col("text")
    )
    options = {"min_words": 7, "shard_bytes": 2000, "broadcast_bytes": broadcast_bytes}
    result = collect_records(remove_repeated_spans(docs_df, **options))

    sorted_docs = sort_distinct_documents(rows)
    expected = dict(
        zip(
            sorted_docs,
            find_repeated_positions(
                [(text or "").split() for _, text in sorted_docs], 7
            ),
        )
    )
    assert Counter((row["doc_id"], row["before"]) for row in result) == Counter(rows)
    for row in result:
        words, removed_positions = (row["before"] or "").split(), expected[
            row["doc_id"], row["before"]
        ]
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert get_covered_positions(row["removed_spans"]) == removed_positions
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert (
            row["text"].split() == remaining_words
            if removed_positions
            else row["text"] == row["before"]
        )


def test_span_removal_requires_twenty_words_and_preserves_whitespace(spark):
    words = [f"w{i}" for i in range(20)]
    twenty_words = " ".join(words)
    nineteen_words = " ".join(words[:19])
    rows = [
        (1, twenty_words),
        (2, f"{nineteen_words} other"),
        (3, f"a b\t\tc\n{twenty_words}  d\n\ne"),
    ]
    result = collect_records(remove_repeated_spans(create_documents_df(spark, rows)))
    assert {row["doc_id"]: row["text"] for row in result} == dict(rows) | {
        3: "a b\t\tc\nd\n\ne"
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_records(remove_repeated_spans(create_documents_df(spark, []))) == []
