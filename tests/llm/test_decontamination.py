"""Tests for benchmark contamination detection against a brute-force reference."""

import re
from collections import Counter
from random import Random

import pytest

from aerotally.llm import decontamination
from aerotally.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    get_covered_positions,
    create_documents_df,
    make_edge_case_rows,
    prose,
    collect_records,
)


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text: str | None, items: list, window_size: int) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(window_size, len(item))
        ngrams = {
            item[start : start + size] for start in range(len(item) - size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        frozenset(hit_positions),
        tuple(sorted(matched_ids - {None})),
    )


@pytest.mark.parametrize("bitmap_bits", [0, decontamination.MAX_BITMAP_BITS])
def test_hits_match_brute_force_even_with_saturated_bitmap(
    spark, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", bitmap_bits)
    random = Random(1)

    def generate_text(n_words: int) -> str:
        return "".join(random.choices(["a ", "A, ", "b_", "é\n", "É-"], k=n_words))

    passage = prose(random, 12)
    items = [
        (item_id, generate_text(size))
        for item_id, size in enumerate([3, 4, 5, 6, 7, 40, 40])
    ]
    items += [(10, passage), (10, passage), (None, "lone"), (11, None), (12, "?!")]
    rows = [(doc_id, generate_text(60)) for doc_id in range(30)] + make_edge_case_rows(
        passage.upper()
    )
    rows += [(40, f"{prose(random, 50_000)} {passage}"), (41, "Lone")]
    docs = create_documents_df(spark, rows, "n_hit")
    result = collect_records(
        find_contamination(docs, create_benchmark_df(spark, items), window=6)
    )

    def summarize_row(row: dict) -> tuple:
        hit_positions = frozenset(get_covered_positions(row["hit_spans"]))
        item_ids = tuple(row["item_ids"])
        return row["doc_id"], row["n_words"], row["n_hit"], hit_positions, item_ids

    expected = Counter(
        (doc_id, *brute_force_contamination(text, items, 6)) for doc_id, text in rows
    )
    assert Counter(map(summarize_row, result)) == expected


def test_drops_documents_with_ten_word_overlap_but_not_nine(spark):
    words = [f"w{i}" for i in range(15)]
    rows = [(1, " ".join(words[:9])), *make_edge_case_rows(" ".join(words[5:]))]
    clean_docs = drop_contaminated(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(1, " ".join(words))]),
    )
    assert Counter(row["doc_id"] for row in collect_records(clean_docs)) == Counter(
        [1, 901, 902, 903, None]
    )


def test_instruction_shared_by_many_items_matches_once_per_occurrence(spark):
    instruction = " ".join(f"w{i}" for i in range(10))
    items = create_benchmark_df(
        spark, [(item_id, f"{instruction} q{item_id}") for item_id in range(500)]
    )
    docs = create_documents_df(
        spark, [(doc_id, f"{instruction} gap " * 20) for doc_id in range(30)]
    )

    _, shared_windows = decontamination._find_shared_windows(docs, items, 10)
    assert shared_windows.count() == 30 * 20
    result = collect_records(find_contamination(docs, items))
    assert [(row["n_hit"], row["item_ids"]) for row in result] == [
        (200, [*range(500)])
    ] * 30


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        collect_records(
            find_contamination(
                create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )
    assert collect_records(
        find_contamination(
            create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
        )
    ) == [{"doc_id": 1, "n_words": 2, "n_hit": 0, "hit_spans": [], "item_ids": []}]
