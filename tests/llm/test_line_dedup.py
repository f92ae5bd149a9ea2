"""Tests for line-level deduplication against a brute-force reference."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from aerotally.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    get_covered_positions,
    create_documents_df,
    sort_distinct_documents,
    make_edge_case_rows,
    collect_records,
    find_repeated_positions,
)


def split_nonblank_lines(text: str | None) -> list[str]:
    return [line.strip() for line in (text or "").split("\n") if line.strip()]


@pytest.mark.parametrize("min_lines", [1, 3, 6])
def test_line_dedup_matches_brute_force(spark, min_lines):
    random = Random(min_lines)
    line_pool = ["a", " a\r", "b", "c d", ""]
    rows = [
        (doc_id, "\n".join(random.choices(line_pool, k=25))) for doc_id in range(40)
    ]
    rows += [(50, "\n".join(str(i % 15_000) for i in range(20_000)))]
    rows += make_edge_case_rows(
        "\n".join(
            "menu"[:size] * repeats for size in (2, 3, 4) for repeats in (1, 2, 3)
        )
    )
    docs = create_documents_df(spark, rows, "removed_runs", "n_lines").withColumn(
        "before", F.col("text")
    )
    result = collect_records(remove_repeated_lines(docs, min_lines=min_lines))

    sorted_docs = sort_distinct_documents(rows)
    repeated_positions = find_repeated_positions(
        [split_nonblank_lines(text) for _, text in sorted_docs], min_lines
    )
    expected = dict(zip(sorted_docs, repeated_positions))
    assert Counter((row["doc_id"], row["before"]) for row in result) == Counter(rows)
    for row in result:
        lines, removed = (
            split_nonblank_lines(row["before"]),
            expected[row["doc_id"], row["before"]],
        )
        assert (row["n_lines"], row["n_removed"]) == (len(lines), len(removed))
        assert get_covered_positions(row["removed_runs"]) == removed
        expected_lines = [line for i, line in enumerate(lines) if i not in removed]
        assert (
            split_nonblank_lines(row["text"]) == expected_lines
            if removed
            else row["text"] == row["before"]
        )


def test_line_dedup_with_default_thresholds_matches_brute_force(spark):
    random = Random(0)
    line_pool = [
        f"{i:x}".ljust(random.choice([1, 3, 7, 12, 13]), ".") for i in range(900)
    ]
    passages = [
        "\n".join(random.choices(line_pool, k=random.randint(1, 4))) for _ in range(300)
    ]
    rows = [
        (doc_id, " \n\n".join(random.choices(passages, k=random.randint(1, 6))))
        for doc_id in range(150)
    ]
    rows += make_edge_case_rows("one line that stands alone")
    docs = create_documents_df(spark, rows).withColumn("before", F.col("text"))
    result = collect_records(remove_repeated_lines(docs))

    sorted_docs = sort_distinct_documents(rows)
    occurrences_by_run = defaultdict(list)
    expected = defaultdict(set)
    for document in sorted_docs:
        lines = split_nonblank_lines(document[1])
        for start, stop in combinations(range(len(lines) + 1), 2):
            occurrences_by_run[tuple(lines[start:stop])].append(
                (document, range(start, stop))
            )
    for run, occurrences in occurrences_by_run.items():
        if len(run) >= 3 or len("".join(run)) > 12 or len(occurrences) > 3:
            for document, positions in occurrences[1:]:
                expected[document].update(positions)

    assert Counter((row["doc_id"], row["before"]) for row in result) == Counter(rows)
    for row in result:
        lines, removed = (
            split_nonblank_lines(row["before"]),
            expected[row["doc_id"], row["before"]],
        )
        assert (get_covered_positions(row["removed_runs"]), row["n_removed"]) == (
            removed,
            len(removed),
        )
        expected_lines = [line for i, line in enumerate(lines) if i not in removed]
        assert (
            split_nonblank_lines(row["text"]) == expected_lines
            if removed
            else row["text"] == row["before"]
        )


def test_removes_short_lines_only_if_frequent_across_distinct_rows(spark):
    rows = [(doc_id, "Home") for doc_id in range(4)] + [
        (4, "Yes."),
        (5, "Yes."),
        (6, "Yes."),
    ] * 3
    result = collect_records(remove_repeated_lines(create_documents_df(spark, rows)))
    assert sorted(row["doc_id"] for row in result if row["n_removed"]) == [1, 2, 3]


def test_removes_blank_lines_only_within_duplicate_runs(spark):
    rows = [(1, "a\nb\nc"), (2, "x\n\na\n\nb\nc\n\ny"), (3, "a\nb\nz")]
    result = collect_records(remove_repeated_lines(create_documents_df(spark, rows)))
    assert {row["doc_id"]: row["text"] for row in result} == dict(rows) | {
        2: "x\n\n\ny"
    }


def test_handles_empty_input(spark):
    assert collect_records(remove_repeated_lines(create_documents_df(spark, []))) == []


def test_rejects_min_lines_below_one(spark):
    with pytest.raises(ValueError, match="at least one"):
        remove_repeated_lines(create_documents_df(spark, []), min_lines=0)
