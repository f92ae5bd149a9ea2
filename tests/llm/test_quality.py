"""Tests for the byte-level quality classifier, document statistics and boosted trees."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerotally.llm.boosted_trees import fit_forest
from aerotally.llm.quality_classifier import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    split_into_chunks,
    fit_quality_network,
    score_quality,
    train,
)
from aerotally.llm.quality_rules import (
    STATISTICS,
    apply_quality_rules,
    fit_quality_trees,
    statistics,
)
from tests.llm.support import (
    create_documents_df,
    junk,
    labels,
    make_edge_case_rows,
    prose,
    collect_records,
)


@pytest.fixture(scope="module")
def examples(spark) -> tuple:
    """Return training documents and labels, with prose for odd ids and junk for even ids."""
    rng = Random(1)
    rows = [(doc_id, (junk, prose)[doc_id % 2](rng, 80)) for doc_id in range(120)]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(120)] + [
        (1, 1),
        (None, 0),
        (904, None),
    ]
    return create_documents_df(spark, rows + make_edge_case_rows("text")), labels(
        spark, label_rows
    )


@pytest.mark.parametrize("size", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 2000])
def test_chunks_cover_every_filter_window(size):
    text = Random(size).randbytes(size)
    chunks = split_into_chunks(text)
    assert {len(chunk) for chunk in chunks} == {CHUNK_BYTES}
    assert all(
        any(text[i : i + FILTER_BYTES] in chunk for chunk in chunks)
        for i in range(size)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [weights.shape for weights in train([], np.empty(0), steps=0)]
    network = ByteNetwork(*[rng.normal(0, 0.3, shape) for shape in shapes])
    text = rng.bytes(CHUNK_BYTES)
    gradients = network.gradient(np.frombuffer(text, np.uint8)[None], np.ones(1))
    for name, weights, gradient in zip(network._fields, network, gradients):
        step = rng.normal(0, 1e-7, weights.shape)
        perturbed = network._replace(**{name: weights + step})
        loss_delta = np.log(network.probability(text)) - np.log(
            perturbed.probability(text)
        )
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_network_scores_full_unseen_documents_and_edge_cases(spark, examples):
    rng = Random(2)
    rows = [(doc_id, (junk, prose)[doc_id % 2](rng, 100)) for doc_id in range(20)]
    rows += [
        (20, f"{prose(rng, 2000)} {junk(rng, 40_000)}"),
        *make_edge_case_rows(prose(rng, 90)),
    ]
    network = fit_quality_network(*examples, steps=100)
    scored = collect_records(
        score_quality(create_documents_df(spark, rows, "score"), network)
    )

    assert Counter((row["doc_id"], row["text"]) for row in scored) == Counter(rows)
    scores = {row["text"] or "": row["score"] for row in scored}
    assert all(0 <= row["score"] == scores[row["text"] or ""] <= 1 for row in scored)
    assert all(round(scores[text]) == doc_id % 2 for doc_id, text in rows[:21])


@given(st.text("ab é#| \n\n\r ", max_size=60))
@settings(database=None, deadline=None, max_examples=300)
def test_statistics_match_reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
    ]
    expected = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": text.count("#") + text.count("|"),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }
    assert expected.items() <= dict(zip(STATISTICS, statistics(text.encode()))).items()


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    rng = np.random.default_rng(3)
    features = rng.random((2000, 2))
    is_good = np.sin(12 * features[:, 0]) + 2 * features[:, 1] > 1
    grid = np.stack(
        np.meshgrid(np.linspace(0, 1, 60), np.linspace(0, 1, 20)), -1
    ).reshape(-1, 2)

    def compute_prediction_deltas(constraints: list[int]) -> np.ndarray:
        forest = fit_forest(features, is_good, constraints, trees=20, depth=4)
        assert ((forest.probabilities(features) > 0.5) == is_good).mean() > 0.65
        return direction * np.diff(forest.probabilities(grid).reshape(20, 60))

    assert compute_prediction_deltas([direction, 0]).min() >= 0
    assert compute_prediction_deltas([0, 0]).min() < -0.1


def test_trees_reject_junk_that_passes_base_rules(spark, examples):
    rng = Random(4)
    repeated = f"{prose(rng, 25)} " * 2
    rows = [(1, prose(rng, 49)), (2, prose(rng, 50)), (3, junk(rng, 80))]
    rows += [(4, repeated + prose(rng, 49)), (5, repeated + prose(rng, 50))]
    rows += make_edge_case_rows(prose(rng, 30_000))
    docs_df = create_documents_df(spark, rows, "kept", "n_words")
    result = collect_records(apply_quality_rules(docs_df, fit_quality_trees(*examples)))

    def count_flagged_ids(column: str) -> Counter:
        return Counter(row["doc_id"] for row in result if row[column])

    assert count_flagged_ids("base_failed") == Counter([1, 4, 901, 902, 903, None])
    assert count_flagged_ids("kept") == Counter([2, 5, 904, 904, 905, 905, None])


def test_empty_training_data_gives_neutral_predictions(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, [(1, prose(Random(5), 60))])
    network = fit_quality_network(empty_df, labels(spark, []))
    forest = fit_quality_trees(empty_df, labels(spark, []))
    assert collect_records(score_quality(empty_df, network)) == []
    assert collect_records(apply_quality_rules(empty_df, forest)) == []
    assert collect_records(score_quality(single_doc_df, network))[0]["score"] == 0.5
    assert collect_records(apply_quality_rules(single_doc_df, forest))[0]["kept"]
