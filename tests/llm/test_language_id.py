"""Tests for language identification, using synthetic languages with different alphabets."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerotally.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
    build_output_code,
)
from aerotally.llm.sampling import labelled_sample
from tests.llm.support import (
    create_documents_df,
    labels,
    make_edge_case_rows,
    prose,
    collect_records,
)
from tests.support.comparing import collect_sorted_rows

ALPHABETS_BY_LANGUAGE = {
    f"l{i}": "ae" + "bcdfghjklmnpqrstvwxzéñßж"[2 * i : 2 * i + 5] for i in range(9)
}


def create_labelled_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    random = Random(1)
    languages = enumerate(list(ALPHABETS_BY_LANGUAGE) * 30)
    rows = [
        (doc_id, prose(random, 60, ALPHABETS_BY_LANGUAGE[lang]), lang)
        for doc_id, lang in languages
    ]
    rows += [rows[0], (None, "abc", "ghost"), (-1, "abc", None), (-2, None, "l0")]
    return fit_language_model(create_labelled_df(spark, rows))


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 9, 100])
def test_codeword_hamming_distance_exceeds_half_code_length(languages):
    codebook = build_output_code(languages)
    assert all(
        (left != right).mean() > 0.5 for left, right in combinations(codebook, 2)
    )


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook = build_output_code(4)
    uniform_model = LanguageModel(
        list("abcd"), codebook, np.ones(codebook.shape), np.empty(0)
    )
    for bit in range(codebook.shape[1]):
        assert (
            uniform_model.decode(
                3 * codebook[2] * np.where(np.arange(7) == bit, -1, 1)
            ).argmax()
            == 2
        )

    margins = codebook[2] * [-30, 1, 1, 1, 1, 1, 1]
    weighted_model = uniform_model._replace(
        reliability=np.ones(codebook.shape) * [0.01, 1, 1, 1, 1, 1, 1]
    )
    assert uniform_model.decode(margins).argmax() != 2
    assert weighted_model.decode(margins).argmax() == 2


def test_classifies_unseen_texts(spark, model):
    random = Random(2)
    rows = [
        (0, prose(random, 30, ALPHABETS_BY_LANGUAGE[lang]).upper(), lang)
        for lang in list(ALPHABETS_BY_LANGUAGE) * 10
    ]
    for row in collect_records(
        identify_language(create_labelled_df(spark, rows), model)
    ):
        assert (row["lang_pred"], row["ambiguous"]) == (row["lang"], False)
    assert model.languages == list(ALPHABETS_BY_LANGUAGE)


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    random = Random(3)
    mixed_text = f"{prose(random, 3000, ALPHABETS_BY_LANGUAGE['l0'])} {prose(random, 40_000, ALPHABETS_BY_LANGUAGE['l5'])}"
    rows = [
        (1, mixed_text),
        (2, "12 ½ €!"),
        (3, "中文"),
        *make_edge_case_rows(prose(random, 50, ALPHABETS_BY_LANGUAGE["l2"])),
    ]
    result = collect_records(
        identify_language(create_documents_df(spark, rows, "score", "lang"), model)
    )

    assert all(0 <= row["score"] <= 1 for row in result)
    assert Counter(row["doc_id"] for row in result if row["ambiguous"]) == Counter(
        [2, 3, 901, 902, 903, None]
    )
    prediction_counts = Counter(
        row["lang_pred"] for row in result if row["doc_id"] != 3
    )
    assert prediction_counts == {"l5": 1, "und": 5, "l2": 5}


@pytest.mark.parametrize(("rows", "answer"), [([], "und"), ([(1, "abc", "l0")], "l0")])
def test_handles_fewer_than_two_training_languages(spark, rows, answer):
    trivial_model = fit_language_model(create_labelled_df(spark, rows))
    (row,) = collect_records(
        identify_language(create_documents_df(spark, [(1, "abc")]), trivial_model)
    )
    assert row["lang_pred"] == answer
    assert (
        collect_records(
            identify_language(create_documents_df(spark, []), trivial_model)
        )
        == []
    )


def test_sample_size_is_capped_globally_or_per_label(spark):
    docs = create_documents_df(spark, [(doc_id, "text") for doc_id in range(300)] * 2)
    doc_labels = labels(
        spark, [(doc_id, int(doc_id < 3)) for doc_id in range(900)] + [(None, 1)]
    )
    assert labelled_sample(docs, doc_labels, 10).count() == 10
    stratified_sample = labelled_sample(docs, doc_labels, 10, per_label=True)
    assert collect_sorted_rows(
        stratified_sample.groupBy("label").agg(F.count("*"))
    ) == [(0, 10), (1, 3)]
