"""Tests for URL parsing, word segmentation and classification. All hosts are synthetic."""

from collections import Counter

import pytest

from aerotally.llm.queries import URL_RULES
from aerotally.llm.scratch import materialize
from aerotally.llm.segmentation import count_words, segment
from aerotally.llm.url_filter import fit_url_model, classify_urls, with_url_words
from tests.llm.support import create_documents_df, collect_records
from tests.support.comparing import collect_sorted_rows

TEXT = "Best casino, lucky night; garden news. The the the men them en test org com example"
LONG_PATH = "/" + "gardennews" * 500

# Maps each URL to its expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.ORG/es/1?x=/#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://casino.org/": ("casino.org", "/", "org/", "allow"),
    "http://casino.org?to=http://a.org/": ("casino.org", "", None, "block"),
    "http://news.com/de/#top": ("news.com", "/de/", "com/de/", "block"),
    "http://Énews.com:80/de/": ("Énews.com:80", "/de/", None, "allow"),
    "http://luckycasinonight.test/": ("luckycasinonight.test", "/", None, "block"),
    "http://luckygardennight.test/": ("luckygardennight.test", "/", None, "allow"),
    f"http://news.test{LONG_PATH}": ("news.test", LONG_PATH, None, "allow"),
    "casino.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def word_counts(spark):
    return materialize(
        count_words(create_documents_df(spark, [(1, TEXT), (2, TEXT), (3, None)]))
    )


def create_pages_df(spark, rows):
    docs_df = create_documents_df(
        spark, rows, "host", "rule", "verdict", "host_words", "token"
    )
    return docs_df.withColumnsRenamed({"doc_id": "page_id", "text": "url"})


def test_segments_names_into_most_likely_words(spark, word_counts):
    names = [
        ("luckycasinonight",),
        ("themen",),
        ("bestxqzvnews",),
        ("themen",),
        (None,),
    ]
    assert collect_sorted_rows(
        segment(spark.createDataFrame(names, "name string"), word_counts)
    ) == [
        ("bestxqzvnews", ["best", "xqzv", "news"]),
        ("luckycasinonight", ["lucky", "casino", "night"]),
        ("themen", ["the", "men"]),
    ]


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, word_counts):
    training_rows = [(1, "http://best-casino.test/")] * 4 + [
        (0, "http://garden-news.test/")
    ] * 6
    rows = training_rows + [(None, url) for url in CASES] * 2
    tokenized_df = materialize(
        with_url_words(create_pages_df(spark, rows), word_counts)
    )
    model = fit_url_model(tokenized_df, tokenized_df["page_id"] == 1)
    classified = collect_records(classify_urls(tokenized_df, model, URL_RULES))

    assert Counter((row["page_id"], row["url"]) for row in classified) == Counter(rows)
    for row in classified:
        actual = row["host"], row["path"], row["rule"], row["verdict"]
        assert actual == CASES.get(row["url"], actual)


def test_empty_pages_and_corpus_return_no_rows(spark):
    tokenized_df = with_url_words(
        create_pages_df(spark, []),
        count_words(create_documents_df(spark, [])),
        ["casino"],
    )
    assert (
        collect_records(
            classify_urls(
                tokenized_df, fit_url_model(tokenized_df, tokenized_df["page_id"] == 1)
            )
        )
        == []
    )
