"""Classify pages as allowed or blocked based only on their URL.

Manual rules take precedence. Otherwise, the host and path are segmented into words and scored with
multinomial naive Bayes. Word segmentation lets a token learned from ``best-casino.example``
generalize to ``luckycasinonight.example``. The model is a table of token weights applied with a
join, so the vocabulary size is unbounded.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.frames import join_lookup, join_keys_by_name
from aerotally.llm.scratch import materialize
from aerotally.llm.segmentation import letter_runs, segment

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Minimum count for an added word, as a fraction of the total word count.
ADDED_WORD_SHARE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Log odds of blocking: the ``prior``, and a ``weight`` for each ``token`` in ``weights``."""

    prior: float
    weights: DataFrame


def with_url_words(
    pages: DataFrame, word_counts: DataFrame, extra_words: Sequence[str] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``host_words`` and ``path_words`` columns parsed from ``url``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query and
    fragment. Both are empty if the URL is null or has no ``://``. Word segmentation uses the
    frequencies in ``word_counts``, with ``extra_words`` treated as common words.
    """
    host = F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH, 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH, 2)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})

    url_parts = parsed.select(
        F.explode(F.array("host", "path")).alias("part")
    ).distinct()
    runs = F.posexplode(letter_runs("part")).alias("position", "name")
    names = materialize(
        url_parts.withColumn("key", _digest("part")).select("key", runs)
    )
    segmented = materialize(
        segment(names, _extend_word_counts(materialize(word_counts), extra_words)).hint(
            "rebalance"
        )
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("position", "words")))["words"]
    words = materialize(
        names.join(segmented, "name")
        .groupBy("key")
        .agg(F.flatten(ordered_words).alias("words"))
    )
    for part in ("host", "path"):
        words_col = f"{part}_words"
        parsed = join_lookup(
            parsed, words.toDF("key", words_col), {"key": _digest(part)}
        )
        parsed = parsed.withColumn(words_col, F.coalesce(words_col, F.array()))
    return parsed


def fit_url_model(examples: DataFrame, is_blocked: Column) -> UrlModel:
    """Fit a naive Bayes model on ``examples``, the output of ``with_url_words``.

    Rows where ``is_blocked`` is null are ignored. Unless both classes are present, all token
    weights are zero and predictions depend only on the prior.
    """
    labelled = examples.select(
        is_blocked.alias("label"), _tokens().alias("tokens")
    ).dropna()
    class_counts = F.count_if("label").alias("blocked"), F.count_if(
        ~F.col("label")
    ).alias("allowed")
    url_counts = labelled.agg(*class_counts).first()
    tokens = labelled.select("label", F.explode("tokens").alias("token"))
    token_counts = materialize(
        tokens.groupBy("token").agg(*class_counts).hint("rebalance")
    )
    blocked_total, allowed_total = [
        total or 0 for total in token_counts.groupBy().sum().first()
    ]

    weight = F.lit(0.0)
    if blocked_total and allowed_total:
        # Smooth in proportion to class size so that rare tokens do not favour the minority class.
        smoothing = 2 / (blocked_total + allowed_total)
        weight = F.log(
            (F.col("blocked") / blocked_total + smoothing)
            / (F.col("allowed") / allowed_total + smoothing)
        )
    prior = math.log((url_counts.blocked + 1) / (url_counts.allowed + 1))
    return UrlModel(prior, token_counts.select("token", weight.alias("weight")))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``block_log_odds``, ``rule`` and ``verdict`` to the output of ``with_url_words``.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a page
    is blocked when its log odds are positive. Out-of-vocabulary tokens have zero weight, and a null
    or empty URL is scored by the prior alone. Duplicate rows are kept and get the same verdict.
    """
    url_key = _digest(F.concat("host", "path"))
    distinct_urls = pages.select(
        url_key.alias("key"), _tokens().alias("tokens")
    ).distinct()
    tokens = distinct_urls.select("key", F.explode_outer("tokens").alias("token"))
    # Sum as decimals so that the result does not depend on row order.
    weight_sum = F.sum(F.coalesce("weight", F.lit(0)).cast("decimal(18, 12)")).cast(
        "double"
    )
    scores = join_lookup(tokens, model.weights, join_keys_by_name("token")).groupBy(
        "key"
    )
    scores = scores.agg((weight_sum + model.prior).alias("block_log_odds"))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = [
        F.when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
    ]
    rule_verdicts = [F.when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]
    model_verdict = F.when(F.col("block_log_odds") > 0, BLOCK).otherwise(ALLOW)
    no_rule = F.lit(None).cast("string")
    return join_lookup(pages, scores, {"key": url_key}).withColumns(
        {
            "rule": F.coalesce(*rule_names, no_rule),
            "verdict": F.coalesce(*rule_verdicts, model_verdict),
        }
    )


def _matches_rule(rule: Rule) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    return dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path)


def _tokens() -> Column:
    """Combine host and path words, prefixing path words with ``/`` to weight them separately."""
    path_tokens = F.transform("path_words", lambda word: F.concat(F.lit("/"), word))
    return F.concat("host_words", path_tokens)


def _digest(text: Column | str) -> Column:
    """Hash text into a compact join key, to avoid repeating a long path for each of its words."""
    return F.unhex(F.sha2(text, 256))


def _extend_word_counts(word_counts: DataFrame, words: Sequence[str]) -> DataFrame:
    if not words:
        return word_counts
    min_count = F.ceil(F.sum("count") * ADDED_WORD_SHARE)
    max_existing_count = F.max(F.when(F.col("word").isin(*words), F.col("count")))
    added_counts = word_counts.agg(
        F.greatest(min_count, max_existing_count, F.lit(1)).alias("count")
    )
    added_counts = added_counts.select(
        F.explode(F.lit(sorted(set(words)))).alias("word"), "count"
    )
    return word_counts.filter(~F.col("word").isin(*words)).unionByName(added_counts)
