"""Word segmentation for concatenated names such as ``cheapflightdeals``.

The Viterbi algorithm finds the most likely split under a unigram model of corpus word frequencies.
Each name's substrings are joined against the word count table, so that table can be of any size.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import flat_map, value_udf

MAX_WORD_LETTERS = 24
# A one-letter unknown word gets a pseudocount of 1; each extra letter makes it 10x less likely.
UNKNOWN_LETTER_COST = math.log(10)


def letter_runs(text: Column | str) -> Column:
    """Extract the maximal runs of letters from ``text``, lowercased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` in the corpus with its ``count``."""
    return (
        docs.select(F.explode(letter_runs("text")).alias("word"))
        .groupBy("word")
        .count()
    )


def segment(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Split each distinct ``name`` into ``words`` of at most ``MAX_WORD_LETTERS`` letters.

    ``word_counts`` must have one row per word and is read twice. Ties are broken in favour of the
    split with the longer last word.
    """
    total = word_counts.agg(F.sum("count")).first()[0] or 0
    names = names.select("name", F.xxhash64("name").alias("key")).dropna().distinct()
    known_words = (
        flat_map(names, _substrings, ["name"], "word string", ["key"])
        .join(word_counts, "word")
        .groupBy("key")
        .agg(F.collect_list(F.struct("word", "count")).alias("known"))
    )
    segment_udf = value_udf(partial(_viterbi, total), "array<string>")
    return names.join(known_words, "key", "left").select(
        "name", segment_udf("name", "known").alias("words")
    )


def _candidate_starts(stop: int) -> range:
    return range(max(stop - MAX_WORD_LETTERS, 0), stop)


def _substrings(name: str) -> tuple[list[str]]:
    substrings = {
        name[start:stop]
        for stop in range(len(name) + 1)
        for start in _candidate_starts(stop)
    }
    return (sorted(substrings),)


def _viterbi(total: int, name: str, known: list[dict] | None) -> list[str]:
    log_counts = {entry["word"]: math.log(entry["count"] + 1) for entry in known or ()}
    # Even with a tiny corpus, an extra word must cost more than an extra letter.
    word_cost = math.log(total + 100)
    best = [(0.0, 0)]
    for stop in range(1, len(name) + 1):
        candidates = []
        for start in _candidate_starts(stop):
            log_count = log_counts.get(
                name[start:stop], -UNKNOWN_LETTER_COST * (stop - start - 1)
            )
            candidates.append((best[start][0] + word_cost - log_count, start))
        best.append(min(candidates))

    words, stop = [], len(name)
    while stop:
        start = best[stop][1]
        words.append(name[start:stop])
        stop = start
    return words[::-1]
