"""Quality filtering on document statistics, using two fixed rules and gradient-boosted trees.

Monotonic constraints keep the trees interpretable: more symbols, capitals or repetition can never
increase a document's score, regardless of the training labels.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import batch_udf, value_udf
from aerotally.llm.boosted_trees import Forest, fit_forest
from aerotally.llm.frames import text_bytes, with_struct_fields
from aerotally.llm.sampling import labelled_sample

# Byte-level statistics. UTF-8 continuation bytes are excluded so each code point counts once.
BYTE_CLASSES = {
    "word_chars": rb"[^\s\x80-\xbf]",
    "n_symbols": rb"[#*$%&|<>]",
    "n_letters": rb"[A-Za-z\xc0-\xff]",
    "n_capitals": rb"[A-Z]",
    "n_digits": rb"[0-9]",
    "n_full_stops": rb"[.]",
    "n_exclamations": rb"[!]",
}
STATISTICS = ("n_words", "n_distinct_words", "n_repeat_words", "n_lines", "n_dup_lines")
STATISTICS += tuple(BYTE_CLASSES)
BYTE_CLASS_MATRIX = np.array(
    [
        [bool(re.match(pattern, bytes([byte]))) for byte in range(256)]
        for pattern in BYTE_CLASSES.values()
    ]
).astype(np.int64)

# Ratio features as (numerator, denominator, monotonic constraint). The constraint is increasing (1),
# decreasing (-1) or unconstrained (0).
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_letters", "word_chars", 1),
    ("n_distinct_words", "n_words", 0),
    ("n_digits", "word_chars", 0),
    ("n_full_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)
REPEAT_WINDOW = 3


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    trees: int = 60,
    depth: int = 4,
) -> Forest:
    """Fit boosted trees on the statistics of up to ``max_rows`` documents with a binary ``label``.

    Null labels are ignored. If there are no labels, every score is 0.5, so only the fixed rules
    reject documents.
    """
    statistics_udf = value_udf(statistics, "array<long>")
    sample = labelled_sample(docs, labels, max_rows)
    examples = sample.select(
        "doc_id", F.col("label").cast("int"), statistics_udf("text").alias("counts")
    )
    examples = examples.toArrow().sort_by("doc_id")
    features = _build_features(_statistics_by_name(examples["counts"].to_pylist()))
    constraints = [constraint for _, _, constraint in FEATURES]
    return fit_forest(features, examples["label"].to_numpy(), constraints, trees, depth)


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``STATISTICS`` columns, the model ``score``, ``base_failed`` and ``kept`` to ``docs``.

    A document fails the fixed rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated n-grams. It is kept if it passes both rules and
    scores at least ``min_score``. Null and empty texts have all-zero statistics and fail.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        columns = _statistics_by_name([statistics(text) for text in texts.to_pylist()])
        columns["score"] = forest.probabilities(_build_features(columns))
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    score_udf = batch_udf(
        score_batch,
        ", ".join([*[f"{name} long" for name in STATISTICS], "score double"]),
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_struct_fields(docs, score_udf(text_bytes())).withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("score") >= min_score)}
    )


def statistics(text: bytes) -> list[int]:
    """Compute the ``STATISTICS`` of a text, splitting words on ASCII whitespace.

    Blank lines are ignored. A line is a duplicate if it exactly matches an earlier line.
    """
    words = text.split()
    word_to_id = dict(zip(words, range(len(words))))
    word_ids = np.fromiter(map(word_to_id.__getitem__, words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    word_stats = len(words), len(word_to_id), _count_repeated_words(word_ids)
    return [
        *word_stats,
        len(lines),
        len(lines) - len(set(lines)),
        *class_counts.tolist(),
    ]


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a repeated n-gram. Word ids must be less than the word count."""
    if len(word_ids) <= REPEAT_WINDOW:
        return 0
    ngram_ids = word_ids
    for width in range(1, REPEAT_WINDOW):
        extended_ids = ngram_ids[:-1] * len(word_ids) + word_ids[width:]
        _, ngram_ids, counts = np.unique(
            extended_ids, return_inverse=True, return_counts=True
        )
    return int(
        np.count_nonzero(np.convolve(counts[ngram_ids] > 1, np.ones(REPEAT_WINDOW)))
    )


def _statistics_by_name(rows: Sequence[Sequence[int]]) -> dict[str, np.ndarray]:
    return dict(
        zip(STATISTICS, np.array(rows, np.int64).reshape(-1, len(STATISTICS)).T)
    )


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in FEATURES]
    )
