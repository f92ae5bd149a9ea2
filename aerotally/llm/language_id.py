"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit of the code has a binary linear classifier over hashed
byte n-grams (Dietterich and Bakiri, 1995). A text is assigned to the codeword with the lowest
logistic loss, with each bit weighted by its classifier's reliability for that language (Escalera,
Pujol and Radeva, 2008). This makes predictions robust to a few misclassified bits.

Each classifier's n-gram weights are fitted as a linear combination of per-language log frequencies.
Spark computes the counts, and each training text is reduced to one feature per language.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import configure_text_processing, value_udf
from aerotally.llm.frames import text_bytes, with_struct_fields
from aerotally.llm.logistic import fit_logistic
from aerotally.llm.sampling import labelled_sample
from aerotally.llm.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 200
MAX_EXHAUSTIVE_LANGUAGES = 6

NGRAM_BYTES = (2, 3, 4)
BUCKET_BITS = 16
BYTES_PER_STEP = 1 << 15
ODD_MULTIPLIER = np.uint32(
    0x9E3779B1
)  # the prime nearest to 2**32 divided by the golden ratio
# Maps every ASCII character except lowercase letters to a space.
LETTERS_ONLY = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))

SMOOTHING = 0.5
RIDGE = 0.1
# Pseudocount of neutral n-grams added to every text to lower confidence on very short texts.
NEUTRAL_NGRAMS = 20


class LanguageModel(NamedTuple):
    """Language classifier parameters. ``codewords`` (-1 or 1) and ``reliability`` have shape
    (languages, bits), and ``weights`` has shape (n-gram buckets, bits)."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to language probabilities using each codeword's loss."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        odds = np.exp(losses.min() - losses)
        return odds / odds.sum()


def fit_language_model(
    docs: DataFrame, *, rows_per_language: int = 2000
) -> LanguageModel:
    """Fit a model on the full text of at most ``rows_per_language`` documents per ``lang``.

    Rows with a null ID or language are skipped. At most ``MAX_LANGUAGES`` languages are supported.
    """
    configure_text_processing(docs.sparkSession)
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label")).dropna()
    distinct_labels = (
        labels.select("label").distinct().orderBy("label").take(MAX_LANGUAGES + 1)
    )
    if len(distinct_labels) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    languages = [row.label for row in distinct_labels]
    code = build_output_code(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, code, code, np.zeros((1 << BUCKET_BITS, 0), np.float32)
        )

    language_index = (F.array_position(F.lit(languages), F.col("label")) - 1).alias(
        "language"
    )
    sample = labelled_sample(docs, labels, rows_per_language, per_label=True)
    sample = materialize(sample.select("doc_id", language_index, "text"))
    profiles = _log_frequencies(sample, len(languages))
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    features_udf = value_udf(
        lambda text: _mean_weights(broadcast_profiles.value, text), "array<double>"
    )
    examples = (
        sample.withColumn("text", features_udf("text")).toArrow().sort_by("doc_id")
    )
    features = np.array(examples["text"].to_pylist())
    language_ids = examples["language"].to_numpy()

    target_bits = code[language_ids] > 0
    coefs = np.column_stack(
        [fit_logistic(features, bit, RIDGE) for bit in target_bits.T]
    )
    correct_counts = np.ones(code.shape)
    np.add.at(correct_counts, language_ids, (features @ coefs > 0) == target_bits)
    reliability = correct_counts / correct_counts.mean(axis=1, keepdims=True)
    return LanguageModel(
        languages, code, reliability, (profiles @ coefs).astype(np.float32)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, min_lead: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag, using only the text.

    A text is ambiguous if its top two language probabilities differ by less than ``min_lead``. If
    the text is null or has no letters, or the model has no languages, the result is ``und`` with
    score 0 and is flagged as ambiguous. Ties go to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def identify(text: bytes) -> tuple[str, float, bool]:
        model = LanguageModel(*broadcast_model.value)
        if not model.languages or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0, True
        probabilities = model.decode(_mean_weights(model.weights, text))
        second_best, best = sorted([0.0, *probabilities.tolist()])[-2:]
        return (
            model.languages[probabilities.argmax()],
            best,
            best - second_best < min_lead,
        )

    udf = value_udf(identify, "lang_pred string, score double, ambiguous boolean")
    return with_struct_fields(docs, udf(text_bytes()))


def build_output_code(n_languages: int) -> np.ndarray:
    """Build one codeword per language, using an exhaustive code for small sets, else Hadamard.

    In both cases, any two codewords differ in more than half of their bits.
    """
    language_ids = np.arange(n_languages)[:, None]
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 1 << max(n_languages - 1, 0)) >> language_ids
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << math.ceil(math.log2(n_languages))) & language_ids
        )
    return 1.0 - 2.0 * (bits & 1)


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield hash buckets for all n-grams of the lowercased words, in batches of bounded size."""
    words = (
        text.decode(errors="replace").lower().encode().translate(LETTERS_ONLY).split()
    )
    padded = b" " + b" ".join(words) + b" \0\0"
    # View four bytes at every offset; shorter n-grams mask out the extra bytes.
    four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    for start in range(0, len(four_grams), BYTES_PER_STEP):
        batch = four_grams[start : start + BYTES_PER_STEP].copy()
        ngrams = np.concatenate([batch & (1 << 8 * size) - 1 for size in NGRAM_BYTES])
        yield ngrams * ODD_MULTIPLIER >> 32 - BUCKET_BITS


def _mean_weights(weights: np.ndarray, text: bytes) -> np.ndarray:
    total = np.zeros(weights.shape[1])
    count = NEUTRAL_NGRAMS
    for buckets in _hash_ngrams(text):
        total += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
        count += len(buckets)
    return total / count


def _log_frequencies(sample: DataFrame, n_languages: int) -> np.ndarray:
    """Return log frequencies by bucket and language, mean-centered across languages."""
    partial_counts = sample.mapInArrow(
        _count_ngrams, "language long, bucket long, times long"
    )
    aggregated = partial_counts.groupBy("bucket", "language").sum("times").toArrow()
    buckets, language_ids, occurrences = [
        column.to_numpy() for column in aggregated.columns
    ]
    counts = np.zeros((1 << BUCKET_BITS, n_languages))
    counts[buckets, language_ids] = occurrences
    # Use the same smoothing term for all languages so that unseen n-grams favor none of them.
    totals = counts.sum(axis=0)
    log_freqs = np.log(counts / totals + SMOOTHING / totals.mean())
    return (log_freqs - log_freqs.mean(axis=1, keepdims=True)).astype(np.float32)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = defaultdict(
        lambda: np.zeros(1 << BUCKET_BITS, np.int64)
    )
    for batch in batches:
        for language, text in zip(
            batch["language"].to_pylist(), batch["text"].to_pylist()
        ):
            for buckets in _hash_ngrams(text):
                np.add.at(counts[language], buckets, 1)
    for language, bucket_counts in counts.items():
        seen_buckets = bucket_counts.nonzero()[0]
        columns = [
            np.full(len(seen_buckets), language),
            seen_buckets,
            bucket_counts[seen_buckets],
        ]
        yield pa.record_batch(columns, ["language", "bucket", "times"])
