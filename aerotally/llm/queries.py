"""Queries that run each operator on a full table with production settings and report per row.

Reports contain digests instead of texts and token ids, so runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm.byte_bpe import round_trip
from aerotally.llm.decontamination import find_contamination
from aerotally.llm.frames import text_bytes
from aerotally.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from aerotally.llm.line_dedup import remove_repeated_lines
from aerotally.llm.quality_classifier import fit_quality_network, score_quality
from aerotally.llm.quality_rules import apply_quality_rules, fit_quality_trees
from aerotally.llm.sampling import in_fold
from aerotally.llm.scratch import materialize
from aerotally.llm.segmentation import count_words
from aerotally.llm.sharding import assign_shards, equal_weights, shard_for_key
from aerotally.llm.simhash import near_duplicate_groups
from aerotally.llm.substring_dedup import remove_repeated_spans
from aerotally.llm.tables import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    PAGES,
    load_vocabulary,
    read_table,
)
from aerotally.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    with_url_words,
)

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Host keywords that indicate gambling, adult content, drugs, advertising or spam.
UNWANTED_WORDS = (
    "bets betting casino jackpot lottery poker adult escort porn xxx pills viagra ads adserver spam"
).split()

SHARDS = 24
RECORD_HEADER_BYTES = 8
MIN_QUALITY_SCORE = 0.3
# Held-out splits, as (fold index, number of folds).
QUALITY_FOLD = (0, 5)
LANGUAGE_FOLD = (2, 4)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a classifier on its URL words.

    Pages are unlabelled, so the model is trained on all of them with distant supervision: a page is
    labelled as blocked if its host contains one of the ``UNWANTED_WORDS``.
    """
    word_counts = count_words(read_table(spark, source, DOCUMENTS))
    pages = materialize(
        with_url_words(read_table(spark, source, PAGES), word_counts, UNWANTED_WORDS)
    )
    model = fit_url_model(pages, F.arrays_overlap("host_words", F.lit(UNWANTED_WORDS)))
    return classify_urls(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "host_words", "block_log_odds"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document quality with a byte-level network trained without the held-out labels."""
    docs = read_table(spark, source, DOCUMENTS)
    held_out = in_fold(*QUALITY_FOLD)
    network = fit_quality_network(
        docs, _read_quality_labels(spark, source).filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def shard_layout(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    records = read_table(spark, source, DOCUMENTS).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = shard_for_key(F.col("doc_id"), equal_weights(SHARDS + 1))
    return assign_shards(records, equal_weights(SHARDS)).select(
        *records.columns, "shard", "slot", grown_shard.alias("grown_shard")
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Count the words removed from each document by deduplicating spans of 20 or more words."""
    cleaned = remove_repeated_spans(read_table(spark, source, DOCUMENTS), min_words=20)
    text = F.coalesce("text", F.lit(""))
    normalized_text = F.trim(F.regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen lines from each document, except those repeated by chance."""
    cleaned = remove_repeated_lines(read_table(spark, source, DOCUMENTS))
    return cleaned.select("doc_id", "n_lines", "n_removed", "removed_runs", "text")


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokens = round_trip(read_table(spark, source, DOCUMENTS), load_vocabulary())
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_language_model(spark: SparkSession, source: str) -> LanguageModel:
    """Train the language identification model on documents outside the held-out fold."""
    return fit_language_model(
        read_table(spark, source, DOCUMENTS).filter(~in_fold(*LANGUAGE_FOLD))
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of each document."""
    docs = identify_language(
        read_table(spark, source, DOCUMENTS), train_language_model(spark, source)
    )
    held_out = in_fold(*LANGUAGE_FOLD).alias("held_out")
    return docs.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark and the items it matches."""
    docs = read_table(spark, source, DOCUMENTS)
    benchmark = read_table(spark, source, BENCHMARK)
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the fixed and learned rules."""
    docs = read_table(spark, source, DOCUMENTS)
    scored = apply_quality_rules(
        docs, fit_quality_trees(docs, _read_quality_labels(spark, source))
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *stat_columns, "base_failed", "kept", "score")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and group, linking at Hamming distance <= 4."""
    docs = read_table(spark, source, DOCUMENTS)
    groups = near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _read_quality_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, LABELS).withColumnRenamed("quality", "label")


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
