"""Five-stage pipeline that converts raw documents to token ids.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last preserve their input columns, regardless of column names. Every stage
accepts empty input.
"""

import argparse
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm.byte_bpe import round_trip
from aerotally.llm.decontamination import drop_contaminated
from aerotally.llm.frames import text_bytes
from aerotally.llm.language_id import identify_language
from aerotally.llm.line_dedup import remove_repeated_lines
from aerotally.llm.queries import train_language_model
from aerotally.llm.scratch import materialize
from aerotally.llm.simhash import drop_near_duplicates
from aerotally.llm.tables import BENCHMARK, DOCUMENTS, load_vocabulary, read_table
from aerotally.session import build_session
from aerotally.sinks.folder import OutputFolder, scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous, including those with null text or no letters.

    The candidate languages come from the corpus itself. Classification uses only the text, so
    nulls in other columns have no effect and duplicate rows get the same result.
    """
    predictions = identify_language(
        _set_aside(docs), train_language_model(spark, sf_dir)
    )
    return _restore_columns(predictions.filter(~F.col("ambiguous")), docs.columns)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first, and drop documents that lose every line.

    Short, infrequent lines that match by chance are kept. ``n_chars`` is recomputed when the text
    changes. Null text, blank text and duplicate rows pass through.
    """
    cleaned = remove_repeated_lines(_set_aside(docs))
    is_changed = F.col("n_removed") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("others.n_chars"))
    filtered_docs = cleaned.filter(
        ~is_changed | (F.col("n_removed") < F.col("n_lines"))
    )
    return _restore_columns(filtered_docs, docs.columns, n_chars=n_chars)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Identical rows are also deduplicated, and all null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire item, with the benchmark.

    Null and empty texts never match and are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; null text produces no tokens.

    ``round_trips`` indicates whether the ids decode to exactly the original bytes.
    """
    tokens = round_trip(docs, load_vocabulary())
    n_tokens = F.size("token_ids").cast("long")
    is_lossless = F.col("decoded") == text_bytes()
    result = tokens.withColumns({"n_tokens": n_tokens, "round_trips": is_lossless})
    return result.drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared folder, so losing an executor only
    recomputes part of one stage. A stage's table is dropped once the next stage completes.
    """
    folder = scratch_folder(spark)
    docs = read_table(spark, sf_dir, DOCUMENTS)
    previous_table = None
    for name, stage in STAGES:
        docs = _write_stage(stage, docs, sf_dir, folder, name)
        if previous_table:
            folder.drop(previous_table)
        previous_table = name
    return docs


def resume(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Return the same result as ``run``, skipping stages already completed in ``work``.

    Every stage's table is retained in that folder, which must be used for only one corpus. Partial
    output from an interrupted run is neither read nor deleted: the retry writes to a new table.
    """
    folder = OutputFolder(spark, work)
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        attempts = (f"{name}-{i}" for i in count())
        table_name = next(
            attempt
            for attempt in attempts
            if folder.is_complete(attempt) or not folder.has(attempt)
        )
        if not folder.has(table_name):
            _write_stage(stage, docs, sf_dir, folder, table_name)
        docs = spark.read.parquet(folder.path_of(table_name))
    return docs


def _write_stage(
    stage: Stage, docs: DataFrame, sf_dir: str, folder: OutputFolder, table_name: str
) -> DataFrame:
    """Run ``stage`` on ``docs``, materialize its output and clean up its scratch tables."""
    with scratch_scope():
        return materialize(stage(docs.sparkSession, docs, sf_dir), folder, table_name)


def _set_aside(docs: DataFrame) -> DataFrame:
    """Select id and text, packing non-text columns into ``others`` to avoid name collisions."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _restore_columns(
    df: DataFrame, columns: list[str], **overrides: Column
) -> DataFrame:
    """Unpack ``columns`` from the ``others`` struct, using the current text and ``overrides``."""
    overrides["text"] = F.col("text")
    return df.select(
        *[overrides.get(name, F.col("others")[name]).alias(name) for name in columns]
    )


def main() -> None:
    """Run the pipeline in a dedicated Spark session and write the result."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "source", help="folder of the corpus's tables, or catalog:<database>"
    )
    parser.add_argument("output", help="new Parquet folder for the tokenized documents")
    parser.add_argument(
        "--work", help="folder that keeps each stage, so that a rerun goes on"
    )
    args = parser.parse_args()
    source, work_dir = args.source, args.work
    with build_session("corpus pipeline") as spark:
        tokens = resume(spark, source, work_dir) if work_dir else run(spark, source)
        tokens.write.parquet(args.output)


if __name__ == "__main__":
    main()
