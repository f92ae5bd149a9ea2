"""Corpus table definitions, and loaders for the tables and the tokenizer vocabulary."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aerotally import files
from aerotally.llm.batches import configure_text_processing
from aerotally.llm.byte_bpe import Vocabulary, build_vocabulary, read_ranks
from aerotally.sources import open_sources
from aerotally.sources.reader import FolderSources
from aerotally.sources.schemas import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int")
PAGES = Table("pages", "page_id bigint, url string")
BENCHMARK = Table("benchmark", "item_id bigint, text string")

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Parquet writers normally close a row group long before it is this large.
MAX_ROW_GROUP_BYTES = 2 << 30


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read all of ``table`` from a folder or from ``catalog:<database>``.

    Documents stored in a single file are repartitioned across all cores, because such a file often
    has one row group and would be processed by a single task. Files too large to be one row group
    are not repartitioned, since Spark already splits them.
    """
    configure_text_processing(spark)
    sources = open_sources(spark, source)
    df = sources.read(table)
    path = files.join(source, f"{table.name}.parquet")
    if (
        table is DOCUMENTS
        and isinstance(sources, FolderSources)
        and _may_be_unsplittable(spark, path)
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def load_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``RANK_FILE`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {RANK_FILE}, or set TOKENIZER_DIR."
        )
    return build_vocabulary(read_ranks(Path(folder, RANK_FILE)))


def _may_be_unsplittable(spark: SparkSession, path: str) -> bool:
    return files.is_file(spark, path) and files.size(spark, path) <= MAX_ROW_GROUP_BYTES
