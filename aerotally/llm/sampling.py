"""Size-limited samples of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.frames import text_bytes


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, *, per_label: bool = False
) -> DataFrame:
    """Sample up to ``max_rows`` documents, returning ``doc_id``, ``label`` and full binary ``text``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored. With
    ``per_label``, the limit applies to each label, and the caller must bound the number of labels.
    Sampling uses a hash of the id, so it is deterministic and happens before any text is read.
    Rows are deduplicated by id, keeping the minimum label and the minimum text.
    """
    labelled_ids = (
        labels.filter(F.col("label").isNotNull())
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    if per_label:
        # Downsample to about twice the limit first, so one task does not sort all of a common label.
        with_counts = labelled_ids.join(
            F.broadcast(labelled_ids.groupBy("label").count()), "label"
        )
        rank = F.row_number().over(
            Window.partitionBy("label").orderBy(sample_key, "doc_id")
        )
        downsampled = with_counts.filter(
            sample_key * F.col("count") <= 2 * max_rows + 20
        )
        sampled_ids = downsampled.select("doc_id", "label", rank.alias("place"))
        sampled_ids = sampled_ids.filter(F.col("place") <= max_rows)
    else:
        sampled_ids = labelled_ids.orderBy(sample_key, "doc_id").limit(max_rows)
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
