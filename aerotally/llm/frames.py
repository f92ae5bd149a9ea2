"""Helpers for adding result columns to DataFrames that may have arbitrary extra columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.operators.joins import skew_join_aggregate

# Composite key that identifies a document even when IDs are null or duplicated.
DOCUMENT_KEY_COLUMNS = ("doc_id", "variant")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_key() -> dict[str, Column]:
    """Map each of ``DOCUMENT_KEY_COLUMNS`` to the expression that computes it."""
    return {"doc_id": F.col("doc_id"), "variant": F.xxhash64("text")}


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``DOCUMENT_KEY_COLUMNS`` and ``text`` as bytes."""
    key_columns = [expr.alias(name) for name, expr in document_key().items()]
    return docs.select(*key_columns, text_bytes().alias("text"))


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = "_found"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_name = unused_column_name(df)
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of ``lookup``, which must have one row per key, onto ``df``.

    ``on`` maps each join key in ``lookup`` to an expression over ``df``. The join is null-safe.
    """
    temp_name = unused_column_name(df, lookup)
    lookup_struct = F.col(temp_name)
    conditions = [expr.eqNullSafe(lookup_struct[key]) for key, expr in on.items()]
    joined = skew_join_aggregate(
        df, lookup.select(F.struct("*").alias(temp_name)), conditions, how
    )
    lookup_columns = {
        field: lookup_struct[field] for field in lookup.columns if field not in on
    }
    return joined.withColumns(lookup_columns).drop(temp_name)


def deduplicate_and_join(
    df: DataFrame, key: Column, lookup: DataFrame, on: str
) -> DataFrame:
    """Deduplicate ``df`` by the struct ``key`` and inner join it to column ``on`` of ``lookup``.

    Casting the key to that column's exact type lets deduplication and the join share one shuffle.
    """
    keyed = df.withColumn(on, key.cast(lookup.schema[on].dataType))
    return keyed.dropDuplicates([on]).join(lookup, on).drop(on)


def join_keys_by_name(*names: str) -> dict[str, Column]:
    """Build the ``join_lookup`` key mapping for columns with the same names on both sides."""
    return {name: F.col(name) for name in names}
