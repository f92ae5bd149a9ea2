"""Serialize a metric's small result set to one compact JSON string in a ``payload`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_json_array(row: Column, *order_by: Column) -> Column:
    """Aggregate a small group's ``row`` structs into a JSON array, ascending by ``order_by``."""
    sort_keys = [key.alias(f"key{position}") for position, key in enumerate(order_by)]
    entries = F.sort_array(F.collect_list(F.struct(*sort_keys, row.alias("row"))))
    return _to_json(entries["row"])


def to_json_object(df: DataFrame) -> DataFrame:
    """Serialize a single-row DataFrame to a JSON object."""
    return df.select(_to_json(F.struct(*df.columns)).alias("payload"))


def to_json_array(df: DataFrame, rank_by: str | None = None) -> DataFrame:
    """Serialize to a JSON array sorted by ``rank_by`` descending, then first column, nulls last."""
    first_col = F.col(df.columns[0])
    order_by = [first_col.isNull(), first_col]
    if rank_by is not None:
        order_by.insert(0, -F.col(rank_by))
    return df.agg(collect_json_array(F.struct(*df.columns), *order_by).alias("payload"))


def to_single_quoted(payloads: DataFrame) -> DataFrame:
    """Replace every double quote in the payloads with a single quote, as the dashboard expects."""
    return payloads.withColumn("payload", F.translate("payload", '"', "'"))


def _to_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "true"})
