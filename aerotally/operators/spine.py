"""Spine tables that give a report a row for every expected value, even without data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_spine(
    spark: SparkSession, col_name: str, values: Sequence[str | date]
) -> DataFrame:
    """Build a one-column DataFrame of a few literals in the JVM, so no Python worker starts."""
    return spark.tvf.explode(F.array(*map(F.lit, values))).toDF(col_name)
