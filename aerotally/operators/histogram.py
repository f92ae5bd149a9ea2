"""Histograms that count rows per band of a measure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.bands import Bands


def wide_histogram(df: DataFrame, measure_col: str, bands: Bands) -> DataFrame:
    """Return a single row with one count column per band.

    Null measures are ignored. Empty bands count as 0, but all counts are null for empty input.
    """
    band = F.col("band")
    return df.select(bands.label(F.col(measure_col)).alias("band")).agg(
        *[
            F.sum(band.eqNullSafe(label).cast("int")).alias(label)
            for label in bands.labels
        ]
    )


def long_histogram(
    df: DataFrame, measure_col: str, bands: Bands, label_as: str, count_as: str
) -> DataFrame:
    """Return one row per non-empty band. Null measures are counted under a null label."""
    label = bands.label(F.col(measure_col)).alias(label_as)
    return df.groupBy(label).agg(F.count("*").alias(count_as))
