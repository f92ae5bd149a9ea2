"""Joins against the airport lookup table.

None of these joins forces a broadcast. Spark broadcasts the lookup table if it is below the
session's threshold. Otherwise it shuffles and splits the skewed partitions of busy airports.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.joins import skew_join_aggregate


def with_all_cities(
    df: DataFrame, code_col: str, airports: DataFrame, fall_back_to_code: bool
) -> DataFrame:
    """Add ``cityname``, producing one output row per matching lookup row.

    If no city is found, ``cityname`` is the code when ``fall_back_to_code`` is set, or else null.
    """
    city = F.coalesce("cityname", code_col) if fall_back_to_code else F.col("cityname")
    joined = df.join(airports, F.col(code_col) == F.col("airportcode"), "left")
    return joined.select(*df.columns, city.alias("cityname"))


def with_canonical_city(
    df: DataFrame, code_col: str, airports: DataFrame, city_as: str
) -> DataFrame:
    """Add each code's minimum city name, falling back to the code. Preserves the row count."""
    cities = airports.groupBy("airportcode").agg(F.min("cityname").alias("cityname"))
    joined = skew_join_aggregate(
        df, cities, [F.col(code_col) == F.col("airportcode")], "left"
    )
    return joined.select(*df.columns, F.coalesce("cityname", code_col).alias(city_as))


def filter_known_airports(
    df: DataFrame, airports: DataFrame, *code_cols: str
) -> DataFrame:
    """Keep the rows where every column in ``code_cols`` matches a code in the lookup table."""
    for code_col in code_cols:
        df = df.join(airports, F.col(code_col) == F.col("airportcode"), "semi")
    return df
