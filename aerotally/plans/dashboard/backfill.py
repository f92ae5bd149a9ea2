"""Backfill of the search-to-purchase metric for historical as-of dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import (
    add_months,
    partition_date_between,
    partition_date,
    month_end,
)
from aerotally.operators.spine import build_spine
from aerotally.plans.staging.datasets import open_datasets
from aerotally.settings import AS_OF, LOOKBACK_MONTHS
from aerotally.sinks.folder import OutputFolder

HISTORY_TABLE = "search_to_buy_history"


def month_ends(as_of: date, months: int) -> list[date]:
    """Return the last ``months`` month-end dates on or before ``as_of``, oldest first."""
    latest_month = as_of if as_of == month_end(as_of) else add_months(as_of, -1)
    return [
        month_end(add_months(latest_month, offset)) for offset in range(1 - months, 1)
    ]


def search_to_buy_history(
    headers: DataFrame, searches: DataFrame, dates: Sequence[date], lookback_months: int
) -> DataFrame:
    """Count buyers and non-buyers among the devices that had searched as of each of ``dates``.

    Both inputs are scanned once regardless of the number of dates: each is aggregated to one row
    per device, and only those rows are exploded by date.
    """
    as_of_array = F.array(*map(F.lit, dates))
    searchers = (
        searches.filter(partition_date_between(last=max(dates)))
        .groupBy("phoneid")
        .agg(F.min("search_day").alias("first_search"))
    )
    buyers = (
        headers.filter(
            partition_date_between(add_months(min(dates), -lookback_months), max(dates))
        )
        .select(F.col("user_id").alias("phoneid"), partition_date().alias("day"))
        .withColumn("as_of", F.explode(as_of_array))
        .filter(
            F.col("day").between(
                F.add_months("as_of", -lookback_months), F.col("as_of")
            )
        )
        .groupBy("phoneid")
        .agg(F.collect_set("as_of").alias("buyer_on"))
    )
    snapshots = (
        searchers.join(buyers, "phoneid", "left")
        .withColumn("as_of", F.explode(as_of_array))
        .filter(F.col("first_search") <= F.col("as_of"))
        .select("as_of", F.array_contains("buyer_on", F.col("as_of")).alias("bought"))
        .fillna({"bought": False})
    )
    return (
        snapshots.unionByName(
            build_spine(headers.sparkSession, "as_of", dates), allowMissingColumns=True
        )
        .groupBy("as_of")
        .agg(
            F.count_if(~F.col("bought")).alias("nobuyusers"),
            F.count_if("bought").alias("buyusers"),
        )
    )


def search_to_buy_backfill(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    months: int = 12,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Backfill the search-to-purchase metric at month ends and return the full history.

    Overwrites only the partitions for the last ``months`` month ends up to ``as_of``.
    """
    if months < 1:
        raise ValueError(f"months must be at least 1, got {months}.")
    datasets = open_datasets(spark, source)
    dates = month_ends(as_of, months)
    history = search_to_buy_history(
        datasets.headers, datasets.searches, dates, lookback_months
    )
    folder = OutputFolder(spark, output)
    folder.write_partitions(HISTORY_TABLE, history, by=["as_of"])
    return folder.read(HISTORY_TABLE, history.schema)
