"""Daily search counts per route, partitioned by day so late-arriving data can be backfilled."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.plans.staging.datasets import open_datasets
from aerotally.sinks.folder import OutputFolder

ROUTES_TABLE = "daily_route_searches"
QUARANTINE_TABLE = "quarantine/flight_searches"


def count_daily_route_searches(searches: DataFrame) -> DataFrame:
    """Count users and searches per day and route, excluding rows with a null ``search_day``."""
    return (
        searches.filter(F.col("search_day").isNotNull())
        .groupBy("search_day", "depcity", "arrcity")
        .agg(
            F.count_distinct("uid").alias("peoplesnum"), F.count("*").alias("timesnum")
        )
    )


def daily_route_searches(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Load ``days`` (all by default) into the daily route searches table and return the full table.

    Other partitions are neither read nor modified. If a loaded day no longer has any searches, its
    partition is emptied. A full load also covers all existing partitions and quarantines searches
    with a null ``search_day``.
    """
    searches = open_datasets(spark, source).searches
    folder = OutputFolder(spark, output)
    if days is None:
        undated_searches = searches.filter(F.col("search_day").isNull()).drop(
            "search_day"
        )
        folder.write(QUARANTINE_TABLE, undated_searches)
        days = [
            date.fromisoformat(day)
            for day in folder.partitions(ROUTES_TABLE, "search_day")
        ]
    else:
        searches = searches.filter(F.col("dt").isin([day.isoformat() for day in days]))
    empty_days = (
        set(days) - set(searches.agg(F.collect_set("search_day")).first()[0])
        if days
        else ()
    )
    routes = count_daily_route_searches(searches)
    folder.write_partitions(ROUTES_TABLE, routes, by=["search_day"])
    for day in empty_days:
        folder.empty_partition(ROUTES_TABLE, routes.schema, "search_day", day)
    return folder.read(ROUTES_TABLE, routes.schema)
