"""Jobs that each produce one staging dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aerotally.plans.staging.datasets import (
    HOURS_TABLE,
    LEGS_TABLE,
    PATHS_TABLE,
    open_datasets,
)
from aerotally.plans.staging.legs import get_connecting_passengers
from aerotally.settings import AS_OF, LOOKBACK_MONTHS
from aerotally.sinks.folder import OutputFolder


def international_legs(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Stage the international passenger legs of purchased orders."""
    return OutputFolder(spark, output).write(
        LEGS_TABLE, open_datasets(spark, source).legs
    )


def trip_hours(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Stage the travel time of every international order."""
    return OutputFolder(spark, output).write(
        HOURS_TABLE, open_datasets(spark, source).trip_hours
    )


def order_paths(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Stage the origins and destinations of recent orders."""
    paths = open_datasets(spark, source, as_of, lookback_months).paths
    return OutputFolder(spark, output).write(PATHS_TABLE, paths)


def connecting_passengers(spark: SparkSession, source: str) -> DataFrame:
    """List passengers with connecting flights."""
    return get_connecting_passengers(open_datasets(spark, source).legs)


def recent_buyers(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """List users who recently purchased an international flight."""
    return open_datasets(spark, source, as_of, lookback_months).recent_buyers


def prior_searches(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Report the buyer's prior search count and first search date for each recent order's route."""
    return open_datasets(spark, source, as_of, lookback_months).prior_searches
