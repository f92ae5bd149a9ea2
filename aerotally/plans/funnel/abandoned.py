"""Retargeting list of devices that searched but did not purchase."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.nulls import all_not_null
from aerotally.operators.lookup import with_canonical_city
from aerotally.plans.staging.datasets import open_datasets
from aerotally.settings import AS_OF, LOOKBACK_MONTHS


def get_top_abandoned_routes(
    searches: DataFrame, buyers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the most searched route for each device not in ``buyers``.

    Ties are broken by latest search day, then by airport codes in ascending order.
    """
    routes = (
        searches.filter(all_not_null("phoneid", "depcity", "arrcity"))
        .groupBy("phoneid", "depcity", "arrcity")
        .agg(F.count("*").alias("searches"), F.max("search_day").alias("last_day"))
    )
    route = F.struct("depcity", "arrcity", "searches", "last_day")
    sort_key = F.struct(
        -F.col("searches"), -F.unix_date("last_day"), "depcity", "arrcity"
    )
    top_routes = routes.groupBy("phoneid").agg(F.min_by(route, sort_key).alias("route"))
    # Catalyst would push an anti join below both aggregates and shuffle the raw log by device.
    abandoned = (
        top_routes.join(buyers, F.col("phoneid") == F.col("user_id"), "left")
        .filter(F.col("user_id").isNull())
        .select("phoneid", "route.*")
    )
    enriched = with_canonical_city(
        abandoned, "arrcity", airports, city_as="arr_cityname"
    )
    return enriched.select(
        "phoneid", "depcity", "arrcity", "arr_cityname", "searches", "last_day"
    )


def abandoned_routes(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """List the most searched route for each device with recent searches but no recent purchase."""
    data = open_datasets(spark, source, as_of, lookback_months)
    return get_top_abandoned_routes(
        data.recent_searches, data.recent_buyers, data.airports
    )
