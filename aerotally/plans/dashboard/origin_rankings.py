"""Most searched destinations, published as one metric per origin airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.lookup import filter_known_airports
from aerotally.operators.ranking import top_n_per_group
from aerotally.plans.staging.datasets import open_datasets
from aerotally.session import checkpoint
from aerotally.settings import TOP_N
from aerotally.sinks.metric_store import open_store
from aerotally.sinks.payloads import collect_json_array

KEY_PREFIX = "topdest:"


def build_origin_entries(
    searches: DataFrame, airports: DataFrame, length: int = TOP_N
) -> DataFrame:
    """Build a store entry per origin with its top destinations, excluding unknown airports."""
    routes = searches.groupBy("depcity", "arrcity").agg(F.count("*").alias("timesnum"))
    known_routes = filter_known_airports(routes, airports, "depcity", "arrcity")
    return (
        top_n_per_group(known_routes, "depcity", "timesnum", "arrcity", length)
        .groupBy("depcity")
        .agg(
            collect_json_array(F.struct("arrcity", "timesnum"), F.col("place")).alias(
                "payload"
            )
        )
        .select(F.concat(F.lit(KEY_PREFIX), "depcity").alias("keyv"), "payload")
    )


def origin_rankings_publish(
    spark: SparkSession, source: str, *, store: str | None = None, length: int = TOP_N
) -> DataFrame:
    """Publish each origin's most searched destinations and return the store's rows."""
    data = open_datasets(spark, source)
    metric_store = open_store(data.sources, store)
    metric_store.replace(
        checkpoint(build_origin_entries(data.searches, data.airports, length))
    )
    return metric_store.read()
