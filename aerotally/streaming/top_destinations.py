"""Streaming updates to the dashboard's ranking of most searched destination cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally.plans.dashboard.catalog import SEARCHED_DESTINATIONS
from aerotally.plans.dashboard.search_metrics import aggregate_by_city
from aerotally.plans.staging.searches import filter_in_scope_searches
from aerotally.session import checkpoint
from aerotally.sinks.keyed_table import KeyedTable
from aerotally.sources.schemas import SEARCHES
from aerotally.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamingJob

TOTALS_TABLE = "destination_totals"
TOTALS_SCHEMA = "arrcity string, peoplesnum bigint, timesnum bigint"


def count_destination_user_searches(searches: DataFrame) -> DataFrame:
    """Return running search counts per destination and user, with subtotals under a null ``uid``.

    Streaming does not support distinct counts, and ``dropDuplicates`` would send all searches for
    a hot ``uid`` to one task. This query partially aggregates them before the shuffle. In a stream,
    ``current_timestamp`` is the batch timestamp, even on replay, so a row is flagged ``new`` in the
    batch that created it.
    """
    subtotal_uid = F.lit(None).cast("long")
    return (
        searches.select(
            "arrcity",
            F.explode(F.array_distinct(F.array(subtotal_uid, "uid"))).alias("uid"),
            F.current_timestamp().alias("batch_time"),
        )
        .groupBy("arrcity", "uid")
        .agg(
            F.count("*").alias("searches"),
            (F.min("batch_time") == F.max("batch_time")).alias("new"),
        )
    )


def update_destination_totals(
    totals_table: KeyedTable, updated_counts: DataFrame, batch_id: int
) -> None:
    """Merge one batch into the exact distinct user and search counts per destination code.

    New user counts are additive, so a batch must not be applied twice. Each batch writes exactly
    one table version, so a batch whose version already exists is a replay. A replayed batch must
    still be consumed so that its state is committed.
    """
    changes = checkpoint(
        updated_counts.groupBy("arrcity").agg(
            F.count_if(F.col("new") & F.col("uid").isNotNull()).alias("peoplesnum"),
            F.max(F.when(F.col("uid").isNull(), F.col("searches"))).alias("timesnum"),
        )
    )
    if batch_id >= totals_table.version():
        totals_table.overwrite(
            totals_table.read()
            .unionByName(changes)
            .groupBy("arrcity")
            .agg(
                F.sum("peoplesnum").alias("peoplesnum"),
                F.max("timesnum").alias("timesnum"),
            )
        )


def stream_searched_destinations(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Publish the dashboard's most searched destination cities after every batch.

    Returns the final ranking.
    """
    job = StreamingJob(spark, source, output, pace)
    metric_store = job.metric_store(store)
    totals_table = job.keyed_table(
        TOTALS_TABLE, StructType.fromDDL(TOTALS_SCHEMA), keys=["arrcity"]
    )

    def rank_destinations() -> DataFrame:
        city_totals = aggregate_by_city(
            totals_table.read(), "arrcity", job.sources.airports
        )
        return SEARCHED_DESTINATIONS.cut(city_totals)

    def process_batch(updated_counts: DataFrame, batch_id: int) -> None:
        update_destination_totals(totals_table, updated_counts, batch_id)
        SEARCHED_DESTINATIONS.publish(rank_destinations(), metric_store)

    search_counts = count_destination_user_searches(
        filter_in_scope_searches(job.read(SEARCHES))
    )
    job.run(
        searched_destinations=search_counts.writeStream.outputMode(
            "update"
        ).foreachBatch(process_batch)
    )
    return rank_destinations()
