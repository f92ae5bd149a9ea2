"""Incrementally update the dashboard's connecting order count as legs arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally.functions.rules import (
    is_purchased,
    is_international,
    is_connection_eligible,
)
from aerotally.plans.dashboard.catalog import CONNECTING_SHARE
from aerotally.session import checkpoint
from aerotally.sources.schemas import LEGS
from aerotally.streaming.landing import LandingTable
from aerotally.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamingJob

MILESTONES_TABLE = "order_milestones"
MILESTONE_SCHEMA = "order_id bigint, milestone string"
TOTALS_TABLE = "connecting_totals"
TOTALS_SCHEMA = "cnt bigint, ordernum bigint"

# An order reaches SEEN on its first leg and CONNECTING once a passenger has a connecting flight.
# Milestones are never retracted, so counting each once per order gives the metric.
SEEN, CONNECTING = "seen", "connecting"


def count_legs_by_passenger(order_legs: DataFrame) -> DataFrame:
    """Compute a running count of international legs per order and passenger."""
    international_legs = order_legs.filter(is_international())
    return international_legs.groupBy("order_id", "passenger_uid").agg(
        F.count("*").alias("legs")
    )


def get_order_milestones(updated_counts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the milestones of the purchased orders that have new legs in this batch.

    Both sides are aggregated to one row per order before the join, and only headers in the
    batch's ``order_id`` range are read. An order's legs count once per eligible header row.
    """
    batch_orders = checkpoint(
        updated_counts.groupBy("order_id").agg(F.max("legs").alias("legs"))
    )
    min_order_id, max_order_id = batch_orders.agg(
        F.min("order_id"), F.max("order_id")
    ).first()
    header_counts = (
        orders.filter(
            is_purchased() & F.col("order_id").between(min_order_id, max_order_id)
        )
        .groupBy("order_id")
        .agg(F.count_if(is_connection_eligible()).alias("headers"))
    )
    is_connecting = F.col("legs") * F.col("headers") > 1
    milestones = F.when(is_connecting, F.lit([SEEN, CONNECTING])).otherwise(
        F.lit([SEEN])
    )
    purchased_orders = header_counts.join(batch_orders, "order_id")
    return purchased_orders.select("order_id", F.explode(milestones).alias("milestone"))


def stream_connecting_share(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    store: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Publish the dashboard's connecting order count after each micro-batch of legs.

    Order headers are read as a static table. Each batch adds its new milestones to the running
    totals and commits exactly one version of them, so a replayed batch is not double-counted.
    Returns the final metric.
    """
    job = StreamingJob(spark, source, output, pace)
    metric_store = job.metric_store(store)
    orders = job.sources.orders
    schema = StructType.fromDDL(MILESTONE_SCHEMA)
    milestones = LandingTable(
        job.folder, MILESTONES_TABLE, schema, "order_id", "milestone"
    )
    totals = job.keyed_table(TOTALS_TABLE, StructType.fromDDL(TOTALS_SCHEMA), keys=[])

    def publish(updated_counts: DataFrame, batch_id: int) -> None:
        new_df = milestones.add_unseen(
            get_order_milestones(updated_counts, orders), batch_id
        )
        if batch_id >= totals.version():
            increments = [
                F.count_if(F.col("milestone") == name) for name in (CONNECTING, SEEN)
            ]
            totals.overwrite(_sum_counts(totals.read().union(new_df.agg(*increments))))
        CONNECTING_SHARE.publish(totals.read(), metric_store)

    leg_counts = count_legs_by_passenger(job.read(LEGS))
    job.run(
        connecting_share=leg_counts.writeStream.outputMode("update").foreachBatch(
            publish
        )
    )
    return _sum_counts(totals.read())


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns]
    )
