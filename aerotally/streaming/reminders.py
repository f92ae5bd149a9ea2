"""Streaming reminder list of devices with abandoned searches (no subsequent purchase)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import date_range, partition_date
from aerotally.functions.nulls import all_not_null
from aerotally.functions.rules import is_purchased
from aerotally.plans.staging.searches import filter_in_scope_searches
from aerotally.sources.schemas import ORDERS, SEARCHES
from aerotally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamingJob,
    build_update_writer,
)

REMINDERS_TABLE = "abandoned_searches"

# Attribution window: a search converts if a purchase follows within this many days.
PURCHASE_DAYS = 3


def aggregate_daily_device_activity(
    searches: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count ``searches`` per device and day, and flag days that converted as ``answered``.

    Each purchase is exploded into one row per day of its attribution window. This allows a single
    aggregation in which either side may arrive first, and avoids a stream-stream outer join, which
    requires a watermark.
    """
    search_events = searches.select(
        "phoneid", "search_day", F.lit(False).alias("is_purchase")
    )
    purchase_events = orders.filter(is_purchased()).select(
        F.col("user_id").alias("phoneid"),
        F.explode(date_range(partition_date(), -PURCHASE_DAYS, 0)).alias("search_day"),
        F.lit(True).alias("is_purchase"),
    )
    return (
        search_events.unionByName(purchase_events)
        .filter(all_not_null("phoneid", "search_day"))
        .groupBy("phoneid", "search_day")
        .agg(
            F.count_if(~F.col("is_purchase")).alias("searches"),
            F.bool_or("is_purchase").alias("answered"),
        )
        .filter(F.col("searches") > 0)
    )


def stream_abandoned_searches(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a table of devices that searched on a day and made no purchase within three days.

    All purchases count, including domestic ones, and a late-arriving purchase deletes the reminder.
    Returns the table.
    """
    job = StreamingJob(spark, source, output, pace)
    daily_activity = aggregate_daily_device_activity(
        filter_in_scope_searches(job.read(SEARCHES)), job.read(ORDERS)
    )
    schema = daily_activity.drop("answered").schema
    table = job.keyed_table(REMINDERS_TABLE, schema, keys=["phoneid", "search_day"])
    job.run(
        abandoned_searches=build_update_writer(
            daily_activity, partial(table.replace, deleted=F.col("answered"))
        )
    )
    return table.read()
