"""Maintain the current state of each order from the CDC log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aerotally.plans.maintenance.order_changes import (
    is_delete,
    is_valid_change,
    get_latest_changes,
)
from aerotally.sources.schemas import CHANGES
from aerotally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamingJob,
    build_update_writer,
)

ORDERS_TABLE = "current_orders"
QUARANTINE_TABLE = "quarantine/streamed_order_changes"

HEADER_COLUMNS = ("order_id", "user_id", "triptype", "orderstatue", "insure_type", "dt")


def stream_order_upsert(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Upsert changes into a table of current orders, and quarantine invalid changes.

    The streaming state retains the latest change per order, including deletes, so a late-arriving
    change cannot overwrite a newer one or restore a deleted order. Returns the table.
    """
    job = StreamingJob(spark, source, output, pace)
    changes = job.read(CHANGES)
    latest_df = get_latest_changes(changes).select(
        *HEADER_COLUMNS, "change_id", "changed_at", "op"
    )
    table = job.keyed_table(
        ORDERS_TABLE, latest_df.drop("op").schema, keys=["order_id"]
    )
    job.run(
        current_orders=build_update_writer(
            latest_df, partial(table.replace, deleted=is_delete())
        ),
        rejected_changes=job.append_to(
            QUARANTINE_TABLE, changes.filter(~is_valid_change())
        ),
    )
    return table.read()
