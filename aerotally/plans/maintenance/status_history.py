"""Order status history (SCD Type 2) for point-in-time queries of purchase status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import HOUR, time_bucket
from aerotally.functions.rules import is_purchased
from aerotally.operators.scan import (
    Scan,
    lead_scan,
    lag_scan,
    running_sum,
    scan_in_blocks,
)
from aerotally.plans.maintenance.order_changes import (
    CHANGE_SORT_COLUMNS,
    is_delete,
    is_valid_change,
)
from aerotally.sinks.folder import OutputFolder, materialize
from aerotally.sources import open_sources

HISTORY_TABLE = "order_status_history"


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Collapse each order's consecutive changes with the same status into one validity period.

    A delete closes the current period without opening a new one. The latest period of an order
    that is not deleted has a null ``valid_to``.
    """
    status = F.when(~is_delete(), F.col("orderstatue"))
    state = F.struct(is_delete().alias("deleted"), status.alias("orderstatue"))
    states = (
        changes.filter(is_valid_change())
        .select("order_id", *CHANGE_SORT_COLUMNS, state.alias("state"))
        .distinct()
    )
    transitions = materialize(
        _scan_changes_by_order(states, state_before=lag_scan("state"))
        .filter(~F.col("state").eqNullSafe(F.col("state_before")))
        .select("order_id", *CHANGE_SORT_COLUMNS, "state.*")
    )
    periods = _scan_changes_by_order(
        transitions.withColumn("live", (~F.col("deleted")).cast("int")),
        period_no=running_sum("live"),
        valid_to=lead_scan("changed_at"),
    )
    return periods.filter(~F.col("deleted")).select(
        "order_id",
        F.col("period_no").cast("int"),
        "orderstatue",
        is_purchased().eqNullSafe(True).alias("bought"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def _scan_changes_by_order(changes: DataFrame, **scans: Scan) -> DataFrame:
    hour_bucket = time_bucket(F.col("changed_at"), HOUR)
    return scan_in_blocks(
        changes, ["order_id"], CHANGE_SORT_COLUMNS, hour_bucket, **scans
    )


def order_status_history(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the order status history table from the change log."""
    periods = build_status_periods(open_sources(spark, source).changes)
    return OutputFolder(spark, output).write(HISTORY_TABLE, periods)
