"""Change data capture (CDC) jobs that apply the change log to order headers and staged legs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.ranking import last_per_group
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.staging.legs import get_purchased_international_legs
from aerotally.sinks.folder import OutputFolder
from aerotally.sinks.keyed_table import KeyedTable
from aerotally.sinks.ledger import apply_new_versions
from aerotally.sources import open_sources

ORDERS_TABLE = "airline_orders"
LEGS_TABLE = "current_international_legs"
QUARANTINE_TABLE = "quarantine/order_changes"

INSERT, UPDATE, DELETE = "I", "U", "D"

# Sort each order's changes by event time, since the log is stored in arrival order.
CHANGE_SORT_COLUMNS = ["changed_at", "change_id"]


def is_valid_change() -> Column:
    """Return whether the row is an insert, update or delete. Never null."""
    return F.col("op").isNotNull() & F.col("op").isin(INSERT, UPDATE, DELETE)


def is_delete() -> Column:
    """Return whether the change is a delete."""
    return F.col("op") == DELETE


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per order. ``changes`` may be a streaming DataFrame."""
    return last_per_group(
        changes.filter(is_valid_change()), ["order_id"], CHANGE_SORT_COLUMNS
    )


def order_changes_merge(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the order headers, and quarantine invalid changes.

    The first run copies the header table to ``output``. Later runs write only orders that have
    changed since the previous run. Returns the full table.
    """
    sources = open_sources(spark, source)
    folder = OutputFolder(spark, output)
    _write_quarantine(folder, sources.changes.filter(~is_valid_change()))
    table = KeyedTable(
        spark, folder.path_of(ORDERS_TABLE), sources.orders.schema, ["order_id"]
    )
    table.create_if_missing(sources.orders)
    merge = partial(table.replace, deleted=is_delete())
    apply_new_versions(
        folder, ORDERS_TABLE, get_latest_changes(sources.changes), "change_id", merge
    )
    return table.read()


def _write_quarantine(folder: OutputFolder, rejected: DataFrame) -> None:
    """Write the rejected changes, unless the quarantine table already contains them all."""
    if (
        not folder.is_complete(QUARANTINE_TABLE)
        or not rejected.exceptAll(
            folder.read(QUARANTINE_TABLE, rejected.schema)
        ).isEmpty()
    ):
        folder.write(QUARANTINE_TABLE, rejected)


def international_legs_update(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally update the staged legs from the change log, recomputing only changed orders.

    The first run stages the legs from the original headers. Later runs write only orders that have
    changed since the previous run. Returns the full table.
    """
    data = open_datasets(spark, source)
    folder = OutputFolder(spark, output)
    table = KeyedTable(
        spark, folder.path_of(LEGS_TABLE), data.legs.schema, keys=["order_id"]
    )
    table.create_if_missing(data.legs)

    def apply_changes(changes: DataFrame) -> None:
        new_legs = get_purchased_international_legs(
            changes.filter(~is_delete()), data.sources.legs
        )
        # Deleted or no longer purchased orders have no replacement legs, so they need tombstones.
        tombstones = changes.select("order_id", F.lit(True).alias("cleared"))
        updates = new_legs.unionByName(tombstones, allowMissingColumns=True)
        table.replace(updates, deleted=F.col("cleared"))

    latest_changes = get_latest_changes(data.sources.changes)
    apply_new_versions(folder, LEGS_TABLE, latest_changes, "change_id", apply_changes)
    return table.read()
