"""Ingestion of the leg feed, which redelivers legs as raw strings after a rebooking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.cells import AMOUNT, UNSIGNED_INT, TIMESTAMP
from aerotally.operators.joins import skew_join_aggregate
from aerotally.sinks.folder import OutputFolder
from aerotally.sinks.keyed_table import KeyedTable
from aerotally.sinks.ledger import apply_new_versions
from aerotally.sources import open_sources

TYPED_TABLE = "typed_leg_feed"
QUARANTINE_TABLE = "quarantine/leg_feed"
LEGS_TABLE = "order_legs"

CELL_TYPES = {
    "tripsequency": UNSIGNED_INT,
    "dep_time": TIMESTAMP,
    "arr_time": TIMESTAMP,
    "create_time": TIMESTAMP,
    "price": AMOUNT,
}


def bad_cells() -> Column:
    """Return the comma-separated names of a raw row's malformed columns, or an empty string."""
    names = [
        F.when(cell_type.is_malformed(F.col(name)), name)
        for name, cell_type in CELL_TYPES.items()
    ]
    return F.concat_ws(",", *names)


def cast_feed_columns(feed: DataFrame) -> DataFrame:
    """Cast the feed, setting malformed values to null and listing their columns in ``bad_cells``."""
    typed_cols = {
        name: cell_type.parse(F.col(name)) for name, cell_type in CELL_TYPES.items()
    }
    return feed.withColumn("bad_cells", bad_cells()).withColumns(typed_cols)


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return all rows from each order's latest delivery."""
    latest_ids = feed.groupBy("order_id").agg(F.max("delivery_id").alias("delivery_id"))
    return skew_join_aggregate(feed, latest_ids, ["order_id", "delivery_id"], "semi")


def leg_feed_load(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Load the leg feed into a typed table and quarantine a raw copy of malformed rows."""
    feed = open_sources(spark, source).leg_feed
    folder = OutputFolder(spark, output)
    folder.write(QUARANTINE_TABLE, feed.filter(bad_cells() != ""))
    return folder.write(TYPED_TABLE, cast_feed_columns(feed))


def leg_feed_replace(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Apply rebookings by replacing the legs of each order in the feed with its latest delivery.

    The first run copies the leg table to ``output``. Later runs write only orders with a new
    delivery since the previous run. Returns the full table.
    """
    sources = open_sources(spark, source)
    folder = OutputFolder(spark, output)
    table = KeyedTable(
        spark, folder.path_of(LEGS_TABLE), sources.legs.schema, keys=["order_id"]
    )
    table.create_if_missing(sources.legs)
    latest_deliveries = cast_feed_columns(get_latest_deliveries(sources.leg_feed))
    apply_new_versions(
        folder, LEGS_TABLE, latest_deliveries, "delivery_id", table.replace
    )
    return table.read()
