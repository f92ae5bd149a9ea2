"""Impact of rebookings on fares and departure dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.plans.maintenance.leg_feed import (
    get_latest_deliveries,
    cast_feed_columns,
)
from aerotally.sources import open_sources


def compare_with_rebookings(order_legs: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare the stored legs with the latest delivery, returning one row per order in the feed.

    ``days_moved`` is the number of calendar days by which the first departure was postponed.
    ``bad_cells`` counts the delivery's malformed values. An aggregate that depends on one is null,
    since a partial sum of the prices would look like a cheaper fare.
    """
    before_totals = order_legs.groupBy("order_id").agg(
        F.count("*").alias("legs_before"),
        F.sum("price").alias("fare_before"),
        F.min("dep_time").alias("departs_before"),
    )
    malformed_cols = F.array_remove(F.split("bad_cells", ","), "")

    def null_if_malformed(col_name: str, agg_expr: Column) -> Column:
        return F.when(~F.bool_or(F.array_contains(malformed_cols, col_name)), agg_expr)

    latest_legs = cast_feed_columns(get_latest_deliveries(feed))
    after_totals = latest_legs.groupBy("order_id").agg(
        F.count("*").alias("legs_after"),
        null_if_malformed("price", F.sum("price")).alias("fare_after"),
        null_if_malformed("dep_time", F.min("dep_time")).alias("departs_after"),
        F.sum(F.size(malformed_cols)).alias("bad_cells"),
    )
    return after_totals.join(before_totals, "order_id", "left").select(
        "order_id",
        F.coalesce("legs_before", F.lit(0)).alias("legs_before"),
        "legs_after",
        "fare_before",
        "fare_after",
        F.datediff("departs_after", "departs_before").alias("days_moved"),
        "bad_cells",
    )


def rebooking_effects(spark: SparkSession, source: str) -> DataFrame:
    """Report the changes in leg count, fare and departure date for each rebooked order."""
    sources = open_sources(spark, source)
    return compare_with_rebookings(sources.legs, sources.leg_feed)
