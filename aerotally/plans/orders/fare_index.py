"""Monthly fare index that separates price changes from shifts in route mix."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.functions.nulls import all_not_null
from aerotally.plans.staging.datasets import open_datasets
from aerotally.sinks.folder import materialize

ROUTE_KEYS = ["dep_code", "arr_code"]


def compute_fare_index(legs: DataFrame) -> DataFrame:
    """Factor each booking month's ``typical_fare`` per paid leg into price level and route mix.

    ``price_index`` is a chained index starting at 1. Between consecutive months with bookings, it
    tracks fare changes on the ``matched_routes`` (those booked in both months) and is unchanged if
    there are none. Routes are inverse-variance weighted, so a high weight requires many legs in
    both months. ``route_mix_fare`` is the month's fare deflated to first-month prices. All means
    are geometric to limit the effect of outliers. Each window partition has one row per month.
    """
    route_months = materialize(
        legs.filter(all_not_null(*ROUTE_KEYS, "create_time") & (F.col("price") > 0))
        .groupBy(*ROUTE_KEYS, F.trunc("create_time", "month").alias("booking_month"))
        .agg(F.count("*").alias("legs"), F.avg(F.log("price")).alias("fare"))
    )
    month_window = Window.orderBy("booking_month")
    months = (
        route_months.groupBy("booking_month")
        .agg(
            F.sum("legs").alias("legs"),
            F.exp(_weighted_mean("fare", "legs")).alias("typical_fare"),
        )
        .withColumn("month_before", F.lag("booking_month").over(month_window))
    )
    price_index = F.exp(F.sum(F.coalesce("rise", F.lit(0.0))).over(month_window))
    return months.join(
        _compute_log_fare_changes(route_months),
        ["booking_month", "month_before"],
        "left",
    ).select(
        "booking_month",
        "legs",
        "typical_fare",
        (F.col("typical_fare") / price_index).alias("route_mix_fare"),
        price_index.alias("price_index"),
        F.coalesce("matched_routes", F.lit(0)).alias("matched_routes"),
    )


def _compute_log_fare_changes(route_months: DataFrame) -> DataFrame:
    """Return the weighted mean change in log fare for routes last booked in ``month_before``."""

    def lag_by_route(col_name: str) -> Column:
        return F.lag(col_name).over(
            Window.partitionBy(*ROUTE_KEYS).orderBy("booking_month")
        )

    fare_changes = route_months.select(
        "booking_month",
        lag_by_route("booking_month").alias("month_before"),
        (F.col("fare") - lag_by_route("fare")).alias("rise"),
        (1 / (1 / F.col("legs") + 1 / lag_by_route("legs"))).alias("certainty"),
    )
    return fare_changes.groupBy("booking_month", "month_before").agg(
        _weighted_mean("rise", "certainty").alias("rise"),
        F.count("*").alias("matched_routes"),
    )


def _weighted_mean(value_col: str, weight_col: str) -> Column:
    return F.sum(F.col(value_col) * F.col(weight_col)) / F.sum(weight_col)


def monthly_fare_index(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each month's typical fare into route mix and price level."""
    return compute_fare_index(open_datasets(spark, source).legs)
