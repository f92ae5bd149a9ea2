"""Approximate fare quantiles per route, based on KLL sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.nulls import all_not_null
from aerotally.plans.staging.datasets import open_datasets

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This size bounds the rank error at about 0.3%. Routes with fewer legs than this are exact.
SKETCH_SIZE = 1024


def estimate_fare_quantiles(legs: DataFrame) -> DataFrame:
    """Return the leg count and approximate p50, p90 and p99 prices per route.

    Prices are sketched as integer cents, so every estimate is an observed price.
    """
    price_cents = (F.col("price") * 100).cast("long")
    route_sketches = (
        legs.filter(all_not_null("dep_code", "arr_code", "price"))
        .groupBy("dep_code", "arr_code")
        .agg(
            F.count("*").alias("legs"),
            F.kll_sketch_agg_bigint(price_cents, SKETCH_SIZE).alias("cents"),
        )
    )

    def estimate_price(quantile: float) -> Column:
        estimated_cents = F.kll_sketch_get_quantile_bigint("cents", F.lit(quantile))
        return (estimated_cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")

    quantile_columns = {
        name: estimate_price(quantile) for name, quantile in QUANTILES.items()
    }
    return route_sketches.withColumns(quantile_columns).drop("cents")


def approx_fare_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, p90 and p99 fares for each route."""
    return estimate_fare_quantiles(open_datasets(spark, source).legs)
