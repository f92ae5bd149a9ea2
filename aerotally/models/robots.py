"""Unsupervised bot detection based on each device's search behaviour.

No labels are available, so devices are scored against the population. Each signal is scaled to
the device's excess over the median, divided by the distance from the median to the 90th
percentile. Both statistics are robust to the outliers that bots produce.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.dates import HOUR, time_bucket
from aerotally.functions.rules import is_purchased
from aerotally.models.training import clipped_log1p
from aerotally.sinks.folder import materialize
from aerotally.sources import open_sources

SIGNALS = [
    "busiest_hour",
    "searches_per_hour",
    "searches_per_order",
    "routes_per_account",
    "accounts",
]

# Lower bound on the scale, so that one unit still requires a doubling for low-variance signals.
MIN_SIGNAL_SCALE = math.log(2)

# A device scores 0.5 and is flagged as a bot when the mean of its top two signals reaches this.
ROBOT_EXCESS_THRESHOLD = 2.5


def device_signals(orders: DataFrame, search_log: DataFrame) -> DataFrame:
    """Aggregate search counts, purchase counts and automation signals per device.

    Routes are counted per account to distinguish scrapers from gateways shared by many users.
    """
    searches = search_log.filter(F.col("phoneid").isNotNull())
    hourly_counts = searches.groupBy(
        "phoneid", time_bucket(F.col("search_time"), HOUR).alias("hour")
    ).agg(F.count_distinct("search_id").alias("searches"))
    timestamped_searches = F.when(F.col("hour").isNotNull(), F.col("searches"))
    search_rates = hourly_counts.groupBy("phoneid").agg(
        F.sum("searches").alias("searches"),
        F.max(timestamped_searches).alias("busiest_hour"),
        F.avg(timestamped_searches).alias("searches_per_hour"),
    )
    distinct_counts = searches.groupBy("phoneid").agg(
        F.count_distinct("depcity", "arrcity").alias("routes"),
        F.count_distinct("uid").alias("accounts"),
    )
    purchases = (
        orders.filter(is_purchased())
        .groupBy(F.col("user_id").alias("phoneid"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return (
        search_rates.join(distinct_counts, "phoneid")
        .join(purchases, "phoneid", "left")
        .fillna(0)
        .withColumn("searches_per_order", F.col("searches") / (F.col("orders") + 1))
        .withColumn(
            "routes_per_account", F.col("routes") / F.greatest("accounts", F.lit(1))
        )
    )


def score_devices(devices: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` from 0 to 1, a ``robot`` flag, and the top signal as ``reason``.

    The top two signals are averaged because one alone is unreliable: a frequent traveller also
    searches many routes.
    """
    percentiles = devices.agg(
        *[
            F.percentile_approx(clipped_log1p(F.col(name)), [0.5, 0.9]).alias(name)
            for name in SIGNALS
        ]
    ).first()
    signals = [
        F.struct(
            _scaled_excess(name, *(percentiles[name] or (0, 0))).alias("excess"),
            F.lit(name).alias("name"),
        )
        for name in SIGNALS
    ]
    ranked_signals = F.col("strongest")
    excess = (ranked_signals[0]["excess"] + ranked_signals[1]["excess"]) / 2
    return devices.withColumn(
        "strongest", F.sort_array(F.array(*signals), asc=False)
    ).select(
        *devices.columns,
        (excess**2 / (excess**2 + ROBOT_EXCESS_THRESHOLD**2)).alias("score"),
        (excess >= ROBOT_EXCESS_THRESHOLD).alias("robot"),
        F.when(excess > 0, ranked_signals[0]["name"]).alias("reason"),
    )


def _scaled_excess(signal: str, median: float, p90: float) -> Column:
    scale = max(p90 - median, MIN_SIGNAL_SCALE)
    return F.greatest((clipped_log1p(F.col(signal)) - median) / scale, F.lit(0.0))


def search_robot_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every device for automation, so that bots can be excluded from search metrics."""
    sources = open_sources(spark, source)
    return score_devices(materialize(device_signals(sources.orders, sources.searches)))
