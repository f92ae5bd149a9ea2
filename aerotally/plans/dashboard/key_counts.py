"""Row count audit of the metric store, which other jobs also write to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.spine import build_spine
from aerotally.plans.dashboard.catalog import METRICS
from aerotally.sinks.metric_store import open_store
from aerotally.sources import open_sources


def count_rows_per_key(store_rows: DataFrame) -> DataFrame:
    """Count stored rows per key, including zero counts for missing dashboard keys."""
    expected_keys = build_spine(store_rows.sparkSession, "keyv", list(METRICS))
    return (
        store_rows.select("keyv", F.lit(True).alias("stored"))
        .unionByName(expected_keys, allowMissingColumns=True)
        .groupBy("keyv")
        .agg(F.count("stored").alias("stored_rows"))
        .withColumn("dashboard_key", F.col("keyv").isin(*METRICS))
    )


def metric_key_counts(
    spark: SparkSession, source: str, *, store: str | None = None
) -> DataFrame:
    """Count rows per key in the metric store to detect missing or duplicate keys.

    If ``store`` is omitted, audits the metric store in the source location.
    """
    return count_rows_per_key(open_store(open_sources(spark, source), store).read())
