"""Dashboard refresh using warehouse catalog tables, with an audit report of inputs and outputs."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.catalog import CATALOG_PREFIX
from aerotally.plans.dashboard.catalog import METRICS
from aerotally.plans.dashboard.refresh import (
    DASHBOARD_SOURCES,
    build_metric_entries,
    open_dashboard_sources,
    open_staging,
)
from aerotally.plans.staging.datasets import (
    HOURS_TABLE,
    LEGS_TABLE,
    PATHS_TABLE,
    StagedDatasets,
)
from aerotally.session import checkpoint
from aerotally.settings import AS_OF, LOOKBACK_MONTHS
from aerotally.sinks.metric_store import MetricStore, open_store
from aerotally.sinks.payloads import to_single_quoted


def catalog_refresh(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    staging: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Refresh the dashboard using catalog staging tables and return an audit report.

    ``source`` and ``staging`` are ``catalog:<database>``, followed by ``,<table>=<name>`` for each
    table with a different name or database. Staging defaults to the current database. The legs and
    paths tables are dropped at the end; trip hours is retained for analysts.

    The report has one row per source, staging table and metric, with its row count, whether it
    still exists (``remains``) and, for metrics, the payload.
    """
    sources = open_dashboard_sources(spark, source)
    metric_store = open_store(sources, store)
    tables = open_staging(
        sources, staging or CATALOG_PREFIX + spark.catalog.currentDatabase()
    )
    data = StagedDatasets(sources, as_of, lookback_months, staging=tables)
    metric_store.replace(to_single_quoted(build_metric_entries(data, METRICS)))

    staged = {
        LEGS_TABLE: data.legs,
        HOURS_TABLE: data.trip_hours,
        PATHS_TABLE: data.paths,
    }
    count_dfs = [
        _count_rows("source", table.name, sources.read(table))
        for table in DASHBOARD_SOURCES
    ]
    count_dfs += [_count_rows("staging", name, df) for name, df in staged.items()]
    row_counts = checkpoint(reduce(DataFrame.union, count_dfs))
    data.drop_large_tables()

    existing_sources = [table.name for table in DASHBOARD_SOURCES if sources.has(table)]
    report = row_counts.withColumn(
        "remains", F.col("item").isin(*existing_sources, *filter(tables.has, staged))
    )
    return report.unionByName(
        _summarize_published_metrics(spark, metric_store), allowMissingColumns=True
    )


def _count_rows(kind: str, table_name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.lit(kind), F.lit(table_name), F.count("*")).toDF(
        "kind", "item", "row_count"
    )


def _summarize_published_metrics(spark: SparkSession, store: MetricStore) -> DataFrame:
    keys = spark.range(1).select(F.explode(F.lit(list(METRICS))).alias("item"))
    return (
        keys.join(store.read(), F.col("item") == F.col("keyv"), "left")
        .groupBy(F.lit("metric").alias("kind"), "item")
        .agg(
            F.count("keyv").alias("row_count"),
            (F.count("keyv") > 0).alias("remains"),
            F.max("payload").alias("payload"),
        )
    )
