"""Jobs that publish multiple metrics from shared staging tables."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from aerotally.concurrency import run_concurrently
from aerotally.plans.dashboard.catalog import METRICS
from aerotally.plans.dashboard.metric import Metric
from aerotally.plans.staging.datasets import STAGING_TABLES, Datasets, StagedDatasets
from aerotally.session import checkpoint
from aerotally.settings import AS_OF, LOOKBACK_MONTHS
from aerotally.sinks.catalog_tables import CatalogTables, open_tables
from aerotally.sinks.folder import OutputFolder, scratch_folder
from aerotally.sinks.metric_store import open_store
from aerotally.sinks.payloads import to_single_quoted
from aerotally.sources import Sources, open_sources
from aerotally.sources.reader import CatalogSources
from aerotally.sources.schemas import AIRPORTS, LEGS, ORDERS, SEARCHES, TABLES

log = logging.getLogger(__name__)

DASHBOARD_SOURCES = (ORDERS, LEGS, SEARCHES, AIRPORTS)
EXPORT_TABLE = "metrics"


def build_metric_entries(data: Datasets, keys: Iterable[str]) -> DataFrame:
    """Build a row with ``keyv`` and a JSON ``payload`` for each metric in ``keys``.

    Metrics run concurrently, and each waits only for the staging tables it reads.
    """

    def build_entry(metric: Metric) -> DataFrame:
        return checkpoint(metric.entry(metric.compute(data)))

    tasks = [partial(build_entry, METRICS[key]) for key in keys]
    return reduce(DataFrame.unionByName, run_concurrently(data.sources.spark, tasks))


def open_dashboard_sources(spark: SparkSession, source: str) -> Sources:
    """Open and validate the sources. A missing column would read as null and be published as 0."""
    sources = open_sources(spark, source)
    sources.check(*DASHBOARD_SOURCES, types=False)
    return sources


def open_staging(sources: Sources, location: str | None) -> OutputFolder:
    """Open the staging location, rejecting catalog names that would overwrite a source table."""
    staging = open_tables(sources.spark, location)
    if isinstance(staging, CatalogTables) and isinstance(sources, CatalogSources):
        source_names = {sources.name_of(table).lower() for table in TABLES}
        for name in map(staging.names.name_of, STAGING_TABLES):
            if name.lower() in source_names:
                raise ValueError(
                    f"{name} is a source, and cannot be a staging table too."
                )
    return staging


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    staging: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Refresh all fifteen metrics in the dashboard's store and return the store's rows.

    ``store`` is a folder or a JDBC URL. Legs, trip hours and paths are written to ``staging`` (by
    default inside the store's folder), overwriting the previous run's tables. All keys are then
    updated atomically, so an interrupted run leaves the store unchanged. Trip hours is the only
    staging table retained.
    """
    sources = open_dashboard_sources(spark, source)
    metric_store = open_store(sources, store)
    folder = open_staging(sources, staging or metric_store.staging_path)
    data = StagedDatasets(sources, as_of, lookback_months, staging=folder)
    metric_store.replace(to_single_quoted(build_metric_entries(data, METRICS)))
    log.info("Published %d metrics as of %s", len(METRICS), as_of)
    data.drop_large_tables()
    return metric_store.read()


def dashboard_json_export(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    keys: Sequence[str] = tuple(METRICS),
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Export metrics as valid JSON to a table partitioned by key and return the full table.

    Only the metrics in ``keys`` are computed, and only their partitions are overwritten.
    """
    if not keys or not METRICS.keys() >= set(keys):
        raise ValueError(
            f"Cannot export {list(keys)}: choose from {', '.join(METRICS)}."
        )
    sources = open_sources(spark, source)
    data = StagedDatasets(
        sources, as_of, lookback_months, staging=scratch_folder(spark)
    )
    entries = build_metric_entries(data, dict.fromkeys(keys))
    folder = OutputFolder(spark, output)
    folder.write_partitions(EXPORT_TABLE, entries, by=["keyv"])
    data.drop_large_tables()
    return folder.read(EXPORT_TABLE, entries.schema)
