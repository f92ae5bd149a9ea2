"""Dashboard restatement from corrected orders, with a before/after report of all metric values."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.concurrency import computed_once, run_concurrently
from aerotally.plans.dashboard.catalog import (
    METRICS,
    SEARCHED_DESTINATIONS,
    SEARCHED_ORIGINS,
)
from aerotally.plans.dashboard.refresh import open_dashboard_sources
from aerotally.plans.maintenance.leg_feed import leg_feed_replace
from aerotally.plans.maintenance.order_changes import order_changes_merge
from aerotally.plans.staging.datasets import LEGS_TABLE, StagedDatasets
from aerotally.plans.staging.legs import get_purchased_international_legs
from aerotally.plans.staging.orders import count_orders_by_buyer
from aerotally.plans.staging.paths import PATH_INPUT_COLUMNS
from aerotally.plans.staging.searches import (
    count_by_booked_route,
    count_by_device,
    count_prior_searches,
    summarize_device_searches,
)
from aerotally.session import checkpoint
from aerotally.settings import AS_OF, LOOKBACK_MONTHS
from aerotally.sinks.folder import OutputFolder, materialize, scratch_folder
from aerotally.sinks.metric_store import open_store
from aerotally.sinks.payloads import to_single_quoted

REPORT_TABLE = "dashboard_restatement"

# Order corrections cannot affect these metrics, so they are computed only once.
SEARCH_ONLY_KEYS = (SEARCHED_DESTINATIONS.key, SEARCHED_ORIGINS.key)

# Limit per side (before/after). The driver holds the plans and broadcasts of all running metrics.
MAX_CONCURRENT_METRICS = 2


@dataclass
class SearchCounts:
    """Search counts computed once for all ``sides``, since corrections do not affect searches."""

    sides: Sequence[StagedDatasets] = ()

    @computed_once
    def by_device(self) -> DataFrame:
        return materialize(count_by_device(self.sides[0].searches))

    @computed_once
    def by_booked_route(self) -> DataFrame:
        paths = reduce(
            DataFrame.unionByName, [side.stored_paths for side in self.sides]
        )
        return materialize(count_by_booked_route(self.sides[0].searches, paths))


@dataclass
class ComparisonDatasets(StagedDatasets):
    """Datasets for one side of the before/after comparison, with shared search ``counts``."""

    counts: SearchCounts = field(kw_only=True)

    @computed_once
    def recent_legs(self) -> DataFrame:
        # Paths and buyers read this repeatedly; materialize to avoid rescanning all years of legs.
        return materialize(super().recent_legs.select(*PATH_INPUT_COLUMNS, "dt"))

    @computed_once
    def recent_buyers(self) -> DataFrame:
        return count_orders_by_buyer(self.recent_legs)

    @computed_once
    def devices(self) -> DataFrame:
        search_counts = self.counts.by_device
        return materialize(
            summarize_device_searches(search_counts, self.recent_buyers, counted=True)
        )

    @computed_once
    def prior_searches(self) -> DataFrame:
        search_counts = self.counts.by_booked_route
        return materialize(
            count_prior_searches(self.stored_paths, search_counts, counted=True)
        )


@dataclass
class CorrectedDatasets(ComparisonDatasets):
    """Datasets in which all order data is derived from the corrected legs.

    ``corrections`` holds two jobs, which return the corrected headers and the corrected legs.
    """

    corrections: Sequence[Callable[[], DataFrame]] = field(kw_only=True)

    @computed_once
    def legs(self) -> DataFrame:
        orders, legs = run_concurrently(self.sources.spark, self.corrections)
        return self.staging.write(
            LEGS_TABLE, get_purchased_international_legs(orders, legs)
        )


def compare_metrics(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare two sets of metrics by key. A value is null if the row is missing on that side."""
    unpivoted_dfs = [
        _unpivot_metric(key, result, value_col)
        for value_col, results in (("value_before", before), ("value_after", after))
        for key, result in results.items()
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), unpivoted_dfs
        )
        .groupBy("keyv", "label", "measure")
        .agg(
            F.max("value_before").alias("value_before"),
            F.max("value_after").alias("value_after"),
        )
        .withColumn("changed", ~F.col("value_before").eqNullSafe(F.col("value_after")))
    )


def dashboard_restatement(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Apply header changes and rebookings, republish the dashboard, and report what changed.

    Corrected copies of the headers and legs are written to ``output`` alongside the report. Each
    value in a metric is identified by its ``measure`` and row ``label``; the label is null for
    single-row metrics. All keys in the store are updated atomically.
    """
    sources = open_dashboard_sources(spark, source)
    folder = OutputFolder(spark, output)
    jobs = order_changes_merge, leg_feed_replace
    corrections = [partial(job, spark, source, output=folder.path) for job in jobs]
    counts = SearchCounts()
    dataset_args = sources, as_of, lookback_months
    original = ComparisonDatasets(
        *dataset_args, staging=scratch_folder(spark), counts=counts
    )
    corrected = CorrectedDatasets(
        *dataset_args,
        staging=scratch_folder(spark),
        counts=counts,
        corrections=corrections,
    )
    counts.sides = original, corrected
    affected_keys = [key for key in METRICS if key not in SEARCH_ONLY_KEYS]
    before, recomputed = run_concurrently(
        spark,
        [
            partial(_compute_metrics, original, list(METRICS)),
            partial(_compute_metrics, corrected, affected_keys),
        ],
    )
    after = before | recomputed

    entry_dfs = [
        METRICS[key].entry(result.coalesce(1)) for key, result in after.items()
    ]
    entries = checkpoint(reduce(DataFrame.unionByName, entry_dfs))
    open_store(sources, store).replace(to_single_quoted(entries))
    return folder.write(REPORT_TABLE, compare_metrics(before, after))


def _compute_metrics(data: StagedDatasets, keys: list[str]) -> dict[str, DataFrame]:
    def compute_metric(key: str) -> DataFrame:
        return checkpoint(METRICS[key].compute(data))

    tasks = [partial(compute_metric, key) for key in keys]
    results = run_concurrently(data.sources.spark, tasks, MAX_CONCURRENT_METRICS)
    data.drop_large_tables()
    return dict(zip(keys, results))


def _unpivot_metric(key: str, result: DataFrame, value_col: str) -> DataFrame:
    """Unpivot ``result`` to one row per value, labelled by its first non-null string, if any."""
    label_cols = [name for name, dtype in result.dtypes if dtype == "string"]
    measure_cols = [name for name in result.columns if name not in label_cols]
    measure_map = F.map_from_arrays(F.lit(measure_cols), F.array(*measure_cols))
    return result.select(
        F.lit(key).alias("keyv"),
        F.coalesce(*label_cols, F.lit(None).cast("string")).alias("label"),
        F.explode(measure_map).alias("measure", value_col),
    )
