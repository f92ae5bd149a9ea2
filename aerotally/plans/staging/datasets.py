"""Definitions and lineage of the staging datasets for a run."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aerotally.concurrency import computed_once
from aerotally.functions.dates import is_recent
from aerotally.plans.staging.legs import (
    HEADER_COLUMNS,
    get_purchased_international_headers,
    get_purchased_international_legs,
)
from aerotally.plans.staging.orders import compute_trip_hours, count_orders_by_buyer
from aerotally.plans.staging.paths import PATH_INPUT_COLUMNS, reduce_to_paths
from aerotally.plans.staging.searches import (
    filter_in_scope_searches,
    count_prior_searches,
    count_searches_by_airport,
    summarize_device_searches,
)
from aerotally.settings import AS_OF, LOOKBACK_MONTHS
from aerotally.sinks.folder import OutputFolder, materialize
from aerotally.sources import Sources, open_sources

LEGS_TABLE = "international_legs"
HOURS_TABLE = "trip_hours"
PATHS_TABLE = "order_paths"
STAGING_TABLES = (LEGS_TABLE, HOURS_TABLE, PATHS_TABLE)


@dataclass
class Datasets:
    """Lazily evaluated datasets for jobs that use each once and read only what they need."""

    sources: Sources
    as_of: date = AS_OF
    lookback_months: int = LOOKBACK_MONTHS

    @computed_once
    def airports(self) -> DataFrame:
        return self.sources.airports

    @computed_once
    def legs(self) -> DataFrame:
        return get_purchased_international_legs(self.sources.orders, self.sources.legs)

    @computed_once
    def headers(self) -> DataFrame:
        """Order headers for ``legs``. May contain duplicates, so do not rely on row counts."""
        return get_purchased_international_headers(
            self.sources.orders, self.sources.legs
        )

    @computed_once
    def recent_legs(self) -> DataFrame:
        return self.legs.filter(is_recent(self.as_of, self.lookback_months))

    @computed_once
    def recent_buyers(self) -> DataFrame:
        return count_orders_by_buyer(
            self.headers.filter(is_recent(self.as_of, self.lookback_months))
        )

    @computed_once
    def orders(self) -> DataFrame:
        return compute_trip_hours(self.legs)

    @computed_once
    def trip_hours(self) -> DataFrame:
        return self.orders.select("order_id", "ordertime")

    @computed_once
    def paths(self) -> DataFrame:
        # Building paths scans the legs several times. Materialize to run the header join only once.
        return reduce_to_paths(
            materialize(self.recent_legs.select(*PATH_INPUT_COLUMNS))
        )

    @computed_once
    def stored_paths(self) -> DataFrame:
        """Materialized paths, for plans that read them more than once."""
        return materialize(self.paths)

    @computed_once
    def searches(self) -> DataFrame:
        return filter_in_scope_searches(self.sources.searches)

    @computed_once
    def recent_searches(self) -> DataFrame:
        return self.searches.filter(is_recent(self.as_of, self.lookback_months))

    @computed_once
    def devices(self) -> DataFrame:
        return summarize_device_searches(self.searches, self.recent_buyers)

    @computed_once
    def prior_searches(self) -> DataFrame:
        return count_prior_searches(self.stored_paths, self.searches)

    def demand_at(self, airport_column: str) -> DataFrame:
        """Count distinct users and searches per airport ``code`` in ``airport_column``."""
        return count_searches_by_airport(self.searches, airport_column)


@dataclass
class StagedDatasets(Datasets):
    """Datasets for multi-metric runs, with shared results materialized on first access.

    Safe to access from multiple threads. Each table is written once, when its inputs are ready.
    """

    staging: OutputFolder = field(kw_only=True)

    @computed_once
    def legs(self) -> DataFrame:
        return self.staging.write(LEGS_TABLE, super().legs)

    @computed_once
    def headers(self) -> DataFrame:
        return self.legs.select(*HEADER_COLUMNS)

    @computed_once
    def orders(self) -> DataFrame:
        return materialize(super().orders)

    @computed_once
    def trip_hours(self) -> DataFrame:
        return self.staging.write(HOURS_TABLE, super().trip_hours)

    @computed_once
    def paths(self) -> DataFrame:
        return self.staging.write(PATHS_TABLE, reduce_to_paths(self.recent_legs))

    @computed_once
    def stored_paths(self) -> DataFrame:
        return self.paths

    @computed_once
    def devices(self) -> DataFrame:
        return materialize(super().devices)

    @computed_once
    def prior_searches(self) -> DataFrame:
        return materialize(super().prior_searches)

    @computed_once
    def demand(self) -> DataFrame:
        return materialize(
            count_searches_by_airport(self.searches, "depcity", "arrcity")
        )

    def demand_at(self, airport_column: str) -> DataFrame:
        return self.demand.filter(self.demand["end"] == airport_column)

    def drop_large_tables(self) -> None:
        """Drop the legs and paths tables staged by this run. Trip hours are kept for analysts."""
        for table_name in filter(self.staging.wrote, (LEGS_TABLE, PATHS_TABLE)):
            self.staging.drop(table_name)


def open_datasets(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    lookback_months: int = LOOKBACK_MONTHS,
) -> Datasets:
    """Return the datasets backed by the input tables at ``source``."""
    return Datasets(open_sources(spark, source), as_of, lookback_months)
