"""Dashboard metric definition and publishing."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.ranking import top_n
from aerotally.plans.staging.datasets import Datasets
from aerotally.session import checkpoint
from aerotally.settings import TOP_N
from aerotally.sinks.metric_store import MetricStore, open_store
from aerotally.sinks.payloads import to_json_array, to_json_object, to_single_quoted

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Metric:
    """A metric that the dashboard looks up by ``key``.

    It is serialized as a JSON object if ``single_row`` is set, and as an array otherwise. If
    ``ranked_by`` is set, it is limited to the top ``length`` rows by that column.
    """

    key: str
    measure: Callable[[Datasets], DataFrame]
    single_row: bool = False
    ranked_by: str | None = None
    length: int = TOP_N

    def compute(self, datasets: Datasets) -> DataFrame:
        """Compute the metric and apply its top-N limit, if any."""
        return self.cut(self.measure(datasets))

    def cut(self, df: DataFrame) -> DataFrame:
        """Limit a ranked metric to its top rows, breaking ties by the first column."""
        if self.ranked_by is None:
            return df
        return top_n(df, self.ranked_by, df.columns[0], self.length)

    def entry(self, result: DataFrame) -> DataFrame:
        """Serialize ``result`` to a single row with ``keyv`` and a JSON ``payload``."""
        payload = (
            to_json_object(result)
            if self.single_row
            else to_json_array(result, self.ranked_by)
        )
        return payload.select(F.lit(self.key).alias("keyv"), "payload")

    def publish(self, result: DataFrame, store: MetricStore) -> DataFrame:
        """Upsert ``result`` into the store under the metric's key and return the published rows."""
        result = checkpoint(result)
        store.replace(to_single_quoted(self.entry(result.coalesce(1))))
        log.info("Published %s", self.key)
        return result

    def refresh(self, datasets: Datasets, store_location: str | None) -> DataFrame:
        """Compute the metric and publish it to the store at ``store_location``."""
        return self.publish(
            self.compute(datasets), open_store(datasets.sources, store_location)
        )
