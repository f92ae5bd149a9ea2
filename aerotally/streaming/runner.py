"""Shared streaming job utilities: reading sources, checkpointing and awaiting termination."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from aerotally.session import set_defaults
from aerotally.sinks.folder import OutputFolder
from aerotally.sinks.keyed_table import KeyedTable
from aerotally.sinks.metric_store import MetricStore, open_store
from aerotally.sources import open_sources
from aerotally.sources.schemas import Table

log = logging.getLogger(__name__)

# State is never evicted, so it must be stored on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write. Monitor its size in bytes instead.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

POLL_SECONDS = 1


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming job.

    Each batch reads at most ``files_per_batch`` files per source. If ``every`` is set to an
    interval such as ``"5 minutes"``, the job runs until stopped. Otherwise it terminates after
    processing the files that were available at startup.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamingJob:
    """A single run of a streaming job, with its tables and checkpoints stored under ``output``."""

    def __init__(
        self, spark: SparkSession, source: str, output: str | None, pace: TriggerConfig
    ):
        set_defaults(spark, STATE_SETTINGS)
        self.sources = open_sources(spark, source)
        self.folder = OutputFolder(spark, output)
        self.pace = pace

    def read(self, table: Table) -> DataFrame:
        """Read a source table as a stream, using its declared schema."""
        return self.sources.stream(table, self.pace.files_per_batch)

    def keyed_table(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a table in the output folder that supports upserts by key."""
        return KeyedTable(self.folder.spark, self.folder.path_of(name), schema, keys)

    def metric_store(self, location: str | None) -> MetricStore:
        """Open the metric store at ``location``, defaulting to the one in the output folder."""
        return open_store(self.sources, location or self.folder.path_of("metric_store"))

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Build a writer that appends ``df`` exactly once to a table in the output folder."""
        return df.writeStream.format("parquet").option(
            "path", self.folder.path_of(name)
        )

    def run(self, **writers: DataStreamWriter) -> None:
        """Run the writers concurrently until all terminate, checkpointing each under its name.

        If one query fails, the others are stopped and its error is raised.
        """
        active_queries: list[StreamingQuery] = []
        try:
            for name, writer in writers.items():
                active_queries.append(self._start(name, writer))
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        if self.pace.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.pace.every)
        checkpoint_dir = self.folder.path_of(f"checkpoints/{name}")
        log.info("Starting the stream %s from %s", name, checkpoint_dir)
        return writer.option("checkpointLocation", checkpoint_dir).start()


def build_update_writer(
    aggregated_df: DataFrame, write_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build an update-mode writer that passes each batch's changed rows to ``write_batch``.

    The rows contain running totals rather than deltas, so replaying a batch is idempotent.
    """
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
