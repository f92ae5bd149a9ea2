"""Streaming ingestion of the search log into a landing table."""

from pyspark.sql import DataFrame, SparkSession

from aerotally.functions.dates import partition_date
from aerotally.sources.schemas import SEARCHES
from aerotally.streaming.landing import LandingTable
from aerotally.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamingJob

LANDED_TABLE = "landed_searches"


def stream_search_ingest(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Ingest searches into a day-partitioned table, dropping duplicates however late they arrive.

    Duplicates are exact copies with the same day, so only that partition has to be checked.
    Searches without a valid date are written to the null partition.
    """
    job = StreamingJob(spark, source, output, pace)
    searches = job.read(SEARCHES).withColumn("search_day", partition_date()).drop("dt")
    landing_table = LandingTable(
        job.folder, LANDED_TABLE, searches.schema, "search_id", "search_day"
    )
    job.run(search_ingest=searches.writeStream.foreachBatch(landing_table.add_unseen))
    return landing_table.read()
