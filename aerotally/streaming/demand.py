"""Sliding-window search counts per destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.nulls import all_not_null
from aerotally.plans.staging.searches import filter_in_scope_searches
from aerotally.sources.schemas import SEARCHES
from aerotally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamingJob,
    build_update_writer,
)

WINDOWS_TABLE = "destination_demand"

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"


def compute_sliding_demand(searches: DataFrame) -> DataFrame:
    """Count searches per destination over sliding event-time windows."""
    return (
        searches.filter(all_not_null("search_time", "arrcity"))
        .groupBy(F.window("search_time", WINDOW_LENGTH, WINDOW_SLIDE), "arrcity")
        .agg(F.count("*").alias("timesnum"))
        .select(F.col("window.start").alias("window_start"), "arrcity", "timesnum")
    )


def stream_destination_demand(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return a table of sliding 24-hour search counts per destination."""
    job = StreamingJob(spark, source, output, pace)
    demand = compute_sliding_demand(filter_in_scope_searches(job.read(SEARCHES)))
    table = job.keyed_table(
        WINDOWS_TABLE, demand.schema, keys=["window_start", "arrcity"]
    )
    job.run(destination_demand=build_update_writer(demand, table.replace))
    return table.read()
