"""Streaming sessionization of searches into visits, which late data can extend or merge."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally.functions.dates import DAY, time_bucket
from aerotally.functions.nulls import all_not_null
from aerotally.operators.joins import skew_join_aggregate
from aerotally.operators.sessions import merge_spans, bucket_spans
from aerotally.plans.funnel.visits import VISIT_GAP
from aerotally.plans.staging.searches import filter_in_scope_searches
from aerotally.session import checkpoint
from aerotally.sinks.keyed_table import KeyedTable
from aerotally.sources.schemas import SEARCHES
from aerotally.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamingJob

VISITS_TABLE = "search_sessions"
VISIT_SCHEMA = "phoneid bigint, session_start timestamp_ntz, session_end timestamp_ntz, searches bigint"

# Maximum number of date ranges that a batch scans in the visits table.
MAX_TIME_RANGES = 16


def merge_batch(table: KeyedTable, searches: DataFrame, batch_id: int) -> None:
    """Merge one batch of searches into the stored visits.

    ``session_window`` would close visits at the watermark, so state is stored in the table instead.
    Counts are additive, so a batch must not be merged twice. Each batch writes exactly one table
    version, so a batch whose version already exists is a replay and is skipped.
    """
    if batch_id < table.version():
        return
    spans = bucket_spans(
        searches, "phoneid", "search_time", VISIT_GAP, count_as="searches"
    )
    spans = checkpoint(spans.drop("slot"))
    affected_visits = checkpoint(
        _find_adjacent_visits(table.read(_build_time_range_filter(spans)), spans)
    )
    merged = merge_spans(
        spans.unionByName(affected_visits), "phoneid", VISIT_GAP, count="searches"
    )
    superseded = affected_visits.withColumn("superseded", F.lit(True))
    table.replace(
        merged.unionByName(superseded, allowMissingColumns=True),
        deleted=F.col("superseded"),
    )


def _build_time_range_filter(spans: DataFrame) -> Column:
    """Build a predicate with literal bounds covering every visit within ``VISIT_GAP`` of a span.

    The days in ``spans`` are split into ranges at the largest gaps, so that the scan skips the
    history between a late-arriving search and current data.
    """
    days = sorted(
        spans.agg(F.collect_set(time_bucket(F.col("session_start"), DAY))).first()[0]
    )
    largest_gaps = sorted(zip(days, days[1:]), key=lambda pair: pair[0] - pair[1])[
        : MAX_TIME_RANGES - 1
    ]
    bounds = sorted(
        [*days[:1], *[day for pair in largest_gaps for day in pair], *days[-1:]]
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    range_predicates = [
        (F.col("session_end") >= epoch + F.lit(first_day * DAY - VISIT_GAP))
        & (F.col("session_start") <= epoch + F.lit((last_day + 1) * DAY + VISIT_GAP))
        for first_day, last_day in zip(bounds[::2], bounds[1::2])
    ]
    return reduce(or_, range_predicates, F.lit(False))


def _find_adjacent_visits(visits: DataFrame, spans: DataFrame) -> DataFrame:
    """Return visits within ``VISIT_GAP`` of the overall time range of their device's new spans."""
    device_bounds = spans.groupBy("phoneid").agg(
        (F.min("session_start") - F.lit(VISIT_GAP)).alias("reach_from"),
        (F.max("session_end") + F.lit(VISIT_GAP)).alias("reach_to"),
    )
    return (
        skew_join_aggregate(visits, device_bounds, "phoneid")
        .filter(F.col("session_end") >= F.col("reach_from"))
        .filter(F.col("session_start") <= F.col("reach_to"))
        .select(*visits.columns)
    )


def stream_search_sessions(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return a table of search visits per device, including open visits."""
    job = StreamingJob(spark, source, output, pace)
    searches = filter_in_scope_searches(job.read(SEARCHES)).select(
        "phoneid", "search_time"
    )
    searches = searches.filter(all_not_null("phoneid", "search_time"))
    schema = StructType.fromDDL(VISIT_SCHEMA)
    table = job.keyed_table(
        VISITS_TABLE, schema, keys=["phoneid", "session_start", "session_end"]
    )
    job.run(
        search_sessions=searches.writeStream.foreachBatch(partial(merge_batch, table))
    )
    return table.read()
