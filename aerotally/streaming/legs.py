"""Build the international legs staging table from separate header and leg streams.

A stream-stream join would keep an order's rows in one task's state indefinitely. Instead, both
sides are written to a landing table and each micro-batch is joined to it with a batch join, which
lets adaptive query execution split skewed orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.rules import is_purchased, is_international
from aerotally.plans.staging.legs import get_purchased_international_legs
from aerotally.sinks.folder import create_empty_df
from aerotally.sources.schemas import LEGS, ORDERS
from aerotally.streaming.landing import LandingTable
from aerotally.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamingJob

LANDED_TABLE = "landed_headers_and_legs"
LEGS_TABLE = "streamed_international_legs"


def stream_international_legs(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each leg to the staging table once it and its header have arrived, in either order.

    Each batch writes its own partition, which is overwritten on replay. Returns the table.
    """
    job = StreamingJob(spark, source, output, pace)
    headers = job.read(ORDERS).filter(is_purchased())
    legs = job.read(LEGS).filter(is_international())
    combined = headers.withColumn("side", F.lit(ORDERS.name)).unionByName(
        legs.withColumn("side", F.lit(LEGS.name)), allowMissingColumns=True
    )
    landing_table = LandingTable(
        job.folder, LANDED_TABLE, combined.schema, "order_id", "side"
    )

    def join_legs(header_side: DataFrame, leg_side: DataFrame) -> DataFrame:
        return get_purchased_international_legs(
            header_side.filter(F.col("side") == ORDERS.name).select(*headers.columns),
            leg_side.filter(F.col("side") == LEGS.name).select(*legs.columns),
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = landing_table.add(batch_df, batch_id)
        stored_df = landing_table.around(new_df)
        joined_df = join_legs(new_df, stored_df).union(
            join_legs(stored_df.filter(F.col("batch") < batch_id), new_df)
        )
        job.folder.write(f"{LEGS_TABLE}/batch={batch_id}", joined_df)

    job.run(paired_legs=combined.writeStream.foreachBatch(append_batch))
    schema = get_purchased_international_legs(headers, legs).schema
    if not job.folder.has(LEGS_TABLE):
        return create_empty_df(spark, schema)
    return job.folder.read(LEGS_TABLE, schema)
