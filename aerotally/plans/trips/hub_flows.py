"""Top passenger flows through each transfer airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.ranking import top_n_per_group
from aerotally.plans.staging.datasets import open_datasets
from aerotally.plans.trips.layovers import extract_transfers
from aerotally.settings import TOP_N


def get_top_transfer_flows(legs: DataFrame, length: int = TOP_N) -> DataFrame:
    """Return the top ``length`` (previous, next) airport pairs by transfer count for each hub.

    Ties are broken by ascending airport codes. ``avg_minutes`` is the pair's mean layover time.
    """
    flows = (
        extract_transfers(legs)
        .groupBy("airport", "came_from", "flew_to")
        .agg(F.count("*").alias("transfers"), F.avg("minutes").alias("avg_minutes"))
        .withColumn("flow", F.struct("came_from", "flew_to"))
    )
    return top_n_per_group(flows, "airport", "transfers", "flow", length).drop("flow")


def transfer_flows(
    spark: SparkSession, source: str, *, length: int = TOP_N
) -> DataFrame:
    """Report the most common inbound and outbound airport pairs for each transfer airport."""
    return get_top_transfer_flows(open_datasets(spark, source).legs, length)
