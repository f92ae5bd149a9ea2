"""Identity resolution across devices and accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.components import connected_components
from aerotally.operators.joins import skew_join_aggregate
from aerotally.sinks.folder import materialize
from aerotally.sources import open_sources


def cluster_devices(search_log: DataFrame) -> DataFrame:
    """Assign each device to a cluster of devices transitively linked by shared accounts.

    The cluster ID is its minimum device ID. Accounts are not graph nodes: each is represented by
    its minimum device ID (``home``), so the many single-device accounts add no edges.
    """
    device_searches = search_log.filter(F.col("phoneid").isNotNull())
    device_accounts = materialize(device_searches.select("phoneid", "uid").distinct())
    sign_ins = device_accounts.filter(F.col("uid").isNotNull())
    accounts = sign_ins.groupBy("uid").agg(F.min("phoneid").alias("home"))
    edges = skew_join_aggregate(sign_ins, accounts, "uid").select("phoneid", "home")
    components = connected_components(edges).withColumnRenamed("node", "phoneid")

    # Attribute each account to its representative device so it is counted once per cluster.
    devices = (
        accounts.withColumnRenamed("home", "phoneid")
        .unionByName(device_accounts.select("phoneid"), allowMissingColumns=True)
        .groupBy("phoneid")
        .agg(F.count("uid").alias("home_accounts"))
        .join(components, "phoneid", "left")
        .withColumn("cluster_id", F.coalesce("component", "phoneid"))
    )
    clusters = devices.groupBy("cluster_id").agg(
        F.count("*").alias("devices"), F.sum("home_accounts").alias("accounts")
    )
    members = skew_join_aggregate(devices, clusters, "cluster_id")
    return members.select("phoneid", "cluster_id", "devices", "accounts")


def traveller_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster devices by shared accounts, so users can be counted across device and account IDs."""
    return cluster_devices(open_sources(spark, source).searches)
