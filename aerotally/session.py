"""Spark session configuration and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Joins rely on adaptive query execution (AQE) to handle skew. Unless forced, AQE does not split
# a skewed partition if the next operator could reuse the join's partitioning.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These take effect only if set before the session starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Above 2,000 partitions, tasks report average block sizes by default, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Jobs run many short queries. The remaining settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def prepare_session(spark: SparkSession) -> None:
    """Apply skew join defaults and, in local mode, tune parallelism to the available cores."""
    set_defaults(spark, SKEW_SETTINGS)
    if _is_local(spark):
        set_defaults(
            spark, _build_local_settings(spark.sparkContext.defaultParallelism)
        )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _build_local_settings(cores: int) -> dict[str, str]:
    """Return settings for one task per core. On small tables, Spark defaults to one or hundreds."""
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.files.openCostInBytes": "512k",
    }


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not _is_local(spark):
        raise ValueError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aerotally-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path for a run under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/aerotally-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()
