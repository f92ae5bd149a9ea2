"""Intermediate tables written to shared storage so they survive executor loss."""

from pyspark.sql import DataFrame

from aerotally.sinks.folder import OutputFolder, scratch_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(
    df: DataFrame, folder: OutputFolder | None = None, name: str = "rows"
) -> DataFrame:
    """Compute ``df`` once and write it to a table, by default in a new scratch folder.

    Upstream shuffle files are never read after the write, so Spark is told to delete them
    immediately. A multi-step job then only needs enough disk space for its largest step.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return (folder or scratch_folder(spark)).write(name, df)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
