"""Read per-task shuffle metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Large events that the tests do not need.
EXCLUDED_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


class EventLog:
    """Event log reader for a single Spark session started with ``settings``."""

    def __init__(self, log_dir: Path):
        self.folder = log_dir
        self.settings = {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_EVENTS),
        }

    def busiest_task(self, spark: SparkSession, job: Callable[[], DataFrame]) -> int:
        """Run ``job``, evaluate its result and return the most shuffle records read by any task."""
        return max(self.shuffled_rows(spark, job))

    def shuffled_rows(
        self, spark: SparkSession, job: Callable[[], DataFrame]
    ) -> list[int]:
        """Run ``job``, evaluate its result and return each task's count of shuffle records read."""
        (log_path,) = self.folder.glob("local-*")
        listener_bus = spark.sparkContext._jsc.sc().listenerBus()
        listener_bus.waitUntilEmpty()
        with log_path.open("rb") as log:
            log.seek(log_path.stat().st_size)
            job().write.format("noop").mode("overwrite").save()
            listener_bus.waitUntilEmpty()
            lines = [
                line
                for line in log
                if line.startswith(b'{"Event"') and line.endswith(b"\n")
            ]
        task_metrics = filter(
            None, (json.loads(line).get("Task Metrics") for line in lines)
        )
        return [
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        ]
