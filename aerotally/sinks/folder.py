"""Read and write Parquet tables in a job's output folder."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerotally import files
from aerotally.session import new_run_dir

log = logging.getLogger(__name__)

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class OutputFolder:
    """A folder of named tables. Defaults to a new run directory under the shared folder.

    ``write`` returns the table read back from storage, so downstream steps do not recompute it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_run_dir(spark)
        self._written: set[str] = set()

    def path_of(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return files.join(self.path, name)

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` exists."""
        return files.exists(self.spark, self.path_of(name))

    def is_complete(self, name: str) -> bool:
        """Return whether the table has the ``_SUCCESS`` marker of a completed ``write``."""
        return self.has(f"{name}/_SUCCESS")

    def partitions(self, name: str, by: str) -> list[str]:
        """List the table's values for the partition column ``by``, as strings."""
        entries = files.list_names(self.spark, self.path_of(name))
        return [
            entry.removeprefix(f"{by}=")
            for entry in entries
            if entry.startswith(f"{by}=")
        ]

    def size(self, name: str) -> int:
        """Return the size of the table ``name`` in bytes."""
        return files.size(self.spark, self.path_of(name))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table with columns in ``schema`` order, even if it is partitioned or empty."""
        quoted = ["`" + column.replace("`", "``") + "`" for column in schema.names]
        return (
            self.spark.read.schema(schema).parquet(self.path_of(name)).select(*quoted)
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table, overwriting any existing table with the same name."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self.path_of(name))
        self._written.add(name)
        log.info("Wrote %s", self.path_of(name))
        return self.read(name, df.schema)

    def write_partitions(self, name: str, df: DataFrame, by: Sequence[str]) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Rebalancing writes one file per small partition and splits large partitions across tasks.
        """
        writer = df.hint("rebalance", *by).write.partitionBy(*by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path_of(name))
        log.info("Replaced partitions of %s", self.path_of(name))

    def empty_partition(
        self, name: str, schema: StructType, by: str, day: date
    ) -> None:
        """Truncate one date partition, which ``write_partitions`` cannot do."""
        self.write(
            f"{name}/{by}={day.isoformat()}",
            create_empty_df(self.spark, schema).drop(by),
        )

    def wrote(self, name: str) -> bool:
        """Return whether this instance wrote the table ``name``."""
        return name in self._written

    def drop(self, name: str) -> None:
        """Drop a table written by this instance. Raise ``ValueError`` for any other table."""
        if not self.wrote(name):
            raise ValueError(f"{self.path_of(name)} was not written by this run.")
        file_system, location = files.resolve_path(self.spark, self.path_of(name))
        file_system.delete(location, True)
        self._written.remove(name)
        log.info("Dropped %s", self.path_of(name))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.read.schema(schema).parquet()


def scratch_folder(spark: SparkSession) -> OutputFolder:
    """Create a temporary folder for intermediate tables.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    folder = OutputFolder(spark)
    file_system, location = files.resolve_path(spark, folder.path)
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    if scope := _scope.get():
        scope.callback(file_system.delete, location, True)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Using one scope per step limits peak scratch usage to that of the largest step. Write results
    inside the block: DataFrames backed by these folders cannot be read after it exits.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table that survives executor loss.

    Unlike a checkpoint, a table supports column pruning and has size statistics, which Spark uses
    to decide whether to broadcast it.
    """
    return scratch_folder(df.sparkSession).write("rows", df)
