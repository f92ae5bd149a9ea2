"""Batch and streaming access to the input tables, in a folder or in the catalog."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally import files
from aerotally.catalog import CATALOG_PREFIX, CatalogNames
from aerotally.session import prepare_session
from aerotally.sources import schemas
from aerotally.sources.schemas import Table


class SchemaError(ValueError):
    """Raised when a source table or column is missing, or a column has the wrong type."""


class Sources(ABC):
    """The input tables at one location, each read with its declared schema."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the full table as a batch DataFrame."""

    @abstractmethod
    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read the table's existing and newly added files as a stream."""

    @abstractmethod
    def stored_schema(self, table: Table) -> StructType:
        """Return the table's actual schema in storage."""

    @property
    def orders(self) -> DataFrame:
        return self.read(schemas.ORDERS)

    @property
    def legs(self) -> DataFrame:
        return self.read(schemas.LEGS)

    @property
    def searches(self) -> DataFrame:
        return self.read(schemas.SEARCHES)

    @property
    def receipts(self) -> DataFrame:
        return self.read(schemas.RECEIPTS)

    @property
    def changes(self) -> DataFrame:
        return self.read(schemas.CHANGES)

    @property
    def leg_feed(self) -> DataFrame:
        return self.read(schemas.LEG_FEED)

    @property
    def airports(self) -> DataFrame:
        return self.read(schemas.AIRPORTS)

    def check(self, *tables: Table, types: bool = True) -> None:
        """Validate the tables' schemas, raising a ``SchemaError`` that lists all mismatches.

        If ``types`` is false, only check that the tables and their columns exist.
        """
        errors = [error for table in tables for error in self._problems(table, types)]
        if errors:
            raise SchemaError(
                f"Unusable sources in {self.location}: {'; '.join(errors)}."
            )

    def _problems(self, table: Table, types: bool) -> list[str]:
        if not self.has(table):
            return [f"{table.name} is missing"]
        actual_types = {
            field.name.lower(): field.dataType for field in self.stored_schema(table)
        }
        errors = []
        for field in StructType.fromDDL(table.columns):
            if field.name not in actual_types:
                errors.append(f"{table.name} lacks column {field.name}")
            elif types and actual_types[field.name] != field.dataType:
                errors.append(
                    f"{table.name}.{field.name} is {actual_types[field.name].simpleString()}, "
                    f"expected {field.dataType.simpleString()}"
                )
        return errors


class FolderSources(Sources):
    """Tables stored as ``<folder>/<table>.parquet``, each a Parquet file or directory."""

    def has(self, table: Table) -> bool:
        return files.exists(self.spark, self._path(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.columns).parquet(self._path(table))

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        path = self._path(table)
        if files.is_file(self.spark, path):
            # The file stream source rejects a single-file path but accepts a glob that matches it.
            path = files.join(self.location, f"{table.name}[.]parquet")
        reader = self.spark.readStream.schema(table.columns)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def stored_schema(self, table: Table) -> StructType:
        df = self.spark.read.parquet(self._path(table))
        if any(
            name.startswith("dt=")
            for name in files.list_names(self.spark, self._path(table))
        ):
            # Partition directory values are strings, regardless of the type Spark infers.
            df = df.withColumn("dt", F.col("dt").cast("string"))
        return df.schema

    def _path(self, table: Table) -> str:
        return files.join(self.location, f"{table.name}.parquet")


class CatalogSources(Sources):
    """Tables or views in the session catalog, such as a Hive metastore.

    Warehouse tables often store numbers and timestamps as strings, so columns are cast to their
    declared types. Values that cannot be cast become null.
    """

    def has(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def read(self, table: Table) -> DataFrame:
        return self._conform(self.spark.table(self.name_of(table)), table)

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return self._conform(reader.table(self.name_of(table)), table)

    def stored_schema(self, table: Table) -> StructType:
        return self.spark.table(self.name_of(table)).schema

    def name_of(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return CatalogNames.parse(self.location).name_of(table.name)

    @staticmethod
    def _conform(df: DataFrame, table: Table) -> DataFrame:
        fields = StructType.fromDDL(table.columns)
        return df.select(
            *[
                F.col(field.name).try_cast(field.dataType).alias(field.name)
                for field in fields
            ]
        )


def open_sources(spark: SparkSession, source: str) -> Sources:
    """Open the input tables at ``source``, either a folder path or ``catalog:<database>``.

    Append overrides for tables with different names or in other databases, as in
    ``catalog:sales,airline_orders=headers,flight_searches=logs.searches``.

    Every job calls this first, so it also configures the session, preserving any settings the
    caller has already set.
    """
    prepare_session(spark)
    if source.startswith(CATALOG_PREFIX):
        return CatalogSources(spark, source)
    return FolderSources(spark, source)
