"""Output tables registered in the session catalog so that analysts can query them by name."""

from pyspark.sql import DataFrame, SparkSession

from aerotally import files
from aerotally.catalog import CATALOG_PREFIX, CatalogNames
from aerotally.sinks.folder import OutputFolder


class CatalogTables(OutputFolder):
    """Parquet tables in existing databases, each stored at its default table location."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.names = CatalogNames.parse(location)

    def path_of(self, name: str) -> str:
        database, _, table = self.names.name_of(name).rpartition(".")
        return files.join(
            self.spark.catalog.getDatabase(database).locationUri, table.lower()
        )

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.names.name_of(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        # Without an explicit path, Spark rejects a partially written directory from a failed run.
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("path", self.path_of(name))
        )
        writer.saveAsTable(self.names.name_of(name))
        self._written.add(name)
        return self.spark.table(self.names.name_of(name))

    def drop(self, name: str) -> None:
        super().drop(name)
        self.spark.sql(
            "DROP TABLE IDENTIFIER(:name)", {"name": self.names.name_of(name)}
        )


def open_tables(spark: SparkSession, location: str | None) -> OutputFolder:
    """Return a catalog sink if ``location`` starts with ``catalog:``, otherwise a folder sink."""
    if location and location.startswith(CATALOG_PREFIX):
        return CatalogTables(spark, location)
    return OutputFolder(spark, location)
