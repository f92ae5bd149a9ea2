"""The dashboard's key/value table, backed by a folder or a database.

The table has ``keyv`` and ``payload`` columns, and other jobs also write to it. Both backends
update all keys in a refresh atomically, so the dashboard never sees a partial refresh.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally import files
from aerotally.session import new_run_dir
from aerotally.sinks.keyed_table import KeyedTable
from aerotally.sources import Sources
from aerotally.sources.schemas import METRIC_STORE

JDBC_PREFIX = "jdbc:"

# Prefix of the session settings that configure the JDBC store: ``table`` is the table name, and
# all others, such as ``user`` and ``password``, are connection properties.
JDBC_SETTINGS_PREFIX = "spark.aerotally.store."


class MetricStore(ABC):
    """A store of ``keyv`` and ``payload`` rows that supports upserts by key."""

    # Default location for the staging tables of a refresh.
    staging_path: str | None = None

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current rows."""

    @abstractmethod
    def replace(self, entries: DataFrame) -> None:
        """Upsert ``entries``, replacing all existing rows for their keys. Other rows are unchanged.

        ``entries`` may be evaluated twice, so checkpoint it first if it is expensive to compute.
        """

    @abstractmethod
    def delete(self, *keys: str) -> None:
        """Delete all rows with the given ``keys``."""

    def count(self, key: str) -> int:
        """Count the rows that match ``key`` exactly, comparing bytes to bypass collation rules."""
        return (
            self.read().filter(F.encode("keyv", "UTF-8") == F.lit(key.encode())).count()
        )


class FolderMetricStore(MetricStore):
    """A store at ``path`` that writes a full snapshot for each change.

    A new store is seeded from the source ``metric_store`` table, if there is one. The sources
    are never modified.
    """

    def __init__(self, sources: Sources, path: str):
        self.sources = sources
        self.staging_path = files.join(path, "staging")
        schema = StructType.fromDDL(METRIC_STORE.columns)
        self._table = KeyedTable(sources.spark, path, schema, keys=["keyv"])

    def read(self) -> DataFrame:
        if self._table.version() == 0 and self.sources.has(METRIC_STORE):
            return self.sources.read(METRIC_STORE)
        return self._table.read()

    def replace(self, entries: DataFrame) -> None:
        self._table.overwrite(
            self.read().join(entries, "keyv", "anti").unionByName(entries)
        )

    def delete(self, *keys: str) -> None:
        self._table.overwrite(self.read().filter(~F.col("keyv").isin(*keys)))


class JdbcMetricStore(MetricStore):
    """A store in an existing table of the database at ``url``, such as the dashboard's MySQL.

    Spark's JDBC writer supports neither deletes nor transactions across tasks. There is only one
    entry per metric, so entries are written over a single connection in one transaction. Keys are
    matched exactly, regardless of the column's collation.
    """

    def __init__(self, spark: SparkSession, url: str):
        self.spark = spark
        self.url = url
        self._properties = {
            name.removeprefix(JDBC_SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_SETTINGS_PREFIX)
        }
        self.table = self._properties.pop("table", METRIC_STORE.name)

    def read(self) -> DataFrame:
        df = self.spark.read.jdbc(self.url, self.table, properties=self._properties)
        return df.select("keyv", "payload")

    def replace(self, entries: DataFrame) -> None:
        insert_sql = f"INSERT INTO {self.table} (keyv, payload) VALUES (?, ?)"
        with self._transaction() as connection:
            for key, payload in entries.select("keyv", "payload").toLocalIterator():
                self._delete(connection, key)
                _execute(connection, insert_sql, key, payload)

    def delete(self, *keys: str) -> None:
        with self._transaction() as connection:
            for key in keys:
                self._delete(connection, key)

    def _delete(self, connection: JavaObject, key: str) -> None:
        """Delete the rows that match ``key`` exactly.

        The collation may ignore case or trailing spaces, and overriding it is dialect-specific.
        Inexact matches are therefore read first and reinserted in the same transaction.
        """
        from_where = f"FROM {self.table} WHERE keyv = ?"
        with closing(
            connection.prepareStatement(f"SELECT * {from_where} FOR UPDATE")
        ) as statement:
            statement.setString(1, key)
            result_set = statement.executeQuery()
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            inexact_matches = []
            while result_set.next():
                if result_set.getString("keyv") != key:
                    inexact_matches.append(
                        [result_set.getObject(i) for i in column_indexes]
                    )
        _execute(connection, f"DELETE {from_where}", key)
        reinsert_sql = (
            f"INSERT INTO {self.table} VALUES ({', '.join('?' * len(column_indexes))})"
        )
        for row in inexact_matches:
            _execute(connection, reinsert_sql, *row)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a connection, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _execute(connection: JavaObject, sql: str, *values: object) -> None:
    with closing(connection.prepareStatement(sql)) as statement:
        for position, value in enumerate(values, start=1):
            statement.setObject(position, value)
        statement.executeUpdate()


def open_store(sources: Sources, location: str | None) -> MetricStore:
    """Open the store at a JDBC URL or path. Defaults to a new store under the shared folder."""
    if location and location.startswith(JDBC_PREFIX):
        return JdbcMetricStore(sources.spark, location)
    return FolderMetricStore(sources, location or new_run_dir(sources.spark))
