"""A landing table with exactly-once micro-batch appends and small-file compaction."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally.session import checkpoint
from aerotally.sinks.folder import OutputFolder, create_empty_df

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

FULL_PART_BYTES = 32 << 20


@dataclass(frozen=True)
class LandingTable:
    """An append-only table partitioned by ``partition``, a date or simple string column.

    Each partition consists of numbered parts. A batch rewrites the last part with its rows
    appended, or starts a new part if that one is full. The file count therefore scales with data
    volume rather than batch count, and full parts are never rewritten. Each row records its batch
    ID in the ``batch`` column.
    """

    folder: OutputFolder
    name: str
    schema: StructType
    key: str
    partition: str

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self._stored().select(*self.schema.names)

    def around(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows within the key range of ``rows``, including the ``batch`` column."""
        return self._stored().filter(self._in_range_of(rows)).drop("part")

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append ``rows`` and return them as read back from storage.

        New parts are written to a staging location first. If the job fails while overwriting the
        old parts, the replayed batch reuses the staged parts and only retries the overwrite.
        """
        rows = rows.withColumn("batch", F.lit(batch_id).cast("long"))
        partition_by = [self.partition, "part"]
        if batch_id == 0:
            self.folder.write_partitions(
                self.name, rows.withColumn("part", F.lit(0)), partition_by
            )
            return self.read()
        staged = self._set_aside(batch_id) or self.folder.write(
            self._aside, self._new_parts(rows)
        )
        self.folder.write_partitions(self.name, staged, partition_by)
        return staged.filter(F.col("batch") == batch_id).select(*self.schema.names)

    def add_unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the batch and ``add`` the rows whose key is not yet in their partition.

        ``dropDuplicates`` would keep every key in the state store indefinitely. This anti-joins
        against the table instead, without listing files in partitions the batch does not affect.
        """
        rows = batch_df.distinct()
        if batch_id > 0:
            rows = checkpoint(rows)
            stored = self._stored(
                [self._path(value) for value in self._known_values(rows)]
            )
            existing = stored.filter(self._in_range_of(rows)).select(
                self.key, self.partition
            )
            same_key = F.col(self.key) == F.col("_key")
            same_partition = F.col(self.partition).eqNullSafe(F.col("_partition"))
            rows = rows.join(
                existing.toDF("_key", "_partition"), same_key & same_partition, "anti"
            )
        return self.add(rows, batch_id)

    @property
    def _aside(self) -> str:
        return f"aside/{self.name}"

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema]).add("batch", "long").add("part", "integer")

    @property
    def _value(self) -> Column:
        return F.coalesce(F.col(self.partition).cast("string"), F.lit(NULL_PARTITION))

    def _path(self, value: str) -> str:
        return f"{self.name}/{self.partition}={value}"

    def _set_aside(self, batch_id: int) -> DataFrame | None:
        """Return the parts staged by a previous attempt at this batch, if any."""
        if not self.folder.is_complete(self._aside):
            return None
        staged = self.folder.read(self._aside, self._stored_schema)
        return None if staged.filter(F.col("batch") == batch_id).isEmpty() else staged

    def _new_parts(self, rows: DataFrame) -> DataFrame:
        """Assign a ``part`` to each row and union with the existing rows of those parts."""
        rows = checkpoint(rows)
        mapping, parts_to_rewrite = [], []
        for value in self._known_values(rows):
            last_part_id = max(
                map(int, self.folder.partitions(self._path(value), "part"))
            )
            part_path = f"{self._path(value)}/part={last_part_id}"
            is_full = self.folder.size(part_path) >= FULL_PART_BYTES
            mapping += [
                F.lit(value),
                F.lit(last_part_id + 1 if is_full else last_part_id),
            ]
            if not is_full:
                parts_to_rewrite.append(part_path)
        part_id = (
            F.try_element_at(F.create_map(*mapping), self._value)
            if mapping
            else F.lit(None)
        )
        assigned_df = rows.withColumn("part", F.coalesce(part_id, F.lit(0)))
        return self._stored(parts_to_rewrite).unionByName(assigned_df)

    def _known_values(self, rows: DataFrame) -> list[str]:
        """Return the partition values in ``rows`` that already exist in the table."""
        batch_values = set(rows.agg(F.collect_set(self._value)).first()[0])
        return sorted(
            batch_values.intersection(self.folder.partitions(self.name, self.partition))
        )

    def _in_range_of(self, rows: DataFrame) -> Column:
        return F.col(self.key).between(
            *rows.agg(F.min(self.key), F.max(self.key)).first()
        )

    def _stored(self, paths: list[str] | None = None) -> DataFrame:
        """Read the given partition paths, or the entire table by default."""
        spark = self.folder.spark
        if paths == [] or not self.folder.has(self.name):
            return create_empty_df(spark, self._stored_schema)
        reader = spark.read.schema(self._stored_schema)
        reader = reader.option("basePath", self.folder.path_of(self.name))
        return reader.parquet(*map(self.folder.path_of, paths or [self.name]))
