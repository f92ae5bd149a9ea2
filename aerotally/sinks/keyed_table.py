"""Upsert and delete by key in a Parquet table without rewriting unaffected rows.

The table uses a merge-on-read layout, with a base snapshot and incremental patches::

    orders/0000000000-base            full snapshot
    orders/0000000001-patch           upserted rows, and tombstones for deleted keys
    orders/0000000051-from-1-patch    compacted patch covering versions 1 to 51

Each change writes one new folder, which is committed once Spark writes its ``_SUCCESS`` marker. An
interrupted write therefore leaves the table unchanged. Concurrent writers are not supported.

As patches accumulate, the latest are compacted. An older part is rewritten only once later parts
add up to its size, so write cost scales with the size of the change, not the table's history.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally import files
from aerotally.operators.joins import skew_join_aggregate
from aerotally.sinks.folder import OutputFolder

BASE = "base"
PATCH = "patch"
PART_NAME = re.compile(
    rf"(?P<number>[0-9]+)-(from-(?P<first>[0-9]+)-)?(?P<kind>{BASE}|{PATCH})"
)

# Each patch adds read overhead; after this many, the next change triggers compaction.
MAX_PATCHES = 50


class KeyedTable:
    """A table at ``path`` that supports upserts by key. Duplicate and null keys are allowed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_patches: int = MAX_PATCHES,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.max_patches = max_patches
        self._folder = OutputFolder(spark, path)
        self._superseded: list[str] = []

    def version(self) -> int:
        """Return the number of committed changes, or 0 if the table does not exist yet."""
        return _version(self._parts())

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current rows, pushing ``key_filter`` (key columns only) down to every scan."""
        return self._live(self._entries(self._parts(), key_filter))

    def create_if_missing(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it does not exist yet."""
        if self.version() == 0:
            self.overwrite(df)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        parts = self._parts()
        self._supersede(
            parts, _get_next_part_name(parts, BASE), df.select(*self.schema.names)
        )

    def replace(self, changes: DataFrame, deleted: Column | None = None) -> None:
        """Upsert ``changes``, replacing all existing rows for each key it contains.

        Rows where ``deleted`` is true are tombstones: they only delete their key's existing rows.
        """
        parts = self._parts()
        patch = changes.select(
            *self.schema.names,
            F.lit(_version(parts)).cast("long").alias("_version"),
            (F.lit(False) if deleted is None else deleted.eqNullSafe(True)).alias(
                "_deleted"
            ),
        )
        if 0 < len(parts) <= self.max_patches:
            self._folder.write(_get_next_part_name(parts, PATCH), patch)
            return
        to_compact = self._worth_merging(parts)
        if to_compact:
            existing = self._with_newest_version(self._entries(to_compact), patch)
            patch = patch.unionByName(
                existing.filter(F.col("_newest").isNull()).drop("_newest")
            )
        if to_compact == parts:
            self.overwrite(self._live(patch))
        else:
            self._supersede(
                to_compact,
                _get_next_part_name(
                    parts, f"from-{_parse_first_version(to_compact[0])}-{PATCH}"
                ),
                patch,
            )

    def _supersede(self, old_parts: list[str], new_part: str, df: DataFrame) -> None:
        """Write ``df`` as ``new_part``, superseding ``old_parts``.

        The old parts are retained for in-flight readers. Those written by this instance are
        deleted on the next call.
        """
        self._folder.write(new_part, df)
        for part in filter(self._folder.wrote, self._superseded):
            self._folder.drop(part)
        self._superseded = old_parts

    def _worth_merging(self, parts: list[str]) -> list[str]:
        """Select parts to compact, starting at the oldest no larger than all later ones combined."""
        sizes = [self._folder.size(part) for part in parts]
        start_indexes = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return parts[next(start_indexes, -1) :]

    def _parts(self) -> list[str]:
        """List the committed parts that have not been superseded, oldest first."""
        parts: list[str] = []
        for name in reversed(files.list_names(self.spark, self._folder.path)):
            match = PART_NAME.fullmatch(name)
            is_active = match and (
                not parts or int(match["number"]) < _parse_first_version(parts[0])
            )
            if is_active and self._folder.is_complete(name):
                parts.insert(0, name)
        return parts

    def _entries(self, parts: list[str], key_filter: Column | None = None) -> DataFrame:
        """Return the latest rows and tombstones for each key in ``parts``."""
        schema = (
            StructType([*self.schema])
            .add("_version", "long")
            .add("_deleted", "boolean")
        )

        def read_parts(names: list[str]) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(
                *map(self._folder.path_of, names)
            )
            return df if key_filter is None else df.filter(key_filter)

        if len(parts) <= 1:
            return read_parts(parts)
        patches = [part for part in parts if part.endswith(PATCH)]
        # Base rows have a null version, so they are kept only if no patch contains their key.
        versioned = self._with_newest_version(read_parts(parts), read_parts(patches))
        return versioned.filter(F.col("_version").eqNullSafe(F.col("_newest"))).drop(
            "_newest"
        )

    def _live(self, entries: DataFrame) -> DataFrame:
        return entries.filter(~F.col("_deleted").eqNullSafe(True)).select(
            *self.schema.names
        )

    def _with_newest_version(self, df: DataFrame, patches: DataFrame) -> DataFrame:
        """Add ``_newest``: the latest version of each row's key in ``patches``, or null."""
        latest = patches.groupBy(
            *[F.col(key).alias(f"_patched_{key}") for key in self.keys]
        ).agg(F.max("_version").alias("_newest"))
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_patched_{key}")) for key in self.keys
        ]
        return skew_join_aggregate(df, latest, join_condition, "left").select(
            *df.columns, "_newest"
        )


def _parse_first_version(part: str) -> int:
    """Return the earliest version covered by ``part``."""
    match = PART_NAME.fullmatch(part)
    return 0 if match["kind"] == BASE else int(match["first"] or match["number"])


def _version(parts: list[str]) -> int:
    return int(parts[-1].partition("-")[0]) + 1 if parts else 0


def _get_next_part_name(parts: list[str], kind: str) -> str:
    return f"{_version(parts):010d}-{kind}"
