"""Tests for the output folder and keyed table sinks."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally.sinks.folder import OutputFolder
from aerotally.sinks.keyed_table import KeyedTable
from tests.support.comparing import sort_rows, collect_sorted_rows
from tests.support.storage import get_file_mtimes


def keyed_table(spark, path: str, **options) -> KeyedTable:
    return KeyedTable(
        spark, path, StructType.fromDDL("key long, value long"), ["key"], **options
    )


def test_keyed_table_matches_reference_dict_across_patches_and_compactions(
    spark, output
):
    rng = Random(1)
    table = keyed_table(spark, output, max_patches=2)
    expected = {}
    keys = [None, *range(8)]
    assert collect_sorted_rows(table.read()) == []
    for version in range(1, 9):
        changes = [
            (rng.choice(keys), rng.choice([None, version]), rng.random() < 0.3)
            for _ in range(rng.choice([0, 5, 5, 5]))
        ]
        table.replace(
            spark.createDataFrame(changes, "key long, value long, gone boolean"),
            F.col("gone"),
        )
        for key, _, _ in changes:
            expected[key] = [row[:2] for row in changes if row[0] == key and not row[2]]

        assert table.version() == version
        assert collect_sorted_rows(table.read()) == sort_rows(
            row for rows in expected.values() for row in rows
        )


def test_small_patches_are_compacted_without_rewriting_large_base(spark, output):
    table = keyed_table(spark, output, max_patches=2)
    table.overwrite(spark.range(50_000).selectExpr("id AS key", "id AS value"))
    (base_dir,) = Path(output).iterdir()
    mtimes_before = get_file_mtimes(base_dir)
    for key in range(7):
        change = spark.sql(f"SELECT {key}L AS key, -1L AS value")
        table.replace(change, deleted=F.col("key") % 2 == 0)

    assert list(Path(output).glob("*-base")) == [base_dir]
    assert get_file_mtimes(base_dir) == mtimes_before
    assert collect_sorted_rows(table.read(F.col("key") < 8)) == [
        (1, -1),
        (3, -1),
        (5, -1),
        (7, 7),
    ]
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3


def test_cleanup_retains_recent_versions_and_those_of_other_writers(spark, output):
    def make_df(value: int):
        return spark.range(1).select(
            F.col("id").alias("key"), (F.col("id") + value).alias("value")
        )

    keyed_table(spark, output).overwrite(make_df(0))
    table = keyed_table(spark, output)
    table.overwrite(make_df(1))
    table.overwrite(make_df(2))
    snapshot = table.read()
    table.overwrite(make_df(3))

    assert sorted(int(path.name.split("-")[0]) for path in Path(output).iterdir()) == [
        0,
        2,
        3,
    ]
    assert collect_sorted_rows(snapshot) == [(0, 2)]


def test_drop_rejects_table_written_by_another_run(spark, output):
    OutputFolder(spark, output).write("numbers", spark.range(3))
    later_run = OutputFolder(spark, output)
    with pytest.raises(ValueError, match="not written by this run"):
        later_run.drop("numbers")
    assert later_run.has("numbers")
