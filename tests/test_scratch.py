"""Tests for scratch table lifecycle and cleanup."""

from pathlib import Path

import pytest

from aerotally.sinks.folder import (
    OutputFolder,
    materialize,
    scratch_folder,
    scratch_scope,
)


def exists(folder: OutputFolder) -> bool:
    return Path(folder.path).exists()


def test_scope_cleans_up_own_scratch_and_preserves_other_output(spark, output):
    preexisting_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folder = scratch_folder(spark)
        df = materialize(scoped_folder.write("numbers", spark.range(5)))
        result_dfs = preexisting_folder.write("result", df), OutputFolder(
            spark, output
        ).write("result", df)
    assert not exists(scoped_folder)
    assert [result_df.count() for result_df in result_dfs] == [5, 5]


def test_nested_scope_preserves_outer_scope_folders(spark):
    with scratch_scope():
        outer_before = scratch_folder(spark)
        with scratch_scope():
            inner = scratch_folder(spark)
        outer_after = scratch_folder(spark)
        assert list(map(exists, (outer_before, inner, outer_after))) == [
            True,
            False,
            True,
        ]
    assert not exists(outer_before) and not exists(outer_after)


def test_scope_cleans_up_scratch_on_exception(spark):
    with pytest.raises(InterruptedError), scratch_scope():
        scoped_folder = scratch_folder(spark)
        raise InterruptedError
    assert not exists(scoped_folder)
