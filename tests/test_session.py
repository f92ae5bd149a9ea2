"""Tests for Spark session configuration and the shared directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from aerotally.session import (
    SHARED_DIR_SETTING,
    SKEW_SETTINGS,
    new_run_dir,
    prepare_session,
    set_defaults,
    get_shared_dir,
)


def make_mock_session(master: str, settings: dict[str, str]) -> Mock:
    context = Mock(master=master)
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir = lambda path: context.getCheckpointDir.configure_mock(
        return_value=path
    )
    return Mock(sparkContext=context, conf=settings)


def test_run_dirs_are_unique_and_under_configured_shared_dir():
    spark = make_mock_session("yarn", {SHARED_DIR_SETTING: "hdfs:///shared/"})
    first = new_run_dir(spark)
    second = new_run_dir(spark)
    assert first != second
    assert first.startswith("hdfs:///shared/aerotally-")


def test_cluster_session_requires_shared_dir_setting():
    with pytest.raises(ValueError, match=SHARED_DIR_SETTING):
        get_shared_dir(make_mock_session("yarn", {}))


def test_local_session_reuses_one_temp_dir():
    spark = make_mock_session("local[2]", {})
    assert Path(get_shared_dir(spark)).is_dir()
    assert get_shared_dir(spark) == get_shared_dir(spark)


def test_defaults_do_not_override_user_config(spark, configure):
    configure({"aerotally.test.chosen": "theirs"})
    set_defaults(
        spark, {"aerotally.test.chosen": "ours", "aerotally.test.open": "ours"}
    )
    assert spark.conf.get("aerotally.test.chosen") == "theirs"
    assert spark.conf.get("aerotally.test.open") == "ours"


def test_prepare_session_preserves_cluster_partitioning():
    spark = Mock(sparkContext=Mock(master="yarn"))
    spark.conf.get.return_value = None
    prepare_session(spark)
    assert dict(call.args for call in spark.conf.set.call_args_list) == SKEW_SETTINGS
