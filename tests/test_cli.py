"""Tests for the command-line interface."""

import inspect
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

import aerotally
from aerotally.cli import build_parser, run
from aerotally.jobs import JOBS
from tests.support.comparing import assert_matches_reference
from tests.support.tables import make_leg, make_order


def test_every_job_is_a_subcommand_with_help():
    parser = build_parser()
    for name, job in JOBS.items():
        required_options = {
            "as_of": "--as-of=today",
            "store": "--store=here",
            "output": "--output=there",
        }
        job_args = [
            required_options[option]
            for option in inspect.signature(job).parameters
            if option in required_options
        ]
        assert parser.parse_args([name, "tables", *job_args]).job == name
    assert "dashboard_refresh" in parser.format_help()


def test_date_dependent_job_requires_as_of(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["dashboard_refresh", "tables", "--store", "here"])
    assert "required: --as-of" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("job", "option"), [("price_bands", "--store"), ("stream_order_upsert", "--output")]
)
def test_job_that_writes_requires_destination(capsys, job, option):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "tables"])
    assert f"required: {option}" in capsys.readouterr().err


def test_date_options_are_parsed_and_validated():
    parser = build_parser()
    path_args = ["tables", "--output", "there"]
    args = parser.parse_args(
        ["daily_route_searches", *path_args, "--days", "2024-06-01"]
    )
    assert args.days == [date(2024, 6, 1)]
    with pytest.raises(SystemExit):
        parser.parse_args(["order_paths", *path_args, "--as-of", "2024-02-30"])


def test_streaming_job_accepts_files_per_batch_and_saves_result(spark, awkward, output):
    argv = [
        "stream_order_upsert",
        awkward,
        "--files-per-batch",
        "1",
        "--save",
        f"{output}/result",
    ]
    run(spark, build_parser().parse_args([*argv, "--output", output]))
    assert_matches_reference(
        spark.read.parquet(f"{output}/result"), "stream_order_upsert", awkward
    )


def test_job_runs_in_subprocess(tables, output):
    source = tables(orders=[make_order(1)], legs=[make_leg(1)])
    result = subprocess.run(
        [sys.executable, "-m", "aerotally", "price_bands", source, "--store", output],
        cwd=Path(aerotally.__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert "low1K" in result.stdout
    assert list(Path(output).glob("*-base/_SUCCESS"))
