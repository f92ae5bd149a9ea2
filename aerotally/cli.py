"""Command-line interface with one subcommand per job and an option per keyword argument."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aerotally.jobs import JOBS
from aerotally.session import build_session
from aerotally.sources import SchemaError
from aerotally.streaming.runner import AVAILABLE_NOW, TriggerConfig


def day(text: str) -> date:
    """Parse a date given as ``yyyy-MM-dd`` or ``today``."""
    return date.today() if text == "today" else date.fromisoformat(text)


CATALOG_SOURCE_SYNTAX = "catalog:<database>[,<table>=<name>...]"

OPTIONS = {
    # Required: a run in an auto-generated directory has no consumers and cannot be resumed.
    "output": {"required": True, "help": "folder for the job's tables"},
    "store": {"required": True, "help": "folder or JDBC URL of the metric store"},
    "staging": {"help": f"folder for the staging tables, or {CATALOG_SOURCE_SYNTAX}"},
    # Required: a scheduled run must not silently fall back to a fixed date.
    "as_of": {
        "type": day,
        "required": True,
        "help": "the day to report on: yyyy-MM-dd or 'today'",
    },
    "days": {"type": day, "nargs": "+", "help": "the days to load; all if left out"},
    "keys": {"nargs": "+", "help": "the metric keys to refresh; all if left out"},
    "lookback_months": {"type": int, "help": "how many months count as recent"},
    "holdout_months": {
        "type": int,
        "help": "how many of the last months to leave unseen",
    },
    "months": {"type": int, "help": "how many month ends to rebuild"},
    "length": {"type": int, "help": "length of each ranking"},
    "factor": {"type": int, "help": "how many times off the median an outlier is"},
    "threshold": {"type": int, "help": "searches within an hour that make a burst"},
    "tight_minutes": {"type": int, "help": "layovers below this are tight"},
    "segments": {"type": int, "help": "number of segments"},
    "min_share": {
        "type": float,
        "help": "share of all searches that makes a route frequent",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="aerotally", description="Run a flight analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "source", help=f"folder of the input tables, or {CATALOG_SOURCE_SYNTAX}"
        )
        command.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "pace":
                _add_rate_limit_options(command)
            elif parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag, default=parameter.default, **OPTIONS[parameter.name]
                )
    return parser


def _add_rate_limit_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--every", help="keep running, with this interval, such as '5 minutes'"
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        default=AVAILABLE_NOW.files_per_batch,
        help="most files of a source in one batch",
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by ``args``, then save its result or show the first rows."""
    options = vars(args).copy()
    job = JOBS[options.pop("job")]
    source = options.pop("source")
    save_path = options.pop("save")
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("every")
        )
    result_df = job(spark, source, **options)
    if save_path:
        result_df.write.mode("errorifexists").parquet(save_path)
    else:
        result_df.show(truncate=80)
    return result_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in a dedicated Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aerotally").setLevel(logging.INFO)
    with build_session(f"aerotally {args.job}") as spark:
        try:
            run(spark, args)
        except SchemaError as error:
            raise SystemExit(str(error)) from error
