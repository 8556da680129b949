"""Command line: list the jobs, or run one and show or store its result."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date, timedelta
from typing import Any

from payment_insights.catalog import JOBS
from payment_insights.functions.times import reporting_date
from payment_insights.session import build_session
from payment_insights.sources.locations import Location
from payment_insights.sources.outputs import publish
from payment_insights.sources.scratch import scratch_scope
from payment_insights.streaming.intake import Intake


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="payment-insights", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they are for")

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--data", required=True, help="the input tables' folder, or catalog:DATABASE"
    )
    run.add_argument("--output", help="write here instead of showing the first rows")
    run.add_argument(
        "--as-of", type=reporting_date, help="the reporting date, or today"
    )
    run.add_argument(
        "--cut-off", type=date.fromisoformat, help="where a model's past ends"
    )
    run.add_argument(
        "--reuse-model", action="store_true", help="score with the saved model"
    )
    run.add_argument(
        "--rebuild", action="store_true", help="build a refreshed table anew"
    )
    run.add_argument("--name", help="the table, for jobs that take any one table")
    run.add_argument("--database", help="the catalog database to publish in")
    run.add_argument("--master", help="the Spark master, unless spark-submit names it")
    run.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )

    streams = run.add_argument_group("streams")
    streams.add_argument(
        "--poll", type=_parse_seconds, help="keep running, with so many seconds a batch"
    )
    streams.add_argument(
        "--disorder",
        type=_parse_seconds,
        help="by how many seconds a row may trail the newest one",
    )
    streams.add_argument(
        "--files-per-batch", type=int, help="the most files that a batch takes"
    )
    streams.add_argument(
        "--shards", type=int, help="the folders of each remembered table"
    )
    streams.add_argument(
        "--state-partitions", type=int, help="the partitions of Spark's state"
    )
    return parser


def _job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict[str, Any]:
    job_keys = ("as_of", "cut_off", "reuse_model", "rebuild", "name", "database")
    options = {name: getattr(args, name) for name in job_keys if getattr(args, name)}
    stream_keys = ("poll", "disorder", "files_per_batch", "shards", "state_partitions")
    if stream_options := {
        name: getattr(args, name) for name in stream_keys if getattr(args, name)
    }:
        options["intake"] = Intake(**stream_options)

    job_params = inspect.signature(JOBS[args.job]).parameters
    if unsupported := [name for name in options if name not in job_params]:
        parser.error(f"{args.job} takes no {' or '.join(unsupported)}")
    if "output_dir" in job_params:
        options["output_dir"] = args.output
    return options


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return

    options = _job_options(parser, args)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    with scratch_scope():
        result = JOBS[args.job](spark, args.data, **options)
        if args.output:
            publish(result, Location(spark, args.output) / f"results/{args.job}")
        else:
            result.show(truncate=False)
