"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from polyloom.jobs.registry import Job, discover_jobs
from polyloom.plans.workspace import scratch_space
from polyloom.session import build_session
from polyloom.sources.files import write_files
from polyloom.streaming.runner import Pacing


def main(argv: Sequence[str] | None = None, package: str = "polyloom.jobs") -> None:
    """Run the `python -m polyloom` CLI for the jobs in `package`."""
    jobs = discover_jobs(package)
    parser = argparse.ArgumentParser(
        prog="polyloom", description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder for what the job writes; reuse it to resume or update"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job argument, as text or JSON",
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the returned rows to a new .parquet, .csv or .json folder",
    )
    run_parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    job = jobs[args.job]
    try:
        job_kwargs = parse_job_arguments(
            job, args.set + ([f"output={args.output}"] if args.output else [])
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.job, args.master)
    with scratch_space(spark):
        result = job(spark, args.data, **job_kwargs)
        if args.save:
            write_files(result, args.save)
        else:
            result.show(truncate=60)


def parse_job_arguments(job: Job, settings: Sequence[str]) -> dict[str, Any]:
    """Parse NAME=VALUE pairs into keyword arguments. Values are parsed as JSON, except for string parameters."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    job_kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} takes {', '.join(parameters) or 'no arguments'}, not {name}"
            )
        default = parameters[name].default
        annotation = parameters[name].annotation
        if isinstance(default, str) or annotation == "str | None":
            job_kwargs[name] = raw_value
        elif isinstance(default, Pacing):
            job_kwargs[name] = Pacing(**json.loads(raw_value))
        else:
            job_kwargs[name] = json.loads(raw_value)
    return job_kwargs
