"""Run any job from the command line. Each of a job's parameters becomes an option."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tiermill import scratch
from tiermill.jobs import JOBS
from tiermill.session import get_session

log = logging.getLogger(__name__)

Jobs = Mapping[str, Callable[..., DataFrame]]


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tiermill", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job_name, help=summary, description=description
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--output", help="save the result as Parquet in this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run one job and print or save its result. Return exit code 0 on success or 1 on failure."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiermill").setLevel(logging.INFO)

    spark = get_session(f"tiermill {job_name}")
    try:
        with scratch.released(spark):
            result_df = jobs[job_name](spark, **options)
            if output_path:
                result_df.write.parquet(output_path)
            else:
                result_df.show(num_rows, truncate=60)
    except Exception:
        log.exception("%s failed", job_name)
        return 1
    return 0


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    type_hints = get_type_hints(job)
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        kwargs = _get_argparse_options(type_hints[parameter.name])
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default is not None:
            kwargs.update(default=parameter.default, help="default: %(default)s")
        subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _get_argparse_options(type_hint: Any) -> dict[str, Any]:
    """Map a type hint to ``add_argument`` keyword arguments."""
    origin = get_origin(type_hint)
    type_args = get_args(type_hint)
    if origin is UnionType:
        return _get_argparse_options(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Literal:
        return {"choices": type_args}
    if origin is list:
        return {"type": type_args[0], "nargs": "+"}
    if origin is dict:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": type_hint}
