"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from comeback.plans import (
    cohorts,
    exploration,
    features,
    ingest,
    labels,
    matrices,
    models,
    navigation,
    preparation,
    refresh,
    renewal,
    reports,
    scoring,
    screening,
    segments,
    training,
)
from comeback.session import build_session
from comeback.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    cohorts,
    labels,
    refresh,
    features,
    navigation,
    reports,
    exploration,
    preparation,
    matrices,
    screening,
    segments,
    models,
    training,
    scoring,
    renewal,
    streams,
)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _argument_options(parameter: inspect.Parameter) -> dict:
    required = parameter.default is parameter.empty
    options = {"required": required, "default": None if required else parameter.default}
    annotation = parameter.annotation
    if get_origin(annotation) is Sequence:
        return {**options, "nargs": "+", "type": get_args(annotation)[0]}
    if dict in get_args(annotation):
        return {**options, "type": json.loads, "metavar": "JSON"}
    return {**options, "type": annotation if annotation in (int, float) else str}


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, program: str = "comeback"
) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on Spark, and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_argument_options(parameter)
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    program: str = "comeback",
) -> None:
    """Run the selected job from ``modules`` and show or save its result."""
    options = vars(build_parser(modules, program).parse_args(argv))
    job = find_jobs(modules)[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("comeback").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
