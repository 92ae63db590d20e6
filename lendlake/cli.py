"""Command-line interface: `python -m lendlake <job> <source> [options]`.

Each job's options come from its function signature, and its help text comes from the docstring.
Ages are calculated as of the current year unless overridden with `--current-year`.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import Literal

from pyspark.sql import DataFrame

from lendlake.plans import (
    accounts,
    applications,
    audits,
    default_rates,
    deliveries,
    drill,
    features,
    history,
    loading,
    loan_level,
    model_frame,
    model_grid,
    monitoring,
    overdrafts,
    overview,
    predictions,
    profiles,
    publishing,
    reports,
    scoring,
    selection,
    stages,
    statements,
    training_sets,
)
from lendlake.session import build_session
from lendlake.streaming import follow

Job = Callable[..., DataFrame]

# Module order determines the order of jobs in the help output.
_JOB_MODULES = (
    stages,
    drill,
    loading,
    publishing,
    overview,
    audits,
    reports,
    accounts,
    statements,
    overdrafts,
    features,
    loan_level,
    history,
    profiles,
    default_rates,
    model_frame,
    training_sets,
    predictions,
    model_grid,
    selection,
    applications,
    scoring,
    monitoring,
    deliveries,
    follow,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Find public functions that can be called with `spark`, `source` and CLI options alone."""
    functions = [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and name[0] != "_"
    ]
    return {function.__name__: function for function in functions if _is_job(function)}


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters
    required = {
        name for name, param in parameters.items() if param.default is param.empty
    }
    has_spark_and_source = list(parameters)[:2] == ["spark", "source"]
    return has_spark_and_source and required <= {
        "spark",
        "source",
        *_get_job_options(function),
    }


def _get_job_options(job: Job) -> dict[str, dict]:
    """Return the `add_argument` kwargs for each parameter after `source` with a supported type."""
    options = {}
    for name, hint in typing.get_type_hints(job).items():
        if hint is bool:
            options[name] = {"action": argparse.BooleanOptionalAction}
        elif typing.get_origin(hint) is Literal:
            options[name] = {"choices": typing.get_args(hint)}
        for scalar_type in (int, float, str):
            if hint in (scalar_type, scalar_type | None) and name != "source":
                options[name] = {"type": scalar_type}
    return options


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES, program: str = "lendlake"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on a folder of data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="the folder with the input")
        subparser.add_argument(
            "--show", type=int, default=30, help="result rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="a new folder for the whole result"
        )
        parameters = inspect.signature(job).parameters
        for option, kwargs in _get_job_options(job).items():
            default = (
                date.today().year
                if option == "current_year"
                else parameters[option].default
            )
            if default is inspect.Parameter.empty:
                kwargs = {**kwargs, "required": True}
            else:
                kwargs = {**kwargs, "default": default, "help": f"default: {default}"}
            subparser.add_argument("--" + option.replace("_", "-"), **kwargs)
    return parser


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    program: str = "lendlake",
) -> None:
    """Run the job selected by `argv` from `modules`, then show and optionally save its result."""
    options = vars(build_parser(modules, program).parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendlake").setLevel(logging.INFO)

    spark = build_session()
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    result.show(num_rows, truncate=40)
