"""Command-line interface: ``escapecast <job> --data-dir ... [options]``. Options are derived from job signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from escapecast.plans import (
    audit,
    backtest,
    cases,
    catalog,
    clusters,
    defects,
    diagnostics,
    evaluation,
    experiments,
    failures,
    features,
    forecasts,
    population,
    preparation,
    scoring,
    survival,
    text,
    tracker,
    training,
    upkeep,
    validation,
    views,
    weekly,
)
from escapecast.session import build_session
from escapecast.streaming import jobs as streams
from escapecast.workspace import remove_scratch_dir

_JOB_MODULES = (
    weekly,
    cases,
    failures,
    tracker,
    audit,
    defects,
    catalog,
    views,
    clusters,
    population,
    features,
    preparation,
    text,
    evaluation,
    survival,
    forecasts,
    experiments,
    training,
    scoring,
    backtest,
    validation,
    diagnostics,
    upkeep,
    streams,
)


def find_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that take ``spark`` first and return a DataFrame, keyed by command name."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                signature = inspect.signature(function)
                if (
                    next(iter(signature.parameters), None) == "spark"
                    and signature.return_annotation is DataFrame
                ):
                    jobs[name.replace("_", "-")] = function
    return jobs


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="escapecast", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--result-dir",
            help="write the result to this new folder as Parquet; else show its start",
        )
        command.set_defaults(job=job)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job and write or show its result."""
    kwargs = dict(vars(options))
    job = kwargs.pop("job")
    result_dir = kwargs.pop("result_dir")
    result = job(spark, **kwargs)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show()


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the options, run the job in its own Spark session, and clean up its scratch tables."""
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("escapecast").setLevel(logging.INFO)
    with build_session(f"escapecast {options.job.__name__}") as spark:
        try:
            run(spark, options)
        finally:
            remove_scratch_dir(spark)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    required = parameter.default is parameter.empty or parameter.name == "run_day"
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    if param_type is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        type_kwargs = {
            "type": _get_option_parser(get_args(param_type)[0]),
            "nargs": "*",
        }
    else:
        type_kwargs = {"type": _get_option_parser(param_type)}
    default_kwargs = (
        {}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        **default_kwargs,
        **type_kwargs,
    )


def _get_option_parser(param_type: type) -> Callable[[str], object]:
    custom_parsers = {weekly.LoadRun: _load_run, validation.FeatureList: _feature_list}
    return {date: _day, datetime: datetime.fromisoformat, **custom_parsers}.get(
        param_type, param_type
    )


def _day(option: str) -> date | None:
    """Parse an ISO date, or return None for ``open`` (unbounded)."""
    return None if option == "open" else date.fromisoformat(option)


def _load_run(option: str) -> weekly.LoadRun:
    """Parse a run date and a number of lookback years, e.g. ``2018-06-04:3``."""
    day, years = option.split(":")
    return weekly.LoadRun(date.fromisoformat(day), int(years))


def _feature_list(option: str) -> validation.FeatureList:
    """Parse a feature list's name and columns, e.g. ``small:project,severity_code``."""
    name, columns = option.split(":")
    return validation.FeatureList(name, columns.split(","))
