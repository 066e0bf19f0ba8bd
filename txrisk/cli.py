"""CLI that exposes each workflow step and job as a subcommand, with its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from txrisk.plans import (
    datasets,
    deployed,
    drift,
    experiments,
    ingest,
    release,
    requests,
    retraining,
    runs,
    training,
    workflow,
)
from txrisk.streaming import aggregates, arrivals, progress, serving

TABLE_MODULES = (
    ingest,
    datasets,
    drift,
    training,
    experiments,
    release,
    retraining,
    runs,
    deployed,
    requests,
    serving,
    aggregates,
    arrivals,
    progress,
)
MODULES = (workflow, *TABLE_MODULES)
MAX_DISPLAY_ROWS = 50

Job = Callable[..., DataFrame]


def list_jobs(module: ModuleType) -> list[Job]:
    """List the public functions defined in a module whose first parameter is ``spark``."""
    return [
        function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    ]


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "txrisk", description="Fraud scoring and drift monitoring."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in (job for module in modules for job in list_jobs(module)):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="write the whole result here, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """Run one subcommand. The session config comes from ``spark-submit`` or Spark's defaults."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    spark = SparkSession.builder.appName(f"txrisk {job.__name__}").getOrCreate()
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    required = parameter.default is parameter.empty
    if get_origin(annotation) is Literal:
        kwargs = {"choices": get_args(annotation)}
    else:
        kwargs = {"type": (*get_args(annotation), annotation)[0]}
    if not required and parameter.default is not None:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", required=required, **kwargs
    )
