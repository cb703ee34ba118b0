"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.operators.runs import Run
from riskloom.plans import (
    drift,
    evaluation,
    experiments,
    explanation,
    features,
    ingestion,
    performance,
    registry,
    sampling,
    scoring,
    stages,
    training,
    validation,
    versioning,
)
from riskloom.session import build_session
from riskloom.sources.documents import read_settings
from riskloom.streaming import exports, feed, serving
from riskloom.streaming.runner import Pace

_BATCH_MODULES = (
    ingestion,
    validation,
    features,
    sampling,
    training,
    experiments,
    evaluation,
    explanation,
    scoring,
)
_JOB_MODULES = (
    stages,
    *_BATCH_MODULES,
    performance,
    drift,
    registry,
    versioning,
    exports,
    feed,
    serving,
)
_OPTION_TYPES = {"str": str, "str | None": str, "int": int}


def discover_commands() -> dict[str, Callable[..., Any]]:
    """Return the job modules' public functions that take a ``spark`` parameter, keyed by kebab-case name."""
    return {
        name.replace("_", "-"): job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, reusing the active session if any. Returns exit code 1 if the data fails the quality gate."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    job_params = inspect.signature(args.job).parameters
    arg_values = {**vars(args), "spark": spark}
    if "settings" in job_params:
        arg_values["settings"] = read_settings(spark, *args.settings)
    if "pace" in job_params:
        arg_values["pace"] = Pace(args.files_per_batch, args.interval)
    try:
        result = args.job(
            **{name: arg_values[name] for name in job_params if name in arg_values}
        )
    except validation.ValidationError as error:
        print(error, file=sys.stderr)
        return 1
    _output_result(result, args.result_path)
    return int(isinstance(result, DataFrame) and stages.has_failed(result))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Card-fraud data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in discover_commands().items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.set_defaults(job=job, result_path=None)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(command, parameter)
        if job.__annotations__["return"] == "DataFrame":
            command.add_argument(
                "--result-path",
                help="new Parquet folder for the result, instead of showing its top",
            )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "settings":
        command.add_argument(
            flag,
            action="append",
            default=[],
            help="JSON changes to the settings; may be repeated",
        )
    elif parameter.name == "pace":
        command.add_argument(
            "--files-per-batch", type=int, help="most files in one micro-batch"
        )
        command.add_argument(
            "--interval",
            help="keep running, with a micro-batch this often, such as '1 minute'",
        )
    elif parameter.annotation == "bool":
        command.add_argument(flag, action="store_true")
    elif parameter.annotation in _OPTION_TYPES:
        required = parameter.default is parameter.empty
        default = None if required else parameter.default
        command.add_argument(
            flag,
            type=_OPTION_TYPES[parameter.annotation],
            required=required,
            default=default,
        )


def _output_result(result: Any, result_path: str | None) -> None:
    if result_path:
        result.write.parquet(result_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif isinstance(result, Row):
        print(json.dumps(result.asDict(recursive=True), indent=2))
    elif isinstance(result, Run):
        print(result.folder)
