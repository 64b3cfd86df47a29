"""Command-line interface: ``python -m barloom JOB DATA_DIR [options]``.

Options are generated from each job's signature. A parameter annotated with a config dataclass, such as
``TransformConfig`` or ``Schedule``, expands to one option per field, using the dataclass defaults.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from barloom.catalog import get_all_jobs
from barloom.errors import BarloomError
from barloom.session import build_session
from barloom.sources.inputs import FORMATS

log = logging.getLogger("barloom")


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: dict[str, Callable] | None = None,
) -> int:
    """Run the selected job and return the exit code. ``jobs`` defaults to the stock bar jobs."""
    jobs = jobs or get_all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    job = jobs[args.job]
    try:
        job_kwargs = _build_arguments(job, args)
        spark = spark or build_session(
            args.master, {"spark.app.name": f"barloom {args.job}"}
        )
        result_df = job(spark, args.data_dir, **job_kwargs)
    except (BarloomError, ValueError) as error:
        log.error("%s", error)
        return 1
    if args.save_result:
        result_df.write.save(args.save_result, args.format, **FORMATS[args.format])
    else:
        result_df.show(args.show, truncate=40)
    return 0


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barloom", description="Run a Spark job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the result to this new folder instead",
        )
        subparser.add_argument(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="format of the saved result",
        )
        _add_options(subparser, job)
    return parser


def _get_option_parameters(target: Callable) -> list[inspect.Parameter]:
    """Return the parameters of a job or config dataclass that are exposed as CLI options."""
    parameters = inspect.signature(target, eval_str=True).parameters
    return [
        parameter
        for name, parameter in parameters.items()
        if name not in ("spark", "data_dir")
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_option_parameters(target):
        param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        if param_type is bool:
            type_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            type_kwargs = {
                "type": date.fromisoformat if param_type is date else param_type
            }
        if parameter.default is parameter.empty:
            default_kwargs = {"required": True}
        else:
            default_kwargs = {
                "default": parameter.default,
                "help": f"default: {parameter.default}",
            }
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default_kwargs
        )


def _build_arguments(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    def resolve_value(parameter: inspect.Parameter) -> Any:
        if dataclasses.is_dataclass(parameter.annotation):
            return parameter.annotation(**_build_arguments(parameter.annotation, args))
        return getattr(args, parameter.name)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_option_parameters(target)
    }
