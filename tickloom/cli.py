"""Command-line interface: ``python -m tickloom JOB DATA_DIR [options]``.

A job is any public function in ``plans`` or ``streaming`` that takes a SparkSession, zero or more
source directories to ingest, and a data directory. Its keyword arguments become CLI options.
"""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame

from tickloom import plans, streaming
from tickloom.session import build_session
from tickloom.sources.formats import CSV, JSON, PARQUET

_PARSERS = {int: int, float: float, str: str, datetime: datetime.fromisoformat}
_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV, JSON)}

Commands = dict[str, Callable[..., DataFrame]]


def get_module_commands(module: ModuleType) -> Commands:
    """Return the jobs in a module, keyed by name."""
    signatures = {
        job: inspect.getfullargspec(job).args
        for _, job in inspect.getmembers(module, inspect.isfunction)
    }
    return {
        job.__name__: job
        for job, args in signatures.items()
        if args[:1] + args[-1:] == ["spark", "data_dir"]
    }


def get_all_commands() -> Commands:
    """Return all jobs, including ingestion jobs, keyed by name."""
    commands = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            commands |= get_module_commands(importlib.import_module(module_info.name))
    return dict(sorted(commands.items()))


def get_all_jobs() -> Commands:
    """Return the jobs that require only a SparkSession and a data directory."""
    return {
        name: job
        for name, job in get_all_commands().items()
        if len(inspect.getfullargspec(job).args) == 2
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a supported parameter type: bool, or one or more numbers, strings or datetimes."""
    option = f"--{parameter.name.replace('_', '-')}"
    value_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    container_type = typing.get_origin(parameter.annotation)
    if value_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif value_type in _PARSERS and not isinstance(parameter.default, dict):
        parser.add_argument(
            option,
            type=_PARSERS[value_type],
            nargs={tuple: 2, Sequence: "+"}.get(container_type),
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser(jobs: Commands | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job; ``jobs`` defaults to ``get_all_commands()``."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Run a market-data job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_commands()).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        _, *source_args, data_dir_arg = positional_args = inspect.getfullargspec(
            job
        ).args
        for source_arg in source_args:
            subparser.add_argument(source_arg, help="a folder of delivered files")
        subparser.add_argument(
            data_dir_arg, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=_FORMATS, default=PARQUET.name, help="format of --save"
        )
        for parameter in list(inspect.signature(job).parameters.values())[
            len(positional_args) :
        ]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Commands | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    file_format = options.pop("format")
    result_df = job(build_session(f"tickloom {job.__name__}"), **options)
    if output_dir:
        _FORMATS[file_format].write(result_df, output_dir)
    else:
        result_df.show(truncate=60)
