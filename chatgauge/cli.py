"""CLI for running named queries, batch jobs and streaming jobs, and for reading service tables."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import NoneType
from typing import get_args

from pyspark.sql import SparkSession

from chatgauge import commands
from chatgauge.functions.time import utc
from chatgauge.plans import defaults
from chatgauge.plans.catalog import named_queries, public_functions
from chatgauge.session import build_session

DEFAULT_COMMAND = "most_active"

_ARGUMENT_CONVERTERS = {int: int, str: str, datetime: datetime.fromisoformat}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter as a positional argument if it has no default, otherwise as an option.

    Named query defaults that refer to the sample capture are overridden: timestamps default to
    now or today, and the channel becomes a required argument.
    """
    annotated_types = get_args(parameter.annotation) or (parameter.annotation,)
    arg_type = next(
        candidate for candidate in annotated_types if candidate is not NoneType
    )
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default in (parameter.empty, defaults.CHANNEL):
        parser.add_argument(parameter.name, type=_ARGUMENT_CONVERTERS[arg_type])
    elif parameter.default is defaults.PREDICTION_DAY:
        midnight = utc().replace(hour=0, minute=0, second=0, microsecond=0)
        parser.add_argument(
            option,
            type=_ARGUMENT_CONVERTERS[arg_type],
            default=midnight,
            help="default: today",
        )
    elif isinstance(parameter.default, datetime):
        parser.add_argument(
            option,
            type=_ARGUMENT_CONVERTERS[arg_type],
            default=utc(),
            help="default: now",
        )
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            option,
            type=_ARGUMENT_CONVERTERS[arg_type],
            default=parameter.default,
            help=help_text,
        )


def _add_command(subparsers, name: str, handler: Callable) -> None:
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in list(inspect.signature(handler).parameters.values())[1:]:
        _add_parameter(parser, parameter)
    parser.add_argument(
        "--save", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=40, help="rows to print"
    )
    parser.set_defaults(run=handler)


def build_parser(
    handlers: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per handler. Each handler takes a SparkSession first."""
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler in handlers.items():
        _add_command(subparsers, name, handler)
    return parser


def parse(argv: Sequence[str]) -> argparse.Namespace:
    """Parse command-line arguments, using `DEFAULT_COMMAND` if the first one is a path."""
    parser = build_parser(
        {**public_functions(commands), **named_queries()}, "chatgauge"
    )
    starts_with_path = bool(argv) and "/" in argv[0]
    return parser.parse_args([DEFAULT_COMMAND, *argv] if starts_with_path else argv)


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and save or print the resulting DataFrame, if any."""
    options = dict(vars(args))
    handler, output_path, num_rows = (
        options.pop(name) for name in ("run", "save", "show")
    )
    result = handler(spark, **options)
    if result is None:
        return
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def main() -> None:
    """Parse `sys.argv` and run the requested command."""
    args = parse(sys.argv[1:])
    execute(build_session(), args)
