"""Command-line interface. Each function listed in a submodule's `COMMANDS` becomes a subcommand.

Required parameters become positional arguments, and parameters with defaults become options.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from tidemill.cli import loads, reports, search, streams, tables
from tidemill.session import build_session
from tidemill.workspace import scratch_scope

COMMANDS = tuple(
    function
    for module in (reports, loads, tables, search, streams)
    for function in module.COMMANDS
)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser(program: str, commands: Sequence[Callable]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function."""
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in commands:
        name = function.__name__.replace("_", "-")
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name != "spark":
                _add_parameter(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    program: str = "tidemill",
    commands: Sequence[Callable] = COMMANDS,
) -> None:
    """Run the selected command and clean up its intermediate tables afterwards."""
    arguments = vars(build_parser(program, commands).parse_args(argv))
    command = arguments.pop("command")
    if "spark" not in inspect.signature(command).parameters:
        command(**arguments)
        return
    spark = build_session(f"tidemill {command.__name__}")
    with scratch_scope(spark):
        command(spark, **arguments)
