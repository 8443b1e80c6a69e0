"""Build argparse subcommands from a module's functions.

Every parameter after the first becomes a CLI argument, or an option if it has a default. Each is
``Annotated`` with its ``add_argument`` keyword arguments, and the function's docstring is the help text.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping
from types import ModuleType


def discover_commands(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, keyed by hyphenated name."""
    return {
        name.replace("_", "-"): command
        for name, command in vars(module).items()
        if inspect.isfunction(command)
        and command.__module__ == module.__name__
        and not name.startswith("_")
    }


def add_commands(
    parser: argparse.ArgumentParser, commands: Mapping[str, Callable]
) -> None:
    """Register each command and its arguments as a subparser of the required ``command`` argument."""
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    for name, command in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            [kwargs] = parameter.annotation.__metadata__
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **kwargs)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    **kwargs,
                )
