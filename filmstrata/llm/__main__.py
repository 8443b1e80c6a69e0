"""CLI for running individual pipeline steps: ``python -m filmstrata.llm COMMAND ...``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from filmstrata.arguments import add_commands, discover_commands
from filmstrata.llm import commands
from filmstrata.session import build_session

COMMANDS = discover_commands(commands)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one step of preparing a corpus."""
    parser = argparse.ArgumentParser(
        prog="python -m filmstrata.llm", description=main.__doc__
    )
    add_commands(parser, COMMANDS)
    options = vars(parser.parse_args(arguments))
    COMMANDS[options.pop("command")](spark or build_session(), **options)


if __name__ == "__main__":
    main()
