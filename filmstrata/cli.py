"""Command-line entry point: ``python -m filmstrata --root LAKE COMMAND ...``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from filmstrata import commands
from filmstrata.arguments import add_commands, discover_commands
from filmstrata.lake import Lake
from filmstrata.session import build_session

COMMANDS = discover_commands(commands)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, building a Spark session with the recommended settings if none is given."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filmstrata").setLevel(logging.INFO)
    command = COMMANDS[options.pop("command")]
    lake = Lake(spark or build_session(), options.pop("root"), options.pop("database"))
    lake.create_database()
    command(lake, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="filmstrata", description="Run a job or a report on a lake."
    )
    parser.add_argument(
        "--root",
        required=True,
        help="the folder that holds the raw files and the tables",
    )
    parser.add_argument(
        "--database",
        help="where to register the tables (default: the current database)",
    )
    add_commands(parser, COMMANDS)
    return parser
