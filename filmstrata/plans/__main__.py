"""Run one plan on a snapshot: ``python -m filmstrata.plans PLAN SNAPSHOT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from filmstrata.plans.index import PLANS
from filmstrata.session import build_session


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Write the result of a plan to a new Parquet folder, or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m filmstrata.plans",
        description=main.__doc__,
        epilog="plans:\n"
        + "\n".join(f"  {name}\n      {plan.__doc__}" for name, plan in PLANS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=PLANS, metavar="plan", help="one of the plans below"
    )
    parser.add_argument("snapshot", help="a folder with one Parquet table per name")
    parser.add_argument("--output", help="a folder that does not exist yet")
    options = parser.parse_args(arguments)
    result = PLANS[options.plan](spark or build_session(), options.snapshot)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
