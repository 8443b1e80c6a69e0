"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans import (
    audits,
    bronze,
    catalog,
    estimates,
    lookups,
    raw_files,
    refresh,
    silver,
    status,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        refresh,
        raw_files,
        bronze,
        upkeep,
        status,
        silver,
        lookups,
        audits,
        catalog,
        estimates,
        streams,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(plan: Plan) -> str | None:
    """Return the SQL that defines the plan's expected result, or ``None`` if it has no exact reference."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
