"""Data quality rules. Each defines a lower bound on one field and a repair for values below it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmstrata.schema import QUARANTINED

CLEAN = "clean"
UNKNOWN = "unknown"

_MAX_BIGINT = 2**63 - 1


@dataclass(frozen=True)
class Rule:
    """``field`` must be at least ``minimum``. A null value neither passes nor fails."""

    field: str
    minimum: float
    fix: Callable[[Column], Column]

    def passes(self) -> Column:
        """Return whether the value is at least the minimum, or null if the value is null."""
        return F.col(self.field) >= self.minimum

    def fails(self) -> Column:
        """Return whether the value is below the minimum, or null if the value is null."""
        return F.col(self.field) < self.minimum

    def check(self) -> Column:
        """Return the validation status: ``clean``, ``quarantined``, or ``unknown`` if the value is null."""
        return validation_status([self])

    def repaired(self) -> Column:
        """Return the value, with ``fix`` applied if it fails the rule. Nulls are preserved."""
        value = F.col(self.field)
        return F.when(self.fails(), self.fix(value)).otherwise(value)


def absolute_rule(field: str) -> Rule:
    """Build a rule that requires a non-negative integer and repairs failures by taking the absolute value.

    Negating the minimum bigint would overflow and fail the job, so it maps to the maximum bigint instead.
    """
    return Rule(field, 0, lambda value: F.abs(F.greatest(value, F.lit(-_MAX_BIGINT))))


def floor_rule(field: str, minimum: float) -> Rule:
    """Build a rule that requires a value of at least ``minimum`` and repairs failures by clamping to it."""
    return Rule(field, minimum, lambda _: F.lit(minimum))


# Runtimes cannot be negative, and budgets below one million are considered implausible.
RUNTIME = absolute_rule("runtime")
BUDGET = floor_rule("budget", 1_000_000.0)
RULES = (RUNTIME, BUDGET)


def passes_all(rules: Sequence[Rule] = RULES) -> Column:
    """Return whether the row passes every rule."""
    return reduce(and_, (rule.passes() for rule in rules))


def fails_any(rules: Sequence[Rule] = RULES) -> Column:
    """Return whether the row fails at least one rule and needs repair."""
    return reduce(or_, (rule.fails() for rule in rules))


def is_loadable(rules: Sequence[Rule] = RULES) -> Column:
    """Return whether every validated field is non-null, meaning the row is clean or repairable."""
    return reduce(and_, (F.col(rule.field).isNotNull() for rule in rules))


def validation_status(rules: Sequence[Rule] = RULES) -> Column:
    """Return ``quarantined`` if any rule fails, ``clean`` if all pass, and ``unknown`` otherwise."""
    return (
        F.when(fails_any(rules), QUARANTINED)
        .when(passes_all(rules), CLEAN)
        .otherwise(UNKNOWN)
    )
