"""Validate, split and repair flattened rows using data quality rules."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.rules import (
    CLEAN,
    RULES,
    UNKNOWN,
    Rule,
    fails_any,
    is_loadable,
    passes_all,
    validation_status,
)
from filmstrata.operators.nesting import unnest
from filmstrata.schema import SILVER


class QualitySplit(NamedTuple):
    """Three disjoint DataFrames that together contain every input row."""

    clean: DataFrame
    quarantined: DataFrame
    unknown: DataFrame


def split(
    df: DataFrame, rules: Sequence[Rule] = RULES, quarantine_unknown: bool = False
) -> QualitySplit:
    """Split rows into clean (pass all rules), quarantined (fail any rule) and unknown (indeterminate due to nulls).

    With ``quarantine_unknown``, indeterminate rows are also quarantined and ``unknown`` is empty.
    """
    clean = df.where(passes_all(rules))
    if quarantine_unknown:
        return QualitySplit(
            clean, df.where(validation_status(rules) != CLEAN), df.where("false")
        )
    return QualitySplit(
        clean, df.where(fails_any(rules)), df.where(validation_status(rules) == UNKNOWN)
    )


def with_checks(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``<field>_check`` column per rule and the overall validation status as ``verdict``, in one pass."""
    checks = {f"{rule.field}_check": rule.check() for rule in rules}
    return df.withColumns({**checks, "verdict": validation_status(rules)})


def repair_invalid_values(df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Repair every value that fails its rule. All other values, including nulls, are unchanged."""
    return df.withColumns({rule.field: rule.repaired() for rule in rules})


def route_by_quality(
    df: DataFrame, clean_destination: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Emit each row once per ``destination`` it is routed to, in one pass.

    A row that passes all rules goes to ``clean_destination``. For each rule it fails, it goes to
    ``<field>_quarantine`` with only that field repaired. Rows left with no destination due to nulls are dropped.
    """
    quarantines = {f"{rule.field}_quarantine": rule for rule in rules}
    routes = {clean_destination: passes_all(rules)} | {
        name: rule.fails() for name, rule in quarantines.items()
    }
    destinations = F.array(
        *(F.when(condition, name) for name, condition in routes.items())
    )
    repairs = {
        rule.field: F.when(F.col("destination") == name, rule.repaired()).otherwise(
            F.col(rule.field)
        )
        for name, rule in quarantines.items()
    }
    return (
        df.withColumn("destination", F.explode(destinations))
        .dropna(subset=["destination"])
        .withColumns(repairs)
    )


def get_clean_and_repaired_rows(
    df: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return clean and repaired rows from a single scan, excluding rows with a null in a validated field."""
    return repair_invalid_values(df.where(is_loadable(rules)), rules)


def to_silver_rows(bronze: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Convert loadable bronze rows to the silver schema: surrogate key, ingest date and flattened, repaired fields."""
    return get_clean_and_repaired_rows(unnest(bronze), rules).select(*SILVER.names)
