"""Helpers for comparing Spark results with DuckDB results and with each other, ignoring row order."""

import math
import re
from contextlib import redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from filmstrata.plans.snapshot import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as naive UTC datetimes and nested values as tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted((_normalize_value(row) for row in table.to_pylist()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, allowing for rounding error in floating-point sums."""
    assert actual.schema.names == expected.schema.names
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def scanned_fields(df: DataFrame) -> list[set[str]]:
    """Return the column and nested field names read by each scan in the physical plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", physical_plan(df))
    ]


def shuffle_count(df: DataFrame) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


def shuffled_columns(df: DataFrame) -> set[str]:
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", physical_plan(df), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d+", "".join(exchange_inputs)))


def max_operator_output_rows(df: DataFrame) -> int:
    """Execute the query and return the largest ``numOutputRows`` of any operator in its plan."""

    def get_max_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_max_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_max_rows(node.plan())
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        output_rows = metric.get().value() if metric.isDefined() else 0
        return max(
            [
                output_rows,
                *(get_max_rows(children.apply(i)) for i in range(children.size())),
            ]
        )

    df.collect()
    return get_max_rows(df._jdf.queryExecution().executedPlan())


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (1, tuple(map(_sort_key, value)) if isinstance(value, tuple) else value)


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other
