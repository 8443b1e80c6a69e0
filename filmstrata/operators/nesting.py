"""Explode arrays into rows and flatten structs into columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.schema import RECORD


def explode_list(
    rows: DataFrame,
    array_col: str | Column = RECORD,
    alias: str = RECORD,
    keep: Sequence[str | Column] = (),
    position: str | None = None,
) -> DataFrame:
    """Return one row per array element, with the ``keep`` columns and the element as ``alias``.

    Null and empty arrays produce no rows; a null element produces one. If set, ``position`` names an
    additional column holding the element's 1-based index.
    """
    if position is None:
        return rows.select(*keep, F.explode(array_col).alias(alias))
    exploded = rows.select(*keep, F.posexplode(array_col).alias(position, alias))
    return exploded.withColumn(position, F.col(position) + 1)


def unnest(rows: DataFrame, column: str = RECORD) -> DataFrame:
    """Add a struct's fields as top-level columns, keeping the struct. A null struct produces null fields."""
    return rows.select("*", f"{column}.*")
