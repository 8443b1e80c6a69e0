"""Select the latest or top-ranked rows per group without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.operators.nesting import unnest
from filmstrata.schema import FIELDS, KEY

_NON_ID_FIELDS = tuple(name for name in FIELDS if name != "id")


def get_last_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the last row for each non-null key, ordered by ``order_by`` (nulls first).

    Partial aggregation emits one row per key from each task, so skewed keys add no extra cost.
    """
    last_row = F.max_by(F.struct(*columns), F.struct(*order_by))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(last_row.alias("_last"))
        .select(key, "_last.*")
    )


def current_movies(
    records: DataFrame,
    fields: Sequence[str] = _NON_ID_FIELDS,
    tie_break: Sequence[str] = (KEY,),
) -> DataFrame:
    """Return the most recently updated record per movie id, flattened. Ties resolve to the highest ``tie_break``."""
    return get_last_per_key(unnest(records), "id", ["updateddate", *tie_break], fields)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Build an aggregate that returns the mode of pre-counted values. Ties resolve to the smallest value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their 1-based rank in ``place``.

    Spark applies the ``row_number`` limit in each task before the shuffle, so the task processing
    a group receives at most ``n`` of its rows from each upstream task.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= n)
