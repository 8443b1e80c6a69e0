"""Assign gapless row numbers in parallel.

``row_number()`` over an unpartitioned window sorts the whole table in one task. Here each task
numbers its own partition, and only the partition row counts are collected to compute global offsets.
"""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.slicing import (
    range_partition,
    choose_partition_count,
    get_range_sampling_settings,
)
from filmstrata.session import changed_settings, materialize, filter_unset_settings

# Number of low bits in which monotonically_increasing_id() stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


class PartitionStats(NamedTuple):
    """A partition's first row number, its row count, and optional values from its first and last rows."""

    first: int
    size: int
    head: Any = None
    tail: Any = None


def number_rows(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column] = (),
    after: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return a gapless bigint ``id_col`` starting at ``after + 1``, followed by the ``keep`` columns (default: all).

    Rows are numbered in ``order_by`` order (nulls first); tied rows get consecutive numbers.
    Without ``order_by``, rows are numbered in their existing partitions, with no shuffle.
    """
    return number_and_count(df, id_col, order_by, after, keep)[0]


def number_and_count(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column] = (),
    after: int = 0,
    keep: Sequence[str] | None = None,
) -> tuple[DataFrame, int]:
    """Return the result of ``number_rows`` and the total row count."""
    numbered, partition_stats = number_rows_with_stats(
        df, id_col, order_by, after, keep
    )
    return numbered, sum(stats.size for stats in partition_stats)


def number_rows_with_stats(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column] = (),
    after: int = 0,
    keep: Sequence[str | Column] | None = None,
    at_ends: str | None = None,
) -> tuple[DataFrame, list[PartitionStats]]:
    """Return the result of ``number_rows`` and statistics for each non-empty partition.

    If ``at_ends`` is set, the statistics include that column's first and last values in the partition.
    """
    columns = df.columns if keep is None else keep
    settings = {}
    if order_by:
        # Range partitioning never splits equal keys, so break ties by input partition id to spread skewed keys.
        with_origin = df.withColumn("_origin", F.spark_partition_id())
        num_partitions = choose_partition_count(with_origin)
        df = range_partition(
            with_origin, [*order_by, "_origin"], num_partitions
        ).sortWithinPartitions(*order_by)
        settings = get_range_sampling_settings(num_partitions)
    # Range bounds are resampled on every execution, so materialize to keep the counts and rows consistent.
    with changed_settings(
        df.sparkSession, filter_unset_settings(df.sparkSession, settings)
    ):
        indexed = materialize(
            df.select(*columns, F.monotonically_increasing_id().alias("_place"))
        )
    partition_id = F.shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    boundary_aggs = (
        [F.min_by(at_ends, "_place"), F.max_by(at_ends, "_place")] if at_ends else []
    )
    stats = {
        row[0]: row[1:]
        for row in indexed.groupBy(partition_id)
        .agg(F.count("*"), *boundary_aggs)
        .collect()
    }
    row_counts = (
        stats[index][0] if index in stats else 0
        for index in range(max(stats, default=0))
    )
    start_ids = list(accumulate(row_counts, initial=after + 1))
    partition_start = F.from_json(F.lit(json.dumps(start_ids)), "array<bigint>")[
        partition_id
    ]
    row_number = partition_start + F.col("_place").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    partition_stats = [
        PartitionStats(start_ids[index], *stats[index]) for index in sorted(stats)
    ]
    return (
        indexed.select(row_number.alias(id_col), *indexed.columns[:-1]),
        partition_stats,
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the highest id assigned so far, or 0 if there is none."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
