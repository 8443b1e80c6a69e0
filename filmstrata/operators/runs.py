"""Collapse consecutive equal values into runs (gaps and islands), even when a key is too large for one task.

Rows are evenly range-partitioned, so a key may span partitions. Runs are computed within each
partition, then merged across partition boundaries. There are at most two boundary runs per key and partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.operators.slicing import range_partition, choose_partition_count
from filmstrata.session import materialize


def collapse_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    carry: Sequence[str],
    slices: int | None = None,
) -> DataFrame:
    """Return one row per run of equal ``value_col`` values for each non-null ``key``, in ``order_by`` sequence.

    The output has the key; a 1-based ``run_no``; ``row_count``; ``head``, a struct of the ``carry`` columns
    from the run's first row; and ``next_head``, the next run's ``head`` (null for the last run).
    ``order_by`` must be unique within a key. ``slices`` is the partition count, by default based on the input size.
    """
    partitioned = _with_range_partition_id(
        df.where(F.col(key).isNotNull()),
        [key, *order_by],
        slices or choose_partition_count(df),
    )
    local_runs = materialize(
        _collapse_runs_within_partitions(partitioned, key, order_by, value_col, carry)
    )
    # A key that spans partitions is the first key of one of them. At most one row per partition is broadcast.
    first_keys = F.broadcast(local_runs.groupBy("_slice").agg(F.min(key).alias(key)))
    is_boundary = (F.col("run_no") == 1) | F.col("next_head").isNull()
    boundary_runs = materialize(
        _renumber_across_partitions(
            local_runs.where(is_boundary).join(first_keys, key, "left_semi"),
            key,
            value_col,
        )
    )

    merged_runs = boundary_runs.groupBy(key, "run_no").agg(
        F.sum("row_count").alias("row_count"),
        F.min_by("head", "_slice").alias("head"),
        F.max_by("next_head", "_slice").alias("next_head"),
    )
    # Safe to broadcast: one row per boundary key and partition it spans, fewer than twice the partition count.
    offsets = F.broadcast(boundary_runs.select(key, "_slice", "_shift").distinct())
    interior_runs = (
        local_runs.join(offsets, [key, "_slice"], "left")
        .where(F.col("_shift").isNull() | ~is_boundary)
        .withColumn("run_no", F.col("run_no") + F.coalesce("_shift", F.lit(0)))
    )
    return interior_runs.select(*merged_runs.columns).unionByName(merged_runs)


def _with_range_partition_id(
    df: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Add the range partition id as ``_slice`` and repartition by it, so windows over it need no further shuffle."""
    partitioned = range_partition(df, order_by, num_partitions).withColumn(
        "_slice", F.spark_partition_id()
    )
    return partitioned.repartitionById(num_partitions, F.col("_slice"))


def _collapse_runs_within_partitions(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    carry: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = df.withColumns(
        {
            "_place": F.row_number().over(window),
            "_rows": F.count("*").over(unbounded_window),
            "_before": F.lag(value_col).over(window),
        }
    )
    run_starts = numbered.where(
        (F.col("_place") == 1) | ~F.col(value_col).eqNullSafe(F.col("_before"))
    )
    next_start = F.coalesce(F.lead("_place").over(window), F.col("_rows") + 1)
    return run_starts.withColumn("head", F.struct(*carry)).select(
        key,
        "_slice",
        value_col,
        "head",
        F.row_number().over(window).cast("bigint").alias("run_no"),
        (next_start - F.col("_place")).alias("row_count"),
        F.lead("head").over(window).alias("next_head"),
    )


def _renumber_across_partitions(
    boundary_runs: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Assign global run numbers per key to the first and last runs of each partition.

    A run that continues from the previous partition gets the same number. ``_shift`` is the offset
    to add to the key's other run numbers in that partition.
    """
    window = Window.partitionBy(key).orderBy("_slice", "run_no")
    prev_partition = F.lag("_slice").over(window)
    step = (
        F.when(prev_partition == F.col("_slice"), F.col("run_no") - 1)
        .when(
            prev_partition.isNotNull()
            & F.lag(value_col).over(window).eqNullSafe(F.col(value_col)),
            0,
        )
        .otherwise(1)
    )
    runs = boundary_runs.withColumns(
        {
            "_step": step,
            "next_head": F.coalesce("next_head", F.lead("head").over(window)),
        }
    )
    global_run_no = F.sum("_step").over(window)
    return runs.withColumns(
        {"_shift": global_run_no - F.col("run_no"), "run_no": global_run_no}
    )
