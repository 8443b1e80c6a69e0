"""Distribute rows into balanced range partitions and detect when a shuffle can be skipped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.sizing import estimate_size_bytes, get_shuffle_partitions

# Partition size bounds in on-disk bytes. The in-memory size is several times larger.
_SMALLEST_SLICE = 2 * 1024 * 1024
_LARGEST_SLICE = 32 * 1024 * 1024

# Minimum partition count even for apparently small inputs, since the size estimate ignores exploded arrays.
_FEWEST_SLICES = 8

# A write may produce this multiple of the minimum file count before a shuffle is worth its cost.
_FILE_ALLOWANCE = 4

# Spark sorts files by size, so tasks are uneven. Running several tasks per core balances the load.
_TASKS_PER_CORE = 4

# To compute range bounds, Spark collects three times this many sort keys per partition on the driver.
_SAMPLE_SETTING = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
_USUAL_SAMPLE, _SMALLEST_SAMPLE = 100, 5
_WHOLE_SAMPLE = 100_000


def range_partition(
    rows: DataFrame, order_by: Sequence[str | Column], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition the rows so that every row in one partition sorts before every row in the next.

    The partition count is set explicitly. Otherwise AQE would coalesce partitions by compressed size
    and send the many duplicates of a hot record, which compress extremely well, to a single task.
    """
    return rows.repartitionByRange(
        num_partitions or choose_partition_count(rows), *order_by
    )


def get_range_sampling_settings(slices: int) -> dict[str, int]:
    """Return settings that limit the sample size for high partition counts, since sort keys may be whole records."""
    sample_size = max(_WHOLE_SAMPLE // slices, _SMALLEST_SAMPLE)
    return {_SAMPLE_SETTING: sample_size} if sample_size < _USUAL_SAMPLE else {}


def choose_partition_count(rows: DataFrame) -> int:
    """Choose a partition count from the estimated size and core count, capped at the shuffle partition count."""
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(rows)
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // _SMALLEST_SLICE
    )
    return min(
        max(_FEWEST_SLICES, parallelism, size_bytes // _LARGEST_SLICE),
        get_shuffle_partitions(spark),
    )


def coalesce_small_files(scan: DataFrame) -> DataFrame:
    """Coalesce a file scan to a partition count based on its size, without a shuffle.

    By default Spark adds a 4 MB open cost per file, so a task reads at most 32 files. If each
    holds only a few records, task startup costs more than the read itself.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.coalesce(
        max(_TASKS_PER_CORE * cores, estimate_size_bytes(scan) // _SMALLEST_SLICE)
    )


def is_clustered(scan: DataFrame, column: str) -> bool:
    """Check whether a write partitioned by ``column`` can skip the shuffle: many tasks, each with few distinct values.

    The check reads that column, so ``scan`` should be a direct table scan rather than the result of a join.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(scan) < cores * _SMALLEST_SLICE:
        return False
    task_values = scan.select(F.spark_partition_id().alias("_task"), column).distinct()
    files, tasks, values = task_values.agg(
        F.count("*"), F.count_distinct("_task"), F.count_distinct(column)
    ).first()
    return 2 * tasks >= cores and files <= _FILE_ALLOWANCE * (tasks + values)
