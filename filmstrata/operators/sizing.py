"""Estimate DataFrame sizes and read the session's broadcast and shuffle settings."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

_WORD_BYTES = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalesces small partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", setting).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate based on input file sizes. This triggers no job and is not an upper bound."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, extra_bytes: int = 0) -> bool:
    """Check whether the uncompressed size, plus ``extra_bytes`` per row, is within the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return threshold >= 0 and measure_size_bytes(df, extra_bytes) <= threshold


def measure_size_bytes(df: DataFrame, extra_bytes: int = 0) -> int:
    """Return the total uncompressed size, plus ``extra_bytes`` per row. This triggers a full scan."""
    return df.agg(F.sum(row_bytes(df.schema) + extra_bytes)).first()[0] or 0


def row_bytes(schema: StructType) -> Column:
    """Build an expression that estimates a row's in-memory size in bytes."""
    size = F.lit(_WORD_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size
