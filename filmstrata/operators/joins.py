"""Join strategies for data with skewed keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from filmstrata.operators.bitmaps import bitmap_join, can_broadcast_as_bitmaps
from filmstrata.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    get_shuffle_partitions,
)
from filmstrata.operators.slicing import choose_partition_count
from filmstrata.schema import struct_of
from filmstrata.session import materialize

_HOT_KEY_SAMPLE = 0.01

# Salt buckets for hot keys are sized so that this many add up to the average row count per task.
_PIECES_PER_TASK = 4

_MAX_MAP_ENTRIES = 500


@dataclass(frozen=True)
class JoinSide:
    """A DataFrame that is cheap to re-read, and whether it is known to be small enough to broadcast.

    If ``as_bitmaps`` is set, it can be broadcast only as bitmaps of the key used for the size check.
    """

    rows: DataFrame
    small: bool
    as_bitmaps: bool = False

    def renamed(self, *columns: str) -> "JoinSide":
        """Return a copy with the columns renamed."""
        return replace(self, rows=self.rows.toDF(*columns))

    def where(self, condition: Column) -> "JoinSide":
        """Return a filtered copy, which may be broadcastable even if the original is not."""
        rows = self.rows.where(condition)
        return replace(self, rows=rows, small=self.small or fits_broadcast(rows))

    def join_onto(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "left",
        null_safe: bool = False,
    ) -> DataFrame:
        """Perform a ``lookup_join`` with this side as the lookup."""
        if self.as_bitmaps:
            [key] = on
            return bitmap_join(rows, self.rows, key, how, null_safe)
        if self.small:
            return equi_join(rows, F.broadcast(self.rows), on, how, null_safe)
        return salted_join(rows, self.rows, on, how, null_safe)


def measure(rows: DataFrame, unique_key: str | None = None) -> JoinSide:
    """Materialize the rows and check whether they can be broadcast.

    If they are too large and will be joined only on ``unique_key``, check whether they fit as bitmaps of that key.
    """
    materialized = materialize(rows)
    if fits_broadcast(materialized):
        return JoinSide(materialized, small=True)
    use_bitmaps = unique_key is not None and can_broadcast_as_bitmaps(
        materialized, unique_key
    )
    return JoinSide(materialized, small=use_bitmaps, as_bitmaps=use_bitmaps)


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns with the same name, keeping the left join keys. With ``null_safe``, null matches null."""
    if not null_safe:
        return left.join(right, list(on), how)
    aliases = {name: f"_right_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` with a ``lookup`` that has few rows per key.

    The lookup is broadcast if its measured size is small enough; otherwise the hot keys are salted.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return measure(lookup).join_onto(rows, on, how, null_safe)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in ``rows`` and replicates their lookup rows for each salt."""
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in on)
    )
    hot_keys = compute_salt_counts(rows, key_hash)
    if not hot_keys:
        return equi_join(rows, lookup.hint("merge"), on, how, null_safe)
    hot_df = rows.sparkSession.createDataFrame(
        pa.table({"_hash": list(hot_keys), "_pieces": list(hot_keys.values())})
    )
    num_salts = F.coalesce("_pieces", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(F.broadcast(hot_df), key_hash == F.col("_hash"), "left")
        return joined.withColumn("_salt", salt).drop(*hot_df.columns)

    # Salt by partition id: unlike a random salt, it is deterministic across task retries.
    salted = with_salt(rows, F.pmod(F.spark_partition_id(), num_salts))
    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return equi_join(
        salted, replicated.hint("merge"), [*on, "_salt"], how, null_safe
    ).drop("_salt")


def clustered_join(
    rows: DataFrame, lookup: DataFrame, key: str, partition_col: str
) -> DataFrame:
    """Left-join on a unique ``key``, clustering the output by ``partition_col``, which both sides must have.

    A regular join scatters table partitions across tasks, so writing them would need a second shuffle. Here each
    partition gets a contiguous range of tasks proportional to its row count, and the key's hash selects one.
    """
    num_tasks = choose_partition_count(rows)
    sizes = rows.groupBy(partition_col).agg(F.count("*").alias("_size")).toArrow()
    # Small enough for the driver: one row per table partition, regardless of partition size.
    ranges = rows.sparkSession.createDataFrame(
        sizes.append_column("_end", pc.cumulative_sum(sizes["_size"]))
    )
    position = F.col("_end") - 1 - F.pmod(F.xxhash64(key), F.col("_size"))
    task_id = (position / pc.sum(sizes["_size"]).as_py() * num_tasks).cast("int")

    def repartition_by_task(side: DataFrame) -> DataFrame:
        joined = equi_join(
            side, F.broadcast(ranges), [partition_col], "inner", null_safe=True
        )
        return joined.select(*side.columns, task_id.alias("_task")).repartitionById(
            num_tasks, F.col("_task")
        )

    left = repartition_by_task(rows)
    right = repartition_by_task(lookup).hint("merge")
    if sizes[partition_col].null_count:
        return left.join(right.drop(partition_col), [key, "_task"], "left").drop(
            "_task"
        )
    # The join sorts by its keys, so leading with the partition column avoids another sort on write.
    # This requires non-null partition values, since null join keys never match.
    return left.join(right, [partition_col, key, "_task"], "left").drop("_task")


def as_constant_map(lookup: DataFrame) -> Column | None:
    """Convert a two-column lookup (unique non-null key, value) to a map literal, or return ``None`` if too large.

    A map allows lookups inside an array without exploding it, but Spark scans its entries linearly.
    """
    key_type, value_type = (field.dataType for field in lookup.schema)
    json_df = lookup.toDF("key", "value").select(F.to_json(F.struct("key", "value")))
    entries = [row[0] for row in json_df.take(_MAX_MAP_ENTRIES + 1)]
    json_text = f"[{','.join(entries)}]"
    if len(entries) > _MAX_MAP_ENTRIES or len(json_text) > get_broadcast_threshold(
        lookup.sparkSession
    ):
        return None
    return F.map_from_entries(
        F.from_json(
            F.lit(json_text), ArrayType(struct_of(key=key_type, value=value_type))
        )
    )


def compute_salt_counts(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of salt buckets.

    A key is hot if it holds more than ``1 / num_buckets`` of the sampled rows, so fewer than ``num_buckets``
    keys are collected regardless of input size. Sampling affects only the join's load balance, never its result.
    """
    num_buckets = _PIECES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    counts = materialize(
        rows.select(key_hash.alias("hash"))
        .sample(_HOT_KEY_SAMPLE, seed=0)
        .groupBy("hash")
        .count()
    )
    buckets_per_key = F.col("count") * num_buckets / counts.agg(F.sum("count")).scalar()
    hot_df = counts.select("hash", buckets_per_key.alias("shares")).where(
        F.col("shares") > 1
    )
    return {row["hash"]: math.ceil(row["shares"]) for row in hot_df.collect()}
