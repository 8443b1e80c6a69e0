"""Corpus table I/O, plus deduplication, filter and join helpers that minimize shuffling of document text."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.operators.bitmaps import bitmap_join, can_broadcast_as_bitmaps
from filmstrata.operators.joins import measure
from filmstrata.operators.sizing import estimate_size_bytes
from filmstrata.sources.filesystem import FileSystem

# Typical Parquet row group size. A file up to this size is read by a single task.
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``pages`` table.

    Processing text costs far more than reading it, so a small single-file table is repartitioned across cores.
    """
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if (
        num_partitions > 1
        and size_bytes <= _ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(num_partitions, df.columns[0])
    return df


def write_if_absent(
    spark: SparkSession, output_dir: str, write_fn: Callable[[str], object]
) -> None:
    """Unless ``output_dir`` exists, run ``write_fn`` on a hidden sibling directory and rename it on success."""
    fs = FileSystem(spark, output_dir)
    if not fs.exists(output_dir):
        parent, name = fs.qualified(output_dir).rsplit("/", 1)
        staging_dir = f"{parent}/.{name}.{uuid.uuid4().hex}"
        write_fn(staging_dir)
        fs.rename(staging_dir, output_dir)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` value for each key.

    In the common case of no duplicates, only the keys are shuffled.
    """
    non_null_df = df.where(F.col(key).isNotNull())
    if not non_null_df.groupBy(key).count().where(F.col("count") > 1).count():
        return non_null_df
    packed = non_null_df.select(key, F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(F.col("row")[content_col], F.to_json("row")))
    return packed.groupBy(key).agg(max_row.alias("row")).select("row.*")


def only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``."""
    return _filter_by_ids(docs, ids, "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    return _filter_by_ids(docs, ids, "left_anti")


def join_annotations(
    df: DataFrame, annotations: DataFrame, key: str = "doc_id", how: str = "left"
) -> DataFrame:
    """Left- or inner-join ``annotations`` onto a wide ``df``. The join key must be unique and non-null on both sides.

    Small annotation tables are broadcast. If only their keys fit, as bitmaps, just the annotated rows are shuffled.
    """
    join_side = measure(annotations)
    if join_side.small:
        return join_side.join_onto(df, [key], how)
    keys = join_side.rows.select(key)
    hinted_annotations = join_side.rows.hint("merge")
    if not can_broadcast_as_bitmaps(keys, key):
        return df.join(hinted_annotations, key, how)
    annotated = bitmap_join(df, keys, key, "left_semi").join(hinted_annotations, key)
    if how == "inner":
        return annotated
    return annotated.unionByName(
        bitmap_join(df, keys, key, "left_anti"), allowMissingColumns=True
    )


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_side = measure(ids.select("doc_id"), "doc_id")
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    join_keys = ["doc_id"]
    # Document ids are not skewed, so no salting is needed when there are too many to broadcast.
    filtered = (
        join_side.join_onto(packed, join_keys, how)
        if join_side.small
        else packed.join(join_side.rows.hint("merge"), join_keys, how)
    )
    return filtered.select("row.*")
