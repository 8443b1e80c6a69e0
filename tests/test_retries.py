"""Tests for task retries after a mid-task failure, such as executor loss."""

from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import functions as F

from filmstrata.operators.joins import salted_join
from filmstrata.operators.numbering import number_rows
from filmstrata.session import materialize, shared_folder
from filmstrata.sources.landing import land_uploads
from filmstrata.sources.table import save_table
from tests.compare import assert_same_rows, rows_of


def fail_first_attempt(df):
    """Return the same rows, but make each task's first attempt fail after emitting half a batch."""

    def fail_mid_batch(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise OSError("executor lost")
            yield batch

    return df.mapInArrow(fail_mid_batch, df.schema)


def test_row_numbers_are_contiguous_and_unique_after_retry(spark, lake):
    df = spark.range(0, 1_000, 1, 4).select((F.col("id") % 3).alias("value"))

    numbered_df = number_rows(fail_first_attempt(df), "n", ["value"])
    table = save_table(
        fail_first_attempt(numbered_df),
        lake.folder("numbered"),
        "append",
        clustered=True,
    )

    assert rows_of(table.read()) == list(
        enumerate(sorted(i % 3 for i in range(1_000)), 1)
    )


def test_salted_join_does_not_drop_or_duplicate_rows_after_retry(spark):
    skewed_df = spark.range(0, 20_000, 1, 4).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(100).toDF("key")

    assert_same_rows(
        salted_join(fail_first_attempt(skewed_df), lookup_df, ["key"], "inner"),
        skewed_df.join(lookup_df, "key"),
    )


def test_uploads_land_intact_and_exactly_once_after_retry(spark, tmp_path):
    uploads_df = spark.range(0, 20, 1, 2).select(
        F.col("id").alias("file_id"), F.col("id").cast("string").alias("body")
    )

    assert land_uploads(fail_first_attempt(uploads_df), str(tmp_path / "raw")) == 20

    landed_files = {
        path.name: path.read_text() for path in (tmp_path / "raw").iterdir()
    }
    assert landed_files == {
        f"movie_{file_id}.json": str(file_id) for file_id in range(20)
    }


def test_materialize_checkpoints_to_shared_storage(spark):
    def list_checkpoint_files():
        return set(
            Path(shared_folder(spark).removeprefix("file:")).rglob("rdd-*/part-*")
        )

    files_before = list_checkpoint_files()
    df = materialize(spark.range(0, 10, 1, 3))

    assert len(list_checkpoint_files() - files_before) == 3
    assert df.count() == 10
