import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from filmstrata.operators.numbering import get_max_id, number_and_count, number_rows
from filmstrata.schema import BRONZE
from tests.compare import assert_same_rows, rows_of
from tests.rows import bronze_row, make_df
from tests.snapshots import RECORDS


@settings(max_examples=10, deadline=None)
@given(
    values=st.lists(st.none() | st.integers(-3, 3), max_size=30),
    after=st.sampled_from([0, 7, 2**40]),
)
def test_row_numbers_follow_sort_order(spark, values, after):
    numbered, count = number_and_count(
        make_df(spark, [(value,) for value in values], "value int"),
        "n",
        ["value"],
        after,
    )

    sorted_values = sorted(values, key=lambda value: (value is not None, value))
    assert rows_of(numbered) == list(enumerate(sorted_values, after + 1))
    assert count == len(values)


def test_partitioned_numbering_matches_global_row_number(spark):
    records = make_df(
        spark,
        [bronze_row(key, record) for key, record in enumerate(RECORDS[:-1])],
        BRONZE,
    )
    copies = records.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(499))))
    df = copies.join(spark.range(500_000).toDF("copy"), "copy").select(
        "movie", "surrogatekey", "copy"
    )

    numbered = number_rows(df, "n", df.columns, keep=["surrogatekey", "copy"])

    global_row_number = F.row_number().over(Window.orderBy(*df.columns)).cast("bigint")
    assert numbered.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered, df.select(global_row_number.alias("n"), "surrogatekey", "copy")
    )


def test_skewed_sort_key_is_spread_across_partitions(spark):
    total = 600_000
    value = F.when(F.col("id") % 2 == 0, 0).otherwise(F.xxhash64("id"))
    df = spark.range(0, total, 1, 32).select(value.alias("value"))

    numbered = number_rows(df, "n", ["value"])

    max_partition_size = (
        numbered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    hot_key_stats = (
        numbered.where("value = 0")
        .agg(F.max("n") - F.min("n") + 1, F.count_distinct("n"))
        .first()
    )
    assert max_partition_size < total / 4
    assert tuple(hot_key_stats) == (total // 2, total // 2)


@pytest.mark.parametrize("kept", ["id >= 0", "id >= 60", "id < 10 OR id > 90", "false"])
def test_unsorted_numbering_is_gapless_with_empty_partitions(spark, kept):
    df = spark.range(0, 100, 1, 10).where(kept)

    numbered = number_rows(df, "n", after=5)

    assert rows_of(numbered.select("n")) == [(n,) for n in range(6, 6 + df.count())]
    assert_same_rows(numbered.select("id"), df)


def test_get_max_id_defaults_to_zero_for_empty_input(spark):
    assert get_max_id(spark.range(0), "id") == 0
    assert get_max_id(spark.range(-5, -2), "id") == -3
