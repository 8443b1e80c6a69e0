import pytest
from pyspark.sql import functions as F

from filmstrata.operators.joins import (
    as_constant_map,
    clustered_join,
    lookup_join,
    measure,
    salted_join,
)
from filmstrata.operators.lookups import look_up_elements
from filmstrata.operators.sizing import get_broadcast_threshold
from tests.compare import assert_same_rows, physical_plan, rows_of
from tests.rows import make_df

LOOKUP = [(0, "zero"), (1, "one"), (1, "uno"), (None, "none"), (99, "unused")]


def compute_expected_join(rows, how, null_safe):
    for key, row_id in rows:
        names = [
            name
            for lookup_key, name in LOOKUP
            if lookup_key == key and (null_safe or key is not None)
        ]
        if how in ("inner", "left"):
            yield from ((row_id, name) for name in names or [None] * (how == "left"))
        elif bool(names) == (how == "left_semi"):
            yield (row_id,)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_join(spark, either_join, how, null_safe):
    rows = [((1, 1, None, 0, 1, 5)[row_id % 6], row_id) for row_id in range(3_000)]
    left_df = make_df(spark, rows, "key bigint, row_id int").repartition(5)

    joined = lookup_join(
        left_df, make_df(spark, LOOKUP, "key int, name string"), ["key"], how, null_safe
    )

    assert rows_of(joined.drop("key")) == list(
        compute_expected_join(rows, how, null_safe)
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark, setting):
    total = 320_000
    df = spark.range(0, total, 1, 32).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    )

    with setting("spark.sql.adaptive.enabled", "false"), setting(
        "spark.sql.shuffle.partitions", "16"
    ):
        joined = salted_join(
            df, spark.range(total).toDF("key").hint("merge"), ["key"], "inner"
        )
        partition_sizes = [
            size for _, size in rows_of(joined.groupBy(F.spark_partition_id()).count())
        ]

    assert sum(partition_sizes) == total
    assert max(partition_sizes) < total / 6


@pytest.mark.parametrize("hot_day", [0, None])
def test_clustered_join_splits_skewed_partition_and_keeps_others_colocated(
    spark, hot_day
):
    total, days = 90_000, 30
    day = F.when(F.col("id") % 3 == 0, hot_day).otherwise(
        F.floor(F.col("id") * days / total)
    )
    left_df = spark.range(total).withColumn("day", day)
    right_df = left_df.where("id % 2 = 0").withColumn("twice", F.col("id") * 2)

    joined = clustered_join(left_df, right_df, "id", "day")

    with_partition_id = joined.withColumn("task", F.spark_partition_id())
    partition_sizes = [
        size for _, size in rows_of(with_partition_id.groupBy("task").count())
    ]
    assert_same_rows(
        joined.select("id", "day", "twice"),
        left_df.join(right_df.drop("day"), "id", "left"),
    )
    assert max(partition_sizes) < total / 6
    assert (
        with_partition_id.select("task", "day").distinct().count()
        <= len(partition_sizes) + days
    )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark, setting):
    small_df, large_df = (
        spark.range(100).withColumn("text", F.repeat(F.lit("x"), length))
        for length in (1, 1_000)
    )

    with setting("spark.sql.autoBroadcastJoinThreshold", "10k"):
        assert measure(small_df).small
        assert "BroadcastHashJoin" in physical_plan(
            lookup_join(spark.range(10**6), small_df, ["id"])
        )
        assert "Broadcast" not in physical_plan(
            lookup_join(spark.range(10**6), large_df, ["id"])
        )


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("512", 512), ("512b", 512), ("2KB", 2048), ("10m", 10 << 20)],
)
def test_get_broadcast_threshold_parses_spark_size_strings(spark, setting, text, size):
    with setting("spark.sql.autoBroadcastJoinThreshold", text):
        assert get_broadcast_threshold(spark) == size


def test_large_lookup_is_not_converted_to_constant_map(spark):
    assert (
        as_constant_map(spark.range(10).withColumn("twice", F.col("id") * 2))
        is not None
    )
    assert (
        as_constant_map(spark.range(10_000).withColumn("twice", F.col("id") * 2))
        is None
    )


def test_array_element_lookup_preserves_order(spark, either_join):
    df = make_df(
        spark,
        [(1, [2, 7, None, 1, 2]), (2, []), (3, None), (4, [7])],
        "key int, ids array<bigint>",
    )
    lookup = make_df(spark, [(1, "one"), (2, "two")], "id bigint, name string")

    assert rows_of(look_up_elements(df, "key", "ids", lookup)) == [
        (1, ("two", None, None, "one", "two")),
        (2, ()),
        (3, None),
        (4, (None,)),
    ]
