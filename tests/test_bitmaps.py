"""Tests for joins and merges whose keys exceed the broadcast threshold as rows but fit as bitmaps."""

import pytest
from pyspark.sql import functions as F

from filmstrata.operators.bitmaps import bitmap_join, can_broadcast_as_bitmaps, sieve
from filmstrata.operators.joins import equi_join, measure
from filmstrata.sources import edits
from filmstrata.sources.table import save_table
from tests.compare import assert_same_rows, rows_of
from tests.rows import make_df

# Positive and negative keys at byte, bitmap and 64-bit integer boundaries.
EDGE_KEYS = [
    None,
    -(2**63),
    -32769,
    -32768,
    -32767,
    -1,
    0,
    1,
    7,
    8,
    9,
    32767,
    32768,
    32769,
    2**40,
    2**63 - 1,
]


@pytest.fixture
def room_for_few_bitmaps(setting):
    with setting("spark.sql.autoBroadcastJoinThreshold", "32k"):
        yield


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("held", [EDGE_KEYS[::2], EDGE_KEYS[1::2]], ids=["even", "odd"])
def test_bitmap_join_matches_equi_join(spark, held, how, null_safe):
    df = make_df(spark, list(enumerate(EDGE_KEYS * 2)), "row_id int, key bigint")
    lookup_rows = [(key, ("a", "b", None)[i % 3]) for i, key in enumerate(held)]
    lookup_df = make_df(spark, lookup_rows, "key bigint, name string")

    joined_df = bitmap_join(df, lookup_df, "key", how, null_safe)

    assert_same_rows(
        joined_df,
        equi_join(df, lookup_df, ["key"], how, null_safe).select(*joined_df.columns),
    )


@pytest.mark.parametrize(
    ("key", "value", "fits"),
    [
        pytest.param("id", "id % 2", True, id="close keys, few values"),
        pytest.param("id * 1000000", "0", False, id="scattered keys"),
        pytest.param("id", "id", False, id="a value per key"),
        pytest.param("string(id)", "0", False, id="texts as keys"),
    ],
)
def test_bitmap_broadcast_requires_dense_integer_keys_and_few_values(
    spark, room_for_few_bitmaps, key, value, fits
):
    lookup_df = spark.range(1, 50_000).selectExpr(f"{key} AS key", f"{value} AS value")

    assert can_broadcast_as_bitmaps(lookup_df, "key") == fits


def test_bitmap_join_does_not_shuffle_rows(spark, room_for_few_bitmaps):
    df = spark.range(0, 90_000, 1, 6).withColumn("task", F.spark_partition_id())
    join_keys = measure(spark.range(0, 90_000, 3), "id")

    matched_df = join_keys.join_onto(df, ["id"], "left_semi").withColumn(
        "moved", F.col("task") != F.spark_partition_id()
    )

    assert join_keys.as_bitmaps
    assert rows_of(matched_df.groupBy("moved").count()) == [(False, 30_000)]


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, no_broadcast):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(0, 100_000, 100).selectExpr("int(nullif(id, 0)) AS key")

    candidate_rows = set(rows_of(sieve(df, keys_df)))

    assert set(rows_of(keys_df)) <= candidate_rows
    assert len(candidate_rows) < 3_000
    assert sieve(df, keys_df.limit(0)).isEmpty()


def test_large_merge_and_upsert_avoid_shuffle_join(
    spark, room_for_few_bitmaps, tmp_path, monkeypatch
):
    def make_status_df(status_expr):
        return spark.range(1, 40_000).selectExpr(
            "id", f"{status_expr} AS status", "id div 10000 AS day"
        )

    table = save_table(
        make_status_df("'new'"),
        str(tmp_path / "table"),
        "overwrite",
        partition_column="day",
    )
    monkeypatch.delattr(edits, "clustered_join")
    monkeypatch.delattr("filmstrata.operators.joins.salted_join")

    edits.merge_into(
        table,
        make_status_df("if(id % 4 = 0, 'loaded', null)").where("id % 4 < 2"),
        "id",
        ["status"],
    )
    edits.upsert(table, make_status_df("'replaced'").where("id % 4 = 2"), "id")

    assert_same_rows(
        table.read(), make_status_df("array('loaded', null, 'replaced', 'new')[id % 4]")
    )
