"""Tests for table storage, update/merge/upsert operations and catalog registration."""

from collections import Counter
from dataclasses import replace
from itertools import count

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from filmstrata.schema import struct_of
from filmstrata.sources.catalog import create_database
from filmstrata.sources.edits import AmbiguousMergeError, merge_into, update, upsert
from filmstrata.sources.filesystem import FileSystem
from filmstrata.sources.table import open_table, save_table
from tests.compare import rows_of
from tests.rows import data_files, make_df
from tests.stops import SimulatedCrash, stop_before_call

SCHEMA = struct_of(key=IntegerType(), status=StringType(), part=StringType())
ROWS = [(1, "old", "a"), (2, "old", "a"), (3, "old", "b:c"), (4, "old", None)]


@pytest.fixture
def new_table(spark, lake):
    table_ids = count()

    def create_table():
        name = f"table_{next(table_ids)}"
        table = lake.table(name, SCHEMA, "part", name)
        table.overwrite(make_df(spark, ROWS, SCHEMA))
        return table

    return create_table


@pytest.fixture
def table(new_table):
    return new_table()


def get_rewritten_partitions(table, files_before):
    return {name.split("/")[0] for name in files_before - data_files(table.path)}


def test_unwritten_table_is_empty(spark, lake):
    lake.silver.register()

    assert lake.bronze.read().columns == lake.bronze.schema.names
    assert lake.bronze.read().count() == spark.table(lake.silver.name).count() == 0


def test_append_is_idempotent_per_batch_id_until_overwrite(spark, table):
    batch_df = make_df(spark, [(5, "new", "a")], SCHEMA)

    table.append(batch_df, "first/batch", {"rows": 1})
    table.replace(table.read())
    table.append(batch_df, "first/batch")
    assert rows_of(table.read()) == [*ROWS, (5, "new", "a")]
    assert table.receipt("first/batch") == {"rows": 1}

    table.overwrite(batch_df)
    assert table.receipt("first/batch") is None


def test_table_path_is_readable_by_standard_spark_reader(spark, table):
    table.append(make_df(spark, [(5, "new", "a")], SCHEMA), "batch")
    table.replace(
        table.read().where("key = 3").withColumn("status", F.lit("new")), ["b:c", None]
    )

    expected = [(1, "old", "a"), (2, "old", "a"), (3, "new", "b:c"), (5, "new", "a")]
    assert (
        rows_of(spark.read.load(table.path))
        == rows_of(open_table(spark, table.path, "part").read())
        == expected
    )


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "status", F.when(F.col("key") == 3, F.raise_error("stop")).otherwise("new")
    )

    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)

    assert rows_of(table.read()) == ROWS


@pytest.mark.parametrize(
    ("change", "kept"),
    [
        pytest.param(lambda table, df: table.append(df, "batch"), ROWS, id="append"),
        pytest.param(
            lambda table, df: table.replace(df, ["a", "b:c"]), ROWS[3:], id="replace"
        ),
        pytest.param(lambda table, df: table.overwrite(df), [], id="overwrite"),
    ],
)
def test_write_is_atomic_on_crash_at_any_rename(spark, new_table, change, kept):
    new_rows = [(5, "new", "a"), (6, "new", "d")]
    for renames in count():
        table = new_table()
        try:
            with stop_before_call(FileSystem, "rename", renames):
                change(table, make_df(spark, new_rows, SCHEMA))
        except SimulatedCrash:
            assert rows_of(table.read()) == (kept + new_rows if renames else ROWS)
        else:
            break
    assert renames > 3
    assert rows_of(table.read()) == kept + new_rows


def test_update_rewrites_only_changed_partitions(table):
    status_expr = F.when(F.col("key").isin(1, 4), "new").otherwise(F.col("status"))
    files_before = data_files(table.path)

    update(table, "status", status_expr)
    files_after = data_files(table.path)
    update(table, "status", status_expr)

    assert rows_of(table.read()) == [
        (1, "new", "a"),
        (2, "old", "a"),
        (3, "old", "b:c"),
        (4, "new", None),
    ]
    assert get_rewritten_partitions(table, files_before) == {
        "part=a",
        "part=__HIVE_DEFAULT_PARTITION__",
    }
    assert data_files(table.path) == files_after


def test_merge_rewrites_only_changed_partitions(spark, table, either_join):
    source_df = make_df(
        spark,
        [(1, None), (3, "old"), (9, "a"), (9, "b"), (None, "c")],
        "key int, status string",
    )
    files_before = data_files(table.path)

    merge_into(table, source_df, "key", ["status"])

    assert rows_of(table.read()) == [(1, None, "a"), *ROWS[1:]]
    assert get_rewritten_partitions(table, files_before) == {"part=a"}


@pytest.mark.parametrize(
    "change",
    [
        pytest.param(
            lambda table, df: merge_into(table, df, "key", ["status"]), id="merge"
        ),
        pytest.param(lambda table, df: upsert(table, df, "key"), id="upsert"),
        pytest.param(
            lambda table, _: update(
                table, "status", F.expr("if(key = 5, 'new', status)")
            ),
            id="update",
        ),
    ],
)
def test_single_key_change_rewrites_one_file_in_multi_file_partition(
    spark, table, either_join, change
):
    for key in (5, 7):
        table.append(
            make_df(spark, [(key, "old", "b:c"), (key + 1, "old", "b:c")], SCHEMA)
        )
    files_before = data_files(table.path)

    change(table, make_df(spark, [(5, "new", "b:c")], SCHEMA))

    assert len(files_before - data_files(table.path)) == 1
    assert rows_of(table.read()) == [
        *ROWS,
        *((key, "new" if key == 5 else "old", "b:c") for key in range(5, 9)),
    ]


@pytest.mark.parametrize("renames", range(1, 6))
def test_next_read_completes_interrupted_file_replacement(spark, table, renames):
    table.append(make_df(spark, [(5, "old", "a")], SCHEMA))

    with pytest.raises(SimulatedCrash), stop_before_call(FileSystem, "rename", renames):
        update(table, "status", F.expr("if(key IN (3, 5), 'new', status)"))

    assert [status for _, status, _ in rows_of(table.read())] == [
        "old",
        "old",
        "new",
        "old",
        "new",
    ]


def test_append_of_many_files_recovers_from_mid_commit_crash(spark, table):
    df = make_df(spark, [(key, "new", "a") for key in range(5, 205)], SCHEMA)

    with pytest.raises(SimulatedCrash), stop_before_call(FileSystem, "rename", 50):
        replace(table, rows_per_file=1).append(df, clustered=True)

    assert [key for key, _, _ in rows_of(table.read())] == list(range(1, 205))


@pytest.mark.parametrize("statuses", [("a", "b"), ("old", "old")])
def test_merge_rejects_multiple_source_rows_for_matched_key(spark, table, statuses):
    source_df = make_df(
        spark,
        [(2, "new"), *((3, status) for status in statuses)],
        "key int, status string",
    )

    with pytest.raises(AmbiguousMergeError, match='"key":3'):
        merge_into(table, source_df, "key", ["status"])

    assert rows_of(table.read()) == ROWS


def test_upsert_replaces_matching_rows_across_partitions(spark, table, either_join):
    table.append(make_df(spark, [(1, "again", "a"), (1, "again", None)], SCHEMA))
    files_before = data_files(table.path)

    upsert(table, make_df(spark, [(1, "new", "b:c"), (7, "new", "e")], SCHEMA), "key")

    assert rows_of(table.read()) == [(1, "new", "b:c"), *ROWS[1:], (7, "new", "e")]
    assert get_rewritten_partitions(table, files_before) == {
        "part=a",
        "part=__HIVE_DEFAULT_PARTITION__",
    }


def test_compacts_only_selected_partitions(spark, table):
    for key in (5, 6):
        table.append(
            make_df(spark, [(key, "new", "a"), (-key, "new", "b:c")], SCHEMA),
            f"batch {key}",
        )
    rows_before = rows_of(table.read())

    table.compact(["a"])

    files_per_partition = Counter(name.split("/")[0] for name in data_files(table.path))
    assert (files_per_partition["part=a"], files_per_partition["part=b%3Ac"]) == (1, 3)
    assert rows_of(table.read()) == rows_before
    assert table.receipt("batch 5") is not None


def test_update_merge_and_upsert_support_unpartitioned_tables(spark, lake, either_join):
    table = lake.table("flat", SCHEMA)
    table.overwrite(make_df(spark, ROWS, SCHEMA))

    update(
        table, "status", F.when(F.col("key") == 1, "updated").otherwise(F.col("status"))
    )
    merge_into(
        table,
        make_df(spark, [(2, "merged")], "key int, status string"),
        "key",
        ["status"],
    )
    upsert(table, make_df(spark, [(3, "upserted", "d")], SCHEMA), "key")

    assert rows_of(table.read()) == [
        (1, "updated", "a"),
        (2, "merged", "a"),
        (3, "upserted", "d"),
        ROWS[3],
    ]


def test_catalog_reflects_table_changes(spark, table):
    table.register()
    assert rows_of(spark.table(table.name)) == ROWS

    update(table, "status", F.lit("new"))
    assert rows_of(spark.table(table.name).select("status").distinct()) == [("new",)]

    table.replace(make_df(spark, [(5, "new", "d")], SCHEMA), ["a"])
    table.register()
    assert rows_of(spark.table(table.name)) == rows_of(table.read())


def test_register_does_not_drop_managed_table_with_same_name(spark, table):
    spark.range(3).write.saveAsTable(table.name)

    with pytest.raises(ValueError, match="not an external table"):
        table.register()

    assert spark.table(table.name).count() == 3


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_save_table_applies_name_mode_and_excluded_columns(spark, lake, file_format):
    df = make_df(spark, ROWS, SCHEMA)
    table_name = lake.catalog_name("saved")

    for mode, expected_count in [("append", 4), ("append", 8), ("overwrite", 4)]:
        save_table(
            df,
            lake.folder("it's saved"),
            mode,
            table_name,
            exclude=["status"],
            file_format=file_format,
        )
        assert spark.table(table_name).count() == expected_count

    assert spark.table(table_name).columns == ["key", "part"]
    with pytest.raises(ValueError, match="mode"):
        save_table(df, lake.folder("saved"), "ignore")


def test_save_table_rejects_unsupported_partition_column_type(spark, lake):
    df = spark.range(2).withColumn("even", F.col("id") % 2 == 0)

    with pytest.raises(TypeError, match="partition"):
        save_table(df, lake.folder("by_parity"), "overwrite", partition_column="even")


def test_create_database_is_idempotent_and_sets_current_database(spark, lake):
    original_database = spark.catalog.currentDatabase()
    try:
        create_database(spark, lake.database, use=True)
        assert spark.catalog.currentDatabase() == lake.database
    finally:
        spark.catalog.setCurrentDatabase(original_database)
