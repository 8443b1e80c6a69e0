"""Check job scans and shuffles. Regressions here affect neither results nor runtime on small tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from filmstrata.jobs import status
from filmstrata.jobs.normalize import delivered_movies
from filmstrata.operators import slicing
from filmstrata.operators.duplicates import mark_duplicates, number_and_mark_duplicates
from filmstrata.operators.lineage import filter_by_status
from filmstrata.operators.lookups import (
    distinct_values,
    build_entry_lookup,
    build_links,
)
from filmstrata.operators.nesting import unnest
from filmstrata.operators.quality import to_silver_rows
from filmstrata.plans.snapshot import lake_with_copy, read_table
from filmstrata.reports import catalog, quality, sketches
from filmstrata.schema import BRONZE, FIELDS
from filmstrata.sources import edits
from filmstrata.sources.landing import rebalance_files
from filmstrata.sources.raw import read_documents
from filmstrata.sources.table import FILE_COLUMN, collect_file_paths, in_files
from filmstrata.streaming.deliveries import genre_usage, quality_per_period
from tests.compare import (
    physical_plan,
    rows_of,
    scanned_fields,
    shuffle_count,
    shuffled_columns,
)
from tests.rows import bronze_row, make_df, movie


@pytest.fixture(scope="module")
def bronze(spark, small_snapshot):
    return lake_with_copy(spark, small_snapshot, "bronze_movies").bronze


@pytest.fixture
def searches(monkeypatch):
    """Capture the queries that table edits use to find target rows, and stub them to return no rows."""
    captured_queries = []

    def capture_query(df):
        if FILE_COLUMN not in df.columns:
            return df
        captured_queries.append(df)
        return df.limit(0)

    monkeypatch.setattr(edits, "materialize", capture_query)
    return captured_queries


def get_scanned_record_fields(df):
    return set().union(*scanned_fields(df)) & set(FIELDS)


@pytest.mark.parametrize(
    ("build", "fields"),
    [
        pytest.param(
            lambda df: build_entry_lookup(unnest(df)), "genres id", id="genre lookup"
        ),
        pytest.param(lambda df: build_links(unnest(df)), "genres id", id="junction"),
        pytest.param(
            lambda df: distinct_values(unnest(df)),
            "originallanguage",
            id="language lookup",
        ),
        (quality.status_counts, "id"),
        (quality.repair_impact, "originallanguage releasedate runtime budget"),
        (
            catalog.finance_by_genre_and_year,
            "id updateddate releasedate runtime budget revenue genres",
        ),
        (
            catalog.most_profitable_by_genre,
            "id updateddate title budget revenue genres",
        ),
        (sketches.frequent_ids, "id"),
        (sketches.percentiles_by_language, "originallanguage runtime budget"),
    ],
)
def test_bronze_scan_prunes_unused_fields(bronze, build, fields):
    assert get_scanned_record_fields(build(bronze.read())) == set(fields.split())


@pytest.mark.parametrize(
    ("build", "fields"),
    [
        (delivered_movies, "id originallanguage genres"),
        (catalog.delivered_genre_entries, "id title genres"),
        (genre_usage, "genres id"),
        (quality_per_period, "runtime budget"),
    ],
)
def test_deliveries_scan_prunes_unused_fields(spark, small_snapshot, build, fields):
    assert get_scanned_record_fields(
        build(read_table(spark, small_snapshot, "movie_deliveries"))
    ) == set(fields.split())


def test_mark_duplicates_scans_full_records_once(bronze):
    marked = mark_duplicates(bronze.read()).select("surrogatekey", "status")

    assert sorted("overview" in fields for fields in scanned_fields(marked)) == [
        False,
        True,
    ]


def test_sorted_duplicates_are_marked_across_partitions_without_extra_shuffle(
    spark, setting, no_broadcast
):
    ids = [
        *[None] * 40,
        *range(1, 100),
        *[100] * 300,
        *range(101, 200),
        *range(101, 200),
    ]
    records = make_df(
        spark, [bronze_row(0, movie_id and movie(movie_id)) for movie_id in ids], BRONZE
    ).repartition(16)

    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        marked = number_and_mark_duplicates(records.select("movie"))
        rows = rows_of(
            marked.select("surrogatekey", "movie.id", "mark", F.spark_partition_id())
        )

    assert shuffle_count(marked) == 0
    assert [row[2] for row in rows] == [None] * 40 + ["non_duplicated"] * 99 + [
        "duplicated"
    ] * 498
    assert (
        len({partition_id for _, movie_id, _, partition_id in rows if movie_id == 100})
        > 2
    )


def test_merge_pushes_down_source_key_range(spark, bronze, searches):
    status.merge_statuses(
        bronze,
        make_df(
            spark, [(5, "loaded"), (9, "loaded")], "surrogatekey bigint, status string"
        ),
    )

    assert (
        "GreaterThanOrEqual(surrogatekey,5), LessThanOrEqual(surrogatekey,9)"
        in physical_plan(searches[0])
    )
    assert "BroadcastHashJoin LeftSemi" in physical_plan(searches[0])
    assert not get_scanned_record_fields(searches[0])


def test_merge_by_record_shuffles_only_digests(
    spark, bronze, small_snapshot, monkeypatch
):
    sources = []
    monkeypatch.setattr(
        status, "merge_into", lambda table, source, *_, **__: sources.append(source)
    )

    status.mark_redelivered_as_duplicates(
        bronze, read_table(spark, small_snapshot, "movie_deliveries")
    )

    assert shuffled_columns(sources[0]) == {"match"}


def test_recent_duplicate_candidates_are_filtered_before_shuffle(
    bronze, searches, no_broadcast
):
    status.store_recent_duplicate_marks(bronze, date(2024, 3, 11))

    assert "BroadcastHashJoin LeftSemi" in physical_plan(searches[0])
    assert "movie" not in shuffled_columns(searches[0])


def test_file_filter_prunes_other_files(bronze, setting):
    df = bronze.read_with_files()

    with setting("spark.sql.files.openCostInBytes", "128m"):
        assert (
            df.where(in_files(collect_file_paths(df)[:12])).rdd.getNumPartitions() == 12
        )


def test_landing_rebalances_only_if_a_task_has_too_many_files(spark):
    def make_files_df(count, num_partitions):
        return spark.range(0, count, 1, num_partitions).select(
            F.col("id").cast("string").alias("file_name")
        )

    partition_sizes = (
        rebalance_files(make_files_df(100_000, 1))
        .groupBy(F.spark_partition_id())
        .count()
    )

    assert max(count for _, count in partition_sizes.collect()) < 3_000
    assert shuffle_count(rebalance_files(make_files_df(100_000, 100))) == 0


def test_range_sample_size_is_capped_for_large_partition_counts():
    assert [
        list(slicing.get_range_sampling_settings(count).values())
        for count in (1_000, 5_000, 20_000)
    ] == [[], [20], [5]]


def test_silver_rows_come_from_one_filtered_scan_without_a_shuffle(bronze):
    df = to_silver_rows(filter_by_status(bronze.read(), "new"))

    assert (len(scanned_fields(df)), shuffle_count(df)) == (1, 0)
    assert all(
        predicate in physical_plan(df)
        for predicate in ("EqualTo(status,new)", "IsNotNull(movie.runtime)")
    )


def test_partition_filter_prunes_other_partitions(bronze):
    df = bronze.read().where(bronze.within([date(2024, 2, 1), date(2024, 2, 3)]))

    assert "PartitionFilters: [p_ingestdate" in physical_plan(df)


def test_top_n_per_genre_is_limited_before_shuffle(bronze):
    assert "row_number(), 10, Partial" in physical_plan(
        catalog.most_profitable_by_genre(bronze.read())
    )


@pytest.mark.parametrize(
    ("day", "tasks_per_core", "clustered"),
    [
        pytest.param("id div 1000", 2, True, id="in order"),
        pytest.param("id % 100", 8, False, id="scattered"),
    ],
)
def test_only_sorted_rows_count_as_clustered(
    spark, monkeypatch, day, tasks_per_core, clustered
):
    monkeypatch.setattr(slicing, "_SMALLEST_SLICE", 1)
    df = spark.range(
        0, 100_000, 1, tasks_per_core * spark.sparkContext.defaultParallelism
    )

    assert slicing.is_clustered(df.withColumn("day", F.expr(day)), "day") == clustered


def test_small_files_are_coalesced_into_fewer_partitions(spark, setting, tmp_path):
    file_count = 40 * spark.sparkContext.defaultParallelism
    for file_id in range(file_count):
        (tmp_path / f"movie_{file_id}.json").write_text("{}")

    with setting("spark.sql.files.openCostInBytes", "128m"):
        partition_sizes = (
            read_documents(spark, str(tmp_path))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )

    assert sum(row["count"] for row in partition_sizes) == file_count
    assert 1 < len(partition_sizes) <= file_count / 10


def test_partition_count_scales_with_rows_up_to_session_limit(spark, setting):
    with setting("spark.sql.shuffle.partitions", "50000"):
        small, large, capped = (
            slicing.choose_partition_count(spark.range(count))
            for count in (10**3, 10**10, 10**15)
        )

    assert 1 < small < large < capped == 50_000
