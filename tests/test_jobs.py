"""Test the tables and files written by batch jobs, including after crashes and retries."""

from collections import Counter
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from filmstrata.jobs import bronze, current, normalize, refresh, repairs, silver, status
from filmstrata.operators.nesting import explode_list, unnest
from filmstrata.schema import (
    BRONZE,
    DELIVERIES,
    MOVIE,
    SILVER,
    STATUS_REQUESTS,
    UPLOADS,
)
from filmstrata.sources.edits import AmbiguousMergeError
from filmstrata.sources.landing import land_uploads
from filmstrata.sources.table import StoredTable
from tests.compare import assert_same_rows, rows_of
from tests.rows import (
    feb_timestamp,
    bronze_row,
    data_files,
    delivery,
    document,
    make_df,
    genres,
    movie,
    status_request,
    silver_row,
    upload,
)
from tests.stops import SimulatedCrash, stop_before_call

DRAMA = movie(1, genres=genres((1, "Drama")), originallanguage="en")
BRONZE_ROWS = [
    bronze_row(1, DRAMA, "non_duplicated"),
    bronze_row(2, movie(2, runtime=-5), "quarantined"),
    bronze_row(
        4, movie(3, budget=1.0, genres=genres((1, ""), None, (7, " "))), "new", day=2
    ),
    bronze_row(5, movie(4), "new", day=2),
    bronze_row(9, None, "new", day=2),
]
SILVER_ROWS = [
    silver_row(1, DRAMA),
    silver_row(2, movie(2, runtime=-5)),
    silver_row(2, movie(2, runtime=5)),
    silver_row(5, movie(4), day=2),
    silver_row(8, movie(8, budget=0.0), day=3),
]
DELIVERY_ROWS = [
    delivery(1, feb_timestamp(5), [DRAMA, None]),
    delivery(2, feb_timestamp(6), [movie(6, runtime=-1, genres=genres((2, "Farce")))]),
    delivery(3, feb_timestamp(7), [movie(8), movie(7)]),
]


def get_tables(lake):
    return [lake.bronze, lake.silver, lake.genres, lake.junction, lake.languages]


def read_existing_tables(lake):
    return [
        rows_of(table.read()) for table in get_tables(lake) if Path(table.path).exists()
    ]


def add_batch(lake):
    return refresh.refresh_with_batch(
        lake,
        explode_list(make_df(lake.spark, DELIVERY_ROWS, DELIVERIES)),
        "monday",
        feb_timestamp(9),
    )


def extend_by_batch(lake):
    return refresh.extend_with_batch(
        lake,
        explode_list(make_df(lake.spark, DELIVERY_ROWS, DELIVERIES)),
        "monday",
        feb_timestamp(9),
    )


def merge_requests(lake):
    requests = make_df(
        lake.spark,
        [status_request(1, 4, "loaded", day=2), status_request(2, 4, "duplicated")],
        STATUS_REQUESTS,
    )
    status.merge_statuses(lake.bronze, status.get_latest_valid_requests(requests))


@pytest.fixture
def used_lake(spark, new_lake):
    def make_seeded_lake():
        lake = new_lake()
        lake.bronze.overwrite(make_df(spark, BRONZE_ROWS, BRONZE))
        lake.silver.overwrite(make_df(spark, SILVER_ROWS, SILVER))
        return lake

    return make_seeded_lake


JOBS = {
    "refresh_with_batch": add_batch,
    "extend_with_batch": extend_by_batch,
    "load_all": lambda lake: silver.load_all(lake.bronze, lake.silver, "monday"),
    "load_new_rows": lambda lake: silver.load_new_rows(lake.bronze, lake.silver),
    "release_quarantine": lambda lake: silver.release_quarantine(
        lake.bronze, lake.silver
    ),
    "repair_budgets": lambda lake: repairs.repair_budgets(lake.silver),
    "remove_repeats": lambda lake: repairs.remove_repeats(lake.silver),
    "store_duplicate_marks": lambda lake: status.store_duplicate_marks(lake.bronze),
    "store_recent_duplicate_marks": lambda lake: status.store_recent_duplicate_marks(
        lake.bronze, date(2024, 2, 2)
    ),
    "merge_statuses": merge_requests,
    "extend_lookups": lambda lake: normalize.extend_lookups(
        lake, make_df(lake.spark, DELIVERY_ROWS, DELIVERIES), "monday"
    ),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_is_idempotent_across_crashes_and_reruns(used_lake, job):
    baseline_lake = used_lake()
    retried_lake = used_lake()
    before = read_existing_tables(baseline_lake)
    job(baseline_lake)
    expected = read_existing_tables(baseline_lake)
    assert expected != before

    for writes_before_crash in count():
        try:
            with stop_before_call(StoredTable, "_change", writes_before_crash):
                job(retried_lake)
            break
        except SimulatedCrash:
            continue
    assert read_existing_tables(retried_lake) == expected

    job(retried_lake)
    assert read_existing_tables(retried_lake) == expected


def test_batch_updates_all_registered_tables_and_preserves_existing_silver_files(
    spark, used_lake
):
    lake = used_lake()
    silver_files = data_files(lake.silver.path)

    assert add_batch(lake) == (10, 14, "2024-02-09")

    assert [spark.table(table.name).count() for table in get_tables(lake)] == [
        10,
        9,
        3,
        6,
        2,
    ]
    assert silver_files < data_files(lake.silver.path)


def test_extending_consistent_lake_matches_refresh_but_preserves_ids(spark, new_lake):
    refreshed, extended = new_lake(), new_lake()
    seed_rows = [
        bronze_row(1, DRAMA),
        bronze_row(2, movie(9, genres=genres((3, "Noir")), originallanguage="fr")),
    ]
    for lake in (refreshed, extended):
        refresh.refresh_with_batch(
            lake,
            make_df(spark, seed_rows, BRONZE).select("movie"),
            "sunday",
            feb_timestamp(8),
        )
    keyed_tables_before = read_existing_tables(extended)[3:]

    add_batch(refreshed)
    extend_by_batch(extended)

    actual = read_existing_tables(extended)
    expected = read_existing_tables(refreshed)
    assert actual[:3] == expected[:3]
    for before, after, rebuilt in zip(
        keyed_tables_before, actual[3:], expected[3:], strict=True
    ):
        assert after[: len(before)] == before
        assert Counter(row[1:] for row in after) == Counter(row[1:] for row in rebuilt)


def test_append_batch_rewrites_no_files_and_retry_keeps_original_ingest_date(
    spark, used_lake
):
    lake = used_lake()
    files = data_files(lake.bronze.path)
    records = explode_list(make_df(spark, DELIVERY_ROWS, DELIVERIES))

    first = bronze.append_batch(lake.bronze, records, "monday", feb_timestamp(2))
    retry = bronze.append_batch(lake.bronze, records, "monday", feb_timestamp(3))
    second = bronze.append_batch(lake.bronze, records, "tuesday", feb_timestamp(3))

    assert first == retry == (10, 14, "2024-02-02")
    assert second == (15, 19, "2024-02-03")
    assert spark.table(lake.bronze.name).where(second.holds_row()).count() == 5
    assert files < data_files(lake.bronze.path)


def test_full_refresh_overwrites_tables_and_preserves_raw_files(spark, used_lake):
    lake = used_lake()
    record = {
        "Id": 1,
        "RunTime": -3,
        "Budget": 5,
        "OriginalLanguage": "en",
        "genres": [{"id": 2, "name": "Farce"}],
    }
    body = document(record, record, {"Id": 2}, None)
    land_uploads(make_df(spark, [upload(1, body)], UPLOADS), lake.raw_folder)

    with pytest.raises(SimulatedCrash), stop_before_call(StoredTable, "_change", 2):
        refresh.refresh_from_raw(lake, feb_timestamp(8))
    refresh.refresh_from_raw(lake, feb_timestamp(9))

    stored_bronze, stored_silver, *lookups = (
        spark.table(table.name) for table in get_tables(lake)
    )
    assert rows_of(stored_bronze.select("surrogatekey", "movie.id", "status")) == [
        (1, None, "new"),
        (2, 2, "non_duplicated"),
        (3, 1, "duplicated"),
        (4, 1, "duplicated"),
    ]
    assert rows_of(stored_silver.select("surrogatekey", "runtime", "budget")) == [
        (3, 3, 1e6),
        (4, 3, 1e6),
    ]
    assert list(map(rows_of, lookups)) == [
        [((2, "Farce"), 2, "Farce")],
        [(1, 1, 2), (2, 1, 2)],
        [(1, None), (2, "en")],
    ]
    assert {name.split("/")[0] for name in data_files(lake.bronze.path)} == {
        "p_ingestdate=2024-02-09"
    }
    assert Path(lake.raw_folder, "movie_1.json").read_text() == body


def test_restarted_backfill_assigns_same_keys_to_missing_days(spark, new_lake):
    deliveries = make_df(
        spark,
        [*DELIVERY_ROWS, DELIVERY_ROWS[0], delivery(4, feb_timestamp(6, 9), [])],
        DELIVERIES,
    )
    baseline_table = new_lake().bronze
    retried_table = new_lake().bronze
    bronze.backfill_by_day(baseline_table, deliveries)

    with pytest.raises(SimulatedCrash), stop_before_call(StoredTable, "_change", 2):
        bronze.backfill_by_day(retried_table, deliveries, days_per_write=1)
    retried_table.replace(retried_table.read().limit(0), [date(2024, 2, 5)])
    assert rows_of(retried_table.read().select("surrogatekey")) == [(3,)]
    bronze.backfill_by_day(retried_table, deliveries)

    assert_same_rows(retried_table.read(), baseline_table.read())


def test_rebuild_days_clears_partitions_missing_from_bronze_and_skips_days_out_of_range(
    used_lake,
):
    lake = used_lake()
    first_day_files = {
        name for name in data_files(lake.silver.path) if "2024-02-01" in name
    }

    silver.rebuild_days(
        lake.bronze.read(), lake.silver, date(2024, 2, 2), date(2024, 2, 3)
    )

    assert rows_of(lake.silver.read().select("surrogatekey")) == [
        (1,),
        (2,),
        (2,),
        (4,),
        (5,),
    ]
    assert first_day_files < data_files(lake.silver.path)


def test_recent_duplicate_marks_original_without_rewriting_unrelated_partitions(
    spark, lake, either_join
):
    rows = [
        bronze_row(1, DRAMA, "non_duplicated"),
        bronze_row(2, movie(2), "loaded", day=2),
        bronze_row(3, DRAMA, day=3),
        bronze_row(4, movie(3), day=3),
    ]
    lake.bronze.overwrite(make_df(spark, rows, BRONZE))
    second_day_files = {
        name for name in data_files(lake.bronze.path) if "2024-02-02" in name
    }

    status.store_recent_duplicate_marks(lake.bronze, date(2024, 2, 3))

    expected = [
        (1, "duplicated"),
        (2, "loaded"),
        (3, "duplicated"),
        (4, "non_duplicated"),
    ]
    assert rows_of(lake.bronze.read().select("surrogatekey", "status")) == expected
    assert second_day_files < data_files(lake.bronze.path)


def test_merge_by_record_rejects_multiple_source_matches(spark, used_lake):
    lake = used_lake()
    source = make_df(
        spark,
        [bronze_row(0, DRAMA, "loaded"), bronze_row(0, DRAMA, "duplicated")],
        BRONZE,
    )

    with pytest.raises(AmbiguousMergeError):
        status.merge_statuses_by_record(lake.bronze, source)

    assert_same_rows(lake.bronze.read(), make_df(spark, BRONZE_ROWS, BRONZE))


@pytest.mark.parametrize(
    ("job", "day"), [(repairs.remove_repeats, 1), (repairs.repair_budgets, 3)]
)
def test_repair_rewrites_only_affected_partition_and_is_idempotent(used_lake, job, day):
    table = used_lake().silver
    before = data_files(table.path)

    job(table)
    after = data_files(table.path)
    job(table)

    assert {name.split("/")[0] for name in before ^ after} == {
        f"p_ingestdate={feb_timestamp(day).date()}"
    }
    assert data_files(table.path) == after


def test_load_with_quarantine_appends_only_valid_rows_once_per_batch(spark, lake):
    for batch_id in ("monday", "monday", "tuesday"):
        silver.load_with_quarantine(lake, make_df(spark, BRONZE_ROWS, BRONZE), batch_id)

    valid_rows = [silver_row(1, DRAMA), silver_row(5, movie(4), day=2)]
    assert_same_rows(
        spark.table(lake.catalog_name("silver")), make_df(spark, valid_rows * 2, SILVER)
    )


def test_each_validation_status_has_a_partition_with_all_fields(spark, lake):
    table = silver.write_by_validation_status(
        make_df(spark, BRONZE_ROWS, BRONZE), lake.folder("split")
    )

    for verdict, keys in {
        "clean": [(1,), (5,)],
        "quarantined": [(2,), (4,)],
        "unknown": [(9,)],
    }.items():
        partition_df = spark.read.parquet(f"{table.path}/verdict={verdict}")
        assert rows_of(partition_df.select("surrogatekey")) == keys
        assert set(MOVIE.names) < set(partition_df.columns)


def test_repairing_genre_names_changes_nothing_else(spark, lake, either_join):
    repairs.repair_genre_names(make_df(spark, BRONZE_ROWS, BRONZE), lake.bronze)

    repaired_row = bronze_row(
        4,
        movie(3, budget=1.0, genres=genres((1, "Drama"), None, (7, " "))),
        "new",
        day=2,
    )
    assert_same_rows(
        lake.bronze.read(),
        make_df(spark, [*BRONZE_ROWS[:2], repaired_row, *BRONZE_ROWS[3:]], BRONZE),
    )


def test_extending_lookups_is_idempotent(spark, lake):
    movies = make_df(spark, [DRAMA, movie(2, genres=genres((None, "Unsorted")))], MOVIE)

    for expected_inserts in (2, 0):
        assert normalize.extend_genres(lake.genres, movies).count() == expected_inserts
        assert (
            normalize.extend_languages(lake.languages, movies).count()
            == expected_inserts
        )

    assert lake.genres.read().count() == lake.languages.read().count() == 2


def test_lookups_from_non_duplicates_exclude_all_duplicated_records(spark, lake):
    records = [DRAMA, DRAMA, None, movie(2, originallanguage="fr")]
    rows = [bronze_row(key, record) for key, record in enumerate(records, 1)]

    normalize.rebuild_lookups_from_non_duplicates(lake, make_df(spark, rows, BRONZE))

    assert read_existing_tables(lake) == [[], [], [(1, "fr")]]


def test_upsert_applies_only_newer_versions(spark, lake):
    table = lake.table("current", MOVIE)
    versions = {
        day: movie(1, price=float(day), updateddate=feb_timestamp(day))
        for day in (1, 2, 3)
    }
    current.rebuild_current(table, make_df(spark, [bronze_row(1, versions[2])], BRONZE))

    for day, actions in [(1, []), (3, [(1, "updated")]), (3, []), (2, [])]:
        deliveries = make_df(
            spark, [delivery(day, feb_timestamp(9), [versions[day]])], DELIVERIES
        )
        assert rows_of(current.upsert_deliveries(table, deliveries)) == actions

    assert_same_rows(
        table.read(),
        unnest(make_df(spark, [bronze_row(1, versions[3])], BRONZE)).select(
            *MOVIE.names
        ),
    )
