"""Tests for reports on a small movie catalog. All expected values are computed by hand, independently of SQL."""

from datetime import date, datetime

import pytest

from filmstrata.plans import refresh
from filmstrata.plans.index import PLANS
from tests.compare import rows_of
from tests.rows import (
    feb_timestamp,
    bronze_row,
    delivery,
    document,
    genres,
    movie,
    status_request,
    silver_row,
    upload,
)
from tests.snapshots import write_snapshot

ALPHA = movie(
    1,
    title="Alpha",
    tagline="First",
    originallanguage="en",
    imdburl="a",
    releasedate=feb_timestamp(1),
    runtime=-100,
    budget=5e5,
    revenue=4e6,
    genres=genres((1, "Drama"), (2, "Crime")),
)
ALPHA_UPDATED = ALPHA | {
    "tagline": " ",
    "updateddate": feb_timestamp(2),
    "revenue": 6e6,
}
BETA = movie(
    2,
    title="Beta",
    originallanguage="EN",
    revenue=7e6,
    genres=genres((1, "Drame"), (3, "Crime")),
)
BETA_REFORMATTED = BETA | {"title": "BETA ", "genres": BETA["genres"][::-1]}
ALPHA_DUPLICATE = movie(
    3,
    title="",
    imdburl="a",
    runtime=None,
    budget=None,
    price=2.0,
    genres=[],
    updateddate=feb_timestamp(3),
)
GAMMA = movie(4, originallanguage="de", genres=genres((4, "War")))

ONE, TWO, THREE, FOUR = (date(2024, 2, day) for day in (1, 2, 3, 4))
FIRST = datetime(2024, 2, 1)
FOURTH = datetime(2024, 2, 4)

TABLES = {
    "bronze_movies": [
        bronze_row(1, ALPHA, "loaded"),
        bronze_row(2, BETA),
        bronze_row(3, None),
        bronze_row(4, ALPHA, day=2),
        bronze_row(5, ALPHA_UPDATED, "quarantined", day=2),
        bronze_row(6, BETA_REFORMATTED, day=2),
        bronze_row(7, ALPHA_DUPLICATE, day=2),
    ],
    "silver_movies": [silver_row(2, BETA)] * 2,
    "movie_deliveries": [
        delivery(1, feb_timestamp(9), [ALPHA, None, movie(None), movie(2), GAMMA])
    ]
    * 2,
    "status_updates": [
        status_request(1, None, "loaded"),
        status_request(2, 99, "Loaded", day=4),
        status_request(3, 2, "Loaded"),
        status_request(4, 4, "quarantined"),
        status_request(5, 4, "loaded"),
        status_request(6, 1, "loaded", day=4),
    ],
    # The malformed JSON is synthetic test data.
    "movie_files": [
        upload(
            1,
            document(
                {"Id": 1, "Budget": "a lot", "Rating": 7},
                {"id": 2, "Rating": 6.5, "Budget": 1},
                None,
            ),
        ),
        upload(
            2,
            document(
                {"Rating": None, "genres": [], "Cut": True, "Studio": {}, "Note": None}
            ),
        ),
        upload(
            3,
            '{"movie": [{"Id": 8, "Title": "Whole"}, null, {"Id": 9, "genres": []}, {"Id": 10, "Title": "Ha',
        ),
    ],
    "known_genres": [(1, "Drama"), (1, "Tragedy"), (2, "Crime")],
    "known_languages": [(5, "en"), (6, None)],
}

EXPECTED = {
    "delivery_diff": [
        (1, 1, 1, "unchanged", 2),
        (1, 2, None, "null_record", 0),
        (1, 3, None, "no_id", 0),
        (1, 4, 2, "changed", 0),
        (1, 5, 4, "new", 0),
    ],
    "status_merge_source_check": [
        (1, None, "loaded", FIRST, "null_key", None),
        (2, 99, "Loaded", FOURTH, "unknown_key", 1),
        (3, 2, "Loaded", FIRST, "bad_status", 1),
        (4, 4, "quarantined", FIRST, "ambiguous", 2),
        (5, 4, "loaded", FIRST, "ambiguous", 2),
    ],
    "quality_by_ingest_day": [
        (ONE, 3, 2, 1, 1, 1, 1, 1, 1, 0),
        (TWO, 4, 3, 0, 2, 2, 1, 1, 1, 1),
    ],
    "movie_id_conflicts": [
        (1, 3, 2, "revenue,tagline,updateddate"),
        (2, 2, 2, "title,genres"),
    ],
    "near_duplicate_groups": [(2, 2, 2, 2)],
    "repair_impact_rollup": [
        ("decade", "EN", None, 2, 0, 0, 4e6, 4e6),
        ("decade", "en", 2020, 3, 3, 3, 1.5e6, 3e6),
        ("language", "EN", None, 2, 0, 0, 4e6, 4e6),
        ("language", "en", None, 3, 3, 3, 1.5e6, 3e6),
        ("total", None, None, 5, 3, 3, 5.5e6, 7e6),
    ],
    "movie_catalog": [
        (1, "Alpha", 2024, 100, 1e6, 5, "Crime|Drama|Tragedy", 0),
        (2, "BETA ", None, 90, 2e6, None, "Drama|Tragedy", 1),
        (3, "", None, None, None, 6, "", 0),
    ],
    "genre_year_finance": [
        (1, None, 1, 2e6, 7e6, 90.0),
        (1, 2024, 1, 1e6, 6e6, 100.0),
        (2, 2024, 1, 1e6, 6e6, 100.0),
        (3, None, 1, 2e6, 7e6, 90.0),
    ],
    "top_movies_per_genre": [
        (1, 1, 1, "Alpha", 5e6),
        (1, 2, 2, "BETA ", 5e6),
        (2, 1, 1, "Alpha", 5e6),
        (3, 1, 2, "BETA ", 5e6),
    ],
    "genre_pairs": [(1, 2, 1, 1.0), (1, 3, 1, 1.0)],
    "genre_lookup_conflicts": [
        (1, "Drama", 3, 2, 1),
        (1, "Drame", 2, 2, 1),
        (2, "Crime", 3, 1, 2),
        (3, "Crime", 2, 1, 2),
    ],
    "language_lookup_variants": [("EN", 2, "en")],
    "pending_load_preview": [
        ("already_loaded", 1),
        ("budget_repairs", 1),
        ("new_genres", 2),
        ("new_languages", 1),
        ("new_movies", 1),
        ("pending", 5),
        ("runtime_repairs", 1),
        ("to_append", 2),
        ("unloadable", 2),
    ],
    "raw_schema_inference": [
        ("Budget", "string", True),
        ("Cut", "boolean", False),
        ("Id", "bigint", True),
        ("Note", "string", False),
        ("Rating", "double", False),
        ("Studio", "struct", False),
        ("genres", "array", True),
        ("id", "bigint", False),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_snapshot(tmp_path_factory.mktemp("by_hand"), **TABLES)
    return lambda name: PLANS[name](spark.newSession(), data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(run, name):
    assert rows_of(run(name)) == EXPECTED[name]


def test_field_profile(run):
    profile = {row[0]: row[1:] for row in rows_of(run("field_profile"))}

    assert len(profile) == 19
    assert profile["title"] == (0, 1, 4, None, None, 5)
    assert profile["tagline"] == (3, 0, 2, None, None, 5)
    assert profile["runtime"] == (1, 0, 2, -100.0, 90.0, None)
    assert profile["updateddate"] == (4, 0, 2, None, None, None)
    assert profile["genres"] == (0, 1, 4, None, None, 2)
    assert profile["overview"] == (6, 0, 0, None, None, None)


def test_schema_drift(run):
    drift_df = run("raw_schema_drift").where(
        "field_name IN ('Budget', 'Id', 'id', 'Rating', 'Title')"
    )

    assert rows_of(drift_df) == [
        (ONE, "Budget", "missing", 1, 1),
        (ONE, "Budget", "unreadable", 1, 1),
        (ONE, "Id", "missing", 2, 2),
        (ONE, "Rating", "undeclared", 3, 2),
        (ONE, "Title", "missing", 3, 2),
        (ONE, "id", "undeclared", 1, 1),
    ]


def test_recovers_complete_records_from_truncated_file(run):
    recovered_df = run("raw_file_salvage").select(
        "file_id", "record_pos", "id", "title", "genre_count"
    )

    assert rows_of(recovered_df) == [(3, 1, 8, "Whole", None), (3, 3, 9, None, 0)]


def test_master_records_fill_missing_values_from_older_rows(run):
    columns = (
        "id",
        "id_count",
        "row_count",
        "title",
        "tagline",
        "price",
        "revenue",
        "runtime",
        "genre_count",
    )

    assert rows_of(run("film_master_merge").select(*columns)) == [
        (1, 2, 4, "Alpha", "First", 2.0, 6e6, -100, 2),
        (2, 1, 2, "BETA ", None, None, 7e6, 90, 2),
    ]


def test_status_backlog(run):
    backlog = rows_of(run("status_backlog_by_day"))

    assert len(backlog) == 4 * 5
    assert [row for row in backlog if any(row[2:])] == [
        (ONE, "new", 3, 3, 0),
        (TWO, "new", 6, 3, 0),
        (TWO, "quarantined", 1, 1, 0),
        (THREE, "new", 6, 0, 0),
        (THREE, "quarantined", 1, 0, 0),
        (FOUR, "loaded", 1, 1, 0),
        (FOUR, "new", 5, 0, 1),
        (FOUR, "quarantined", 1, 0, 0),
    ]


def test_incremental_extend_preserves_existing_ids_and_genre_links(run, monkeypatch):
    lakes = []
    original_lake_with_copy = refresh.lake_with_copy
    monkeypatch.setattr(
        refresh,
        "lake_with_copy",
        lambda *args: lakes.append(original_lake_with_copy(*args)) or lakes[0],
    )

    result_df = run("incremental_extend").select("id", "originallanguage_id").distinct()

    old_links = [(1, 1)] * 3 + [(1, 2)] * 3 + [(2, 1)] * 2 + [(2, 3)] * 2
    new_links = [(1, 1)] * 2 + [(1, 2)] * 2 + [(4, 4)] * 2
    assert rows_of(result_df) == [(None, 1), (1, 3), (2, 1), (2, 2), (3, 1), (4, 4)]
    assert rows_of(lakes[0].languages.read()) == [
        (1, None),
        (2, "EN"),
        (3, "en"),
        (4, "de"),
    ]
    assert rows_of(lakes[0].junction.read()) == [
        (n, *link) for n, link in enumerate(old_links + new_links, 1)
    ]


@pytest.mark.parametrize(
    ("sent", "ratings"),
    [
        ([7, "7.5", "NaN", 6.5, True], [7.0, None, None, 6.5, None]),
        (["7.5"], [None]),
        ([True], [None]),
    ],
)
def test_non_numeric_ratings_become_null(spark, tmp_path, sent, ratings):
    titles = ['1 "a"', 2, "3", "4\\", "5"]
    body = document(
        *({"Title": title, "Rating": rating} for title, rating in zip(titles, sent))
    )

    loaded_df = PLANS["raw_to_bronze_tagged"](
        spark.newSession(), write_snapshot(tmp_path, movie_files=[upload(1, body)])
    )

    assert rows_of(loaded_df.select("title", "rating")) == list(
        zip(map(str, titles), ratings)
    )
