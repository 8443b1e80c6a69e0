"""Builders for edge-case and empty test snapshots. All data, including the malformed JSON, is synthetic."""

import math
from datetime import datetime, timezone
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from filmstrata.plans.snapshot import TABLES
from filmstrata.schema import FIELDS
from tests.rows import (
    arrow_table,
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

LARGE_ID = 2**40

# Enough rows per key for a join to detect the skew and split the hot key.
SKEW_ROW_COUNT = 1_500

RECORDS = [
    None,
    None,
    dict.fromkeys(FIELDS),
    dict.fromkeys(FIELDS),
    # Exact duplicates, and near-duplicates that are distinct records.
    movie(
        1, genres=genres((1, "Drama"), (2, "Farce")), originallanguage="en", revenue=5e6
    ),
    movie(
        1, genres=genres((1, "Drama"), (2, "Farce")), originallanguage="en", revenue=5e6
    ),
    movie(
        1, genres=genres((2, "Farce"), (1, "Drama")), originallanguage="en", revenue=5e6
    ),
    movie(
        1, genres=genres((1, "Drama"), (2, "Farce")), originallanguage="en", revenue=5e6
    ),
    movie(2, title="é", genres=[]),
    movie(2, title="é", genres=[]),
    movie(2, title="é", genres=None),
    movie(3, tagline="", title=None),
    movie(3, tagline=None, title=""),
    movie(3, title="Große Οδός"),
    movie(3, title="GROẞE ΟΔΌΣ "),
    movie(3, title="GROSSE ΟΔΌΣ"),
    movie(4, price=0.0),
    movie(4, price=-0.0),
    movie(5, budget=math.nan, revenue=1.0, genres=genres((1, "Drama"))),
    movie(5, budget=math.nan, revenue=1.0, genres=genres((1, "Drama"))),
    movie(6, createddate=feb_timestamp(1, microsecond=1)),
    movie(6, createddate=feb_timestamp(1, microsecond=2)),
    # Boundary values and nulls for both data quality rules.
    movie(
        7,
        runtime=-7,
        budget=999_999.99,
        revenue=0.0,
        genres=genres((1, "Drama"), (1, "Drama")),
    ),
    movie(
        8,
        runtime=0,
        budget=1e6,
        releasedate=datetime(1919, 12, 31, 23, 59, 59, 999_999, timezone.utc),
    ),
    movie(
        9,
        runtime=None,
        budget=-5.0,
        releasedate=datetime(1920, 1, 1, tzinfo=timezone.utc),
    ),
    movie(10, runtime=-1, budget=None),
    movie(LARGE_ID, runtime=None, budget=None),
    movie(-5, budget=math.inf),
    movie(None, genres=genres((1, "Drama"), (9, None))),
    # Genre and language edge cases.
    movie(
        11,
        genres=genres(
            None, (None, None), (None, "Unsorted"), (2, ""), (3, " "), (4, None)
        ),
        originallanguage="",
    ),
    movie(11, genres=genres(None), originallanguage="EN"),
    movie(11, genres=genres((None, None)), originallanguage="en "),
    movie(
        12,
        genres=genres((2, "Broad Farce"), (5, "Farce"), (3, "  ")),
        originallanguage="\U0001f39e",
    ),
    movie(13, genres=genres((5, "Caper"), (5, "")), originallanguage="ﬁ", revenue=9e6),
    # Updates: tied timestamps, a reverted value, and a change of editor only.
    movie(14, price=1.0, createddate=feb_timestamp(1)),
    movie(14, price=2.0, updateddate=feb_timestamp(2)),
    movie(14, price=1.0, updateddate=feb_timestamp(2)),
    movie(14, price=1.0, updateddate=feb_timestamp(3), updatedby="editor"),
    # External URLs: a transitive match across both fields, the same value in different fields, and blanks.
    movie(20, imdburl="a"),
    movie(21, imdburl="a", tmdburl="b"),
    movie(22, tmdburl="b", imdburl=" "),
    movie(23, tmdburl="a", imdburl=" "),
    movie(24, imdburl="", backdropurl=""),
    movie(25, imdburl="", overview="long " * 20_000),
]

MALFORMED_BODIES = [
    "",
    " \n",
    "<html>not ready</html>",
    '{"movie": [{"Id": 1}, {"Id": 2',
    '{"movie": [oops, {"Id": 1}]}',
    '{"movie": [{"Id": 1, "genres": [oops]}, {"Id": 2}]}',
    '{"movie": [{"Id": 1}]} and more',
    '{"movie": [{"Id": 1}]}}',
    '{"movie": [{"Id": 1}]} {"movie": [{"Id": 2}]}',
    '{"movie": [{"Id": 1}]}, "more": 1',
    "{'movie': [{'Id': 1}]}",
]

NO_LIST_BODIES = [
    "null",
    "5",
    '""',
    "{}",
    '[{"movie": [{"Id": 1}]}]',
    '{"movie": null}',
    '{"movie": {"Id": 1}}',
    '{"Movie": [{"Id": 1}]}',
]

_FULL_RECORD = {
    "Id": 1,
    "Title": 'Qu"ote\n\U0001f39e',
    "RunTime": -80,
    "Budget": 5,
    "OriginalLanguage": "en",
    "CreatedDate": "2021-04-03T16:51:30.1639999",
    "ReleaseDate": "1916-06-29",
    "genres": [{"id": 1, "name": "Drama"}, None, {"id": "2", "name": ""}, {}],
}

READABLE_BODIES = [
    document(),
    document(_FULL_RECORD, _FULL_RECORD, None, {}),
    document(_FULL_RECORD, _FULL_RECORD, None, {}),
    document(_FULL_RECORD).replace("\n", "\r\n"),
    document(
        {
            "id": 77,
            "Rating": 7,
            "Restored": True,
            "Studio": {"name": "A", "Name": "B"},
            "Nothing": None,
        }
    ),
    document(
        {
            "Id": "12",
            "RunTime": "n/a",
            "Revenue": "12.5",
            "Price": [1],
            "ReleaseDate": "soon",
            "Rating": 6.5,
        }
    ),
    document(
        {
            "Id": 1.5,
            "RunTime": True,
            "UpdatedDate": 1_700_000_000,
            "genres": "Drama",
            "Budget": 1e7,
        }
    ),
    document(
        {
            "Id": LARGE_ID,
            "RunTime": 0,
            "Budget": 1e6,
            "genres": ["Drama", 3, {"id": 3, "name": " "}],
            "Huge": 2**64,
        }
    ),
    document(
        5,
        "text",
        [1],
        {"Id": 2, "CreatedDate": "2021-02-30T00:00:00", "Title": "after odd elements"},
    ),
]


def write_edge_case_snapshot(folder: Path) -> str:
    statuses = cycle(
        ["new", "quarantined", "loaded", "new", "duplicated", "quarantined", "New"]
    )
    keys = [*range(1, len(RECORDS)), LARGE_ID]
    bronze = [
        bronze_row(key, record, next(statuses), day=(1, 7, 8)[key % 3])
        for key, record in zip(keys, RECORDS)
    ]
    loaded_rows = [
        row
        for row in bronze[::2]
        if row["movie"] and row["movie"]["runtime"] is not None
    ]
    silver = [
        silver_row(row["surrogatekey"], row["movie"], row["p_ingestdate"].day)
        for row in loaded_rows
    ]
    silver += [
        *silver[:3],
        {**silver[4], "price": 9.0},
        silver_row(6, movie(1), day=3),
        silver_row(LARGE_ID + 1, movie(99)),
    ]
    movie_updates = [
        movie(14, price=5.0, updateddate=feb_timestamp(3)),
        movie(1, price=6.0, updateddate=feb_timestamp(1)),
        movie(30),
        movie(30, price=1.0),
    ]
    deliveries = [
        delivery(1, feb_timestamp(20, 5, 3_599_999_999), RECORDS[:12]),
        delivery(2, feb_timestamp(21, 6), movie_updates),
        delivery(3, feb_timestamp(20, 23), None),
        delivery(4, feb_timestamp(22), []),
        delivery(2, feb_timestamp(21, 6), movie_updates),
        delivery(
            5, feb_timestamp(20, 6), [*RECORDS[19:31], movie(None, title="No id")]
        ),
    ]
    status_updates = [
        status_request(1, 1, "non_duplicated", day=3),
        status_request(2, 2, "duplicated"),
        status_request(3, 2, "quarantined"),
        status_request(4, 3, "Loaded"),
        status_request(5, 3, None),
        status_request(6, None, "loaded"),
        status_request(7, None, "loaded"),
        status_request(8, 999, ""),
        status_request(9, LARGE_ID, "loaded"),
        status_request(9, LARGE_ID, "loaded"),
        status_request(10, 1, "loaded", day=4),
        status_request(11, 1, "duplicated", day=2),
        status_request(12, 1, "non-duplicated", day=9),
    ]
    bodies = [*READABLE_BODIES, *MALFORMED_BODIES, *NO_LIST_BODIES, ""]
    tables = {
        "movie_files": [
            upload(LARGE_ID - i, body, day=1 + i % 2) for i, body in enumerate(bodies)
        ],
        "movie_deliveries": deliveries,
        "bronze_movies": bronze[::-1],
        "silver_movies": silver,
        "status_updates": status_updates,
        "known_genres": [
            (1, "Drama"),
            (2, "Farce"),
            (2, "Broad Farce"),
            (5, "Farce"),
            (None, "Unsorted"),
            (8, "Old"),
        ],
        "known_languages": [(1, None), (4, "en"), (LARGE_ID, "EN"), (2, "xx")],
    }
    skewed_rows = _make_skewed_rows()
    return _write_tables(
        folder,
        {name: rows + skewed_rows.get(name, []) for name, rows in tables.items()},
    )


def write_snapshot(folder: Path, **tables: list) -> str:
    """Write a snapshot with the given rows, leaving all other tables empty."""
    return _write_tables(folder, {name: tables.get(name, []) for name in TABLES})


def _make_skewed_rows() -> dict[str, list]:
    """Build rows skewed toward a single record, movie ID, external URL, surrogate key, delivery and file body."""
    records = [
        record
        for n in range(SKEW_ROW_COUNT)
        for record in (
            RECORDS[4],
            movie(
                14,
                price=float(n // 7 % 3),
                updateddate=feb_timestamp(4, microsecond=n // 2),
                genres=genres((1, "")),
            ),
            movie(
                1_000 + n // 10,
                imdburl="placeholder",
                genres=genres((6, ""), (1, "Drama")),
            ),
        )
    ]
    statuses = cycle(["new", "quarantined"])
    return {
        "movie_files": [
            upload(n, READABLE_BODIES[1], day=3) for n in range(SKEW_ROW_COUNT // 10)
        ],
        "movie_deliveries": [delivery(6, feb_timestamp(21), records[:3])]
        * SKEW_ROW_COUNT,
        "bronze_movies": [
            bronze_row(key, record, next(statuses), day=8)
            for key, record in enumerate(records, 1_000)
        ],
        "silver_movies": [
            silver_row(1_001, movie(14, price=float(n % 2)), day=8)
            for n in range(SKEW_ROW_COUNT)
        ],
        "status_updates": [
            status_request(100 + n, 1_000, "loaded", day=1 + n % 3)
            for n in range(SKEW_ROW_COUNT)
        ],
    }


def _write_tables(folder: Path, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, TABLES[name]),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)
