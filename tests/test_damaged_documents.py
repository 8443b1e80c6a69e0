"""Tests comparing the JSON reader with Python's parser on synthetic documents corrupted at every offset."""

import json

import pytest
from pyspark.sql import functions as F

from filmstrata.operators.nesting import unnest
from filmstrata.reports.raw_files import check_documents
from filmstrata.schema import UPLOADS
from filmstrata.sources.raw import parse_declared_records, uploads_to_documents
from filmstrata.sources.salvage import recover_truncated_records
from tests.compare import rows_of
from tests.rows import make_df, upload

RECORDS = [
    {
        "Id": 12,
        "Title": 'a"é',
        "Budget": 1.5,
        "genres": [{"id": 1, "name": "b"}, None],
        "RunTime": -3,
    },
    None,
    {"Studio": {"Id": [7]}, "RunTime": 80},
]
VALID_BODY = json.dumps({"from": {"movie": 1}, "movie": RECORDS, "to": [True]})
STRAY_TOKENS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"',
    "\\",
    "\n",
    "x",
    "0",
    "-",
    "null",
    "NaN",
    "/**/",
    "﻿",
]

BODIES = [
    body
    for offset in range(len(VALID_BODY) + 1)
    for body in (
        VALID_BODY[:offset],
        VALID_BODY[offset:],
        VALID_BODY[:offset] + VALID_BODY[offset + 1 :],
        *(VALID_BODY[:offset] + token + VALID_BODY[offset:] for token in STRAY_TOKENS),
    )
]


def reference_parse(body):
    """Parse a document with ``json.loads`` and return its expected outcome and records."""
    try:
        # Python accepts NaN and Infinity by default; parse_constant=int makes them raise ValueError.
        root = json.loads(body, parse_constant=int)
    except ValueError:
        return "corrupt", []
    records = root.get("movie") if isinstance(root, dict) else None
    return (
        ("ok" if records else "empty", records)
        if isinstance(records, list)
        else ("no_list", [])
    )


def get_typed_value(obj, key, *allowed_types):
    value = obj.get(key) if isinstance(obj, dict) else None
    return value if type(value) in allowed_types else None


def reference_fields(record):
    genre_entries = get_typed_value(record, "genres", list)
    genre_ids = (
        None
        if genre_entries is None
        else tuple(get_typed_value(entry, "id", int) for entry in genre_entries)
    )
    numeric_values = (
        get_typed_value(record, "Id", int),
        get_typed_value(record, "RunTime", int),
        get_typed_value(record, "Budget", int, float),
    )
    return (*numeric_values, get_typed_value(record, "Title", str), genre_ids)


@pytest.fixture(scope="module")
def documents(spark):
    return uploads_to_documents(
        make_df(
            spark, [upload(*id_and_body) for id_and_body in enumerate(BODIES)], UPLOADS
        )
    )


def test_document_outcomes_match_reference_parser(documents):
    outcomes = dict(rows_of(check_documents(documents).select("body", "outcome")))

    assert outcomes == {body: reference_parse(body)[0] for body in BODIES}


def test_parsed_records_match_reference_parser(documents):
    records = unnest(parse_declared_records(documents, keep=["file_id"])).withColumn(
        "genre_ids", F.col("genres.id")
    )

    assert rows_of(
        records.select(
            "file_id", "record_pos", "id", "runtime", "budget", "title", "genre_ids"
        )
    ) == [
        (file_id, record_pos, *reference_fields(record))
        for file_id, body in enumerate(BODIES)
        for record_pos, record in enumerate(reference_parse(body)[1], 1)
    ]


def collect_recovered_records(spark, bodies):
    documents = uploads_to_documents(
        make_df(
            spark, [upload(*id_and_body) for id_and_body in enumerate(bodies)], UPLOADS
        )
    )
    records = unnest(recover_truncated_records(documents)).withColumn(
        "genre_ids", F.col("genres.id")
    )
    return rows_of(
        records.select(
            "file_id", "record_pos", "id", "runtime", "budget", "title", "genre_ids"
        )
    )


@pytest.mark.parametrize("space", ["", " ", "\r\n\t"])
def test_recovers_only_complete_records_from_truncated_documents(spark, space):
    body = VALID_BODY.replace(" ", space)
    record_texts = [json.dumps(record).replace(" ", space) for record in RECORDS]

    assert collect_recovered_records(
        spark, [body[:offset] for offset in range(len(body))]
    ) == [
        (offset, record_pos, *reference_fields(record))
        for offset in range(len(body))
        for record_pos, (record, text) in enumerate(zip(RECORDS, record_texts), 1)
        if record is not None and text in body[:offset]
    ]


def test_recovers_nothing_from_valid_or_stray_bracket_documents(spark):
    stray_bracket_bodies = [
        VALID_BODY[:offset] + token + VALID_BODY[offset:]
        for offset in range(len(VALID_BODY) + 1)
        for token in "}]"
    ]

    assert (
        collect_recovered_records(
            spark, [VALID_BODY, "<html>", "[" * 100_000, *stray_bracket_bodies]
        )
        == []
    )
