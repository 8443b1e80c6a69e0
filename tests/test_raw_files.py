"""Tests for file landing, strict parsing and schema inference. The malformed JSON is synthetic test data."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from filmstrata.functions.dates import parse_iso_timestamp
from filmstrata.jobs.bronze import load_tagged
from filmstrata.jobs.uploads import FILE_QUARANTINE_SCHEMA, quarantine_bad_files
from filmstrata.operators.nesting import unnest
from filmstrata.reports.raw_files import check_documents, observed_schema
from filmstrata.schema import UPLOADS
from filmstrata.sources.landing import land_files, land_folder, land_uploads
from filmstrata.sources.raw import (
    parse_declared_records,
    parse_inferred_records,
    read_raw,
    uploads_to_documents,
)
from tests.compare import rows_of
from tests.rows import feb_timestamp, document, make_df, upload
from tests.snapshots import MALFORMED_BODIES, NO_LIST_BODIES, READABLE_BODIES


def create_uploads_df(spark, bodies):
    return make_df(
        spark, [upload(file_id, body) for file_id, body in enumerate(bodies)], UPLOADS
    )


def create_documents_df(spark, *bodies):
    return uploads_to_documents(create_uploads_df(spark, bodies))


def read_files(directory):
    return {path.name: path.read_bytes() for path in Path(directory).iterdir()}


def test_landing_rerun_restores_missing_and_partial_files(spark, tmp_path):
    bodies = [*READABLE_BODIES, *MALFORMED_BODIES]
    raw_dir = tmp_path / "raw files"
    land_uploads(create_uploads_df(spark, bodies[:3]), str(raw_dir))
    (raw_dir / "movie_3.json").write_text(bodies[3][:10])

    assert land_uploads(
        create_uploads_df(spark, bodies).repartition(3), str(raw_dir)
    ) == len(bodies)
    assert read_files(raw_dir) == {
        f"movie_{file_id}.json": body.encode() for file_id, body in enumerate(bodies)
    }
    assert list(read_files(f"{raw_dir}.replaced").values()) == [bodies[3][:10].encode()]


def test_land_folder_preserves_file_names(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "march export.json").write_bytes(b'{"movie": [{"Id": 4}]}')
    (tmp_path / "in" / "other.json").write_bytes(b"\xff\xfe not text")

    land_folder(spark, str(tmp_path / "in"), str(tmp_path / "raw"))

    assert read_files(tmp_path / "raw") == read_files(tmp_path / "in")
    assert rows_of(read_raw(spark, str(tmp_path / "raw")).select("movie.id")) == [(4,)]


def test_land_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="cannot be the name"):
        land_files(
            make_df(spark, [("../x.json", b"{}")], "file_name string, content binary"),
            str(tmp_path / "raw"),
        )


def test_quarantines_corrupt_files_and_files_without_record_list(spark, lake):
    invalid_json = [
        '{"movie": [{"Budget": NaN}]}',
        '{"movie": [{"Id": 1},]}',
        '{"movie": []}], "x": [1',
        "1, 2",
    ]
    corrupt_bodies = [*MALFORMED_BODIES, *invalid_json]
    quarantine = lake.table("bad_files", FILE_QUARANTINE_SCHEMA)
    documents_df = create_documents_df(spark, *corrupt_bodies, *NO_LIST_BODIES)

    quarantine_bad_files(
        documents_df.union(create_documents_df(spark, *READABLE_BODIES)), quarantine
    )

    expected = [("corrupt", body) for body in corrupt_bodies] + [
        ("no_list", body) for body in NO_LIST_BODIES
    ]
    assert rows_of(quarantine.read().select("outcome", "body")) == sorted(expected)
    assert parse_declared_records(documents_df).count() == 0


def test_unparseable_value_nulls_only_its_field(spark):
    body = document(
        {
            "Id": "1",
            "Budget": "2",
            "RunTime": 3.5,
            "Title": "a",
            "genres": [7, {"id": "x", "name": "b"}, {"id": 5}],
        },
        {
            "id": 77,
            "Budget": {"amount": 1},
            "RunTime": 2**63,
            "genres": {"id": 1},
            "Title": 1984,
        },
    )

    records_df = unnest(parse_declared_records(create_documents_df(spark, body)))

    assert rows_of(
        records_df.select("record_pos", "id", "budget", "runtime", "title", "genres")
    ) == [
        (1, None, None, None, "a", (None, (None, "b"), (5, None))),
        (2, None, None, None, "1984", None),
    ]


def test_duplicate_json_key_uses_last_value(spark):
    body = '{"movie": [{"Id": 1, "genres": [{"id": 3, "id": 4, "name": "a"}], "Id": 2, "Title": "t"}]}'

    records_df = unnest(parse_declared_records(create_documents_df(spark, body)))

    assert rows_of(records_df.select("id", "genres", "title")) == [
        (2, ((4, "a"),), "t")
    ]


def test_parses_with_custom_schema_and_root_key(spark):
    schema = DataType.fromDDL(
        "Name string, Cast struct<Size: int, Fee: double, Local: boolean, Since: timestamp>"
    )
    cast = {"Size": 3, "Fee": 2, "Local": True, "Since": "2020-01-02"}
    body = json.dumps({"shows": [{"Name": "a", "Cast": cast}, {"Cast": 1}]})

    records_df = parse_declared_records(
        create_documents_df(spark, body), declared=schema, root_key="shows"
    )

    assert rows_of(records_df) == [
        (1, ("a", (3, 2.0, True, datetime(2020, 1, 2)))),
        (2, (None, None)),
    ]


def test_nulls_only_invalid_array_elements(spark):
    schema = DataType.fromDDL(
        "Years array<int>, Seats array<array<int>>, Shown array<timestamp>, Name string"
    )
    body = document(
        {
            "Years": [1999, {}, 2001],
            "Seats": [[1], 2, []],
            "Shown": ["2020-01-02", "soon"],
            "Name": "a",
        }
    )

    records_df = parse_declared_records(
        create_documents_df(spark, body), declared=schema
    )

    assert rows_of(records_df) == [
        (1, ((1999, None, 2001), ((1,), None, ()), (datetime(2020, 1, 2), None), "a"))
    ]


def test_iso_timestamps_default_to_utc(spark, setting):
    expected = {
        "2024-03-10T02:30:00.9999999": datetime(2024, 3, 10, 2, 30, 0, 999_999),
        "1916-06-29T00:00:00.0000019": datetime(1916, 6, 29, 0, 0, 0, 1),
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00+0100": datetime(2024, 3, 10, 1, 30),
        "2024-03-10T02:30-01:00": datetime(2024, 3, 10, 3, 30),
        "20210403T165130": datetime(2021, 4, 3, 16, 51, 30),
        "20210403T1651+02": datetime(2021, 4, 3, 14, 51),
        "2021-04-03T16": datetime(2021, 4, 3, 16),
        "2021-04-03T16:51:30,5": datetime(2021, 4, 3, 16, 51, 30, 500_000),
        "2021-04-03 16:51:30.25Z": datetime(2021, 4, 3, 16, 51, 30, 250_000),
        **dict.fromkeys(
            ["2021-W13-6T16:51", "2021W136T1851+02", "2021-093T16:51Z"],
            datetime(2021, 4, 3, 16, 51),
        ),
        "2020-W53-7": datetime(2021, 1, 3),
        "2020-W01-1": datetime(2019, 12, 30),
        "1916366": datetime(1916, 12, 31),
        **dict.fromkeys(
            [
                "2021-W53-1",
                "2021-W00-1",
                "2021-W13-8",
                "2021-W136",
                "2021-366",
                "2021-000",
                "20211301",
            ]
        ),
        **dict.fromkeys(
            [
                "soon",
                "now",
                "",
                "2024",
                "1700000000",
                "2024-02-30T00:00:00",
                "10:30:00",
                None,
            ]
        ),
    }

    with setting("spark.sql.session.timeZone", "America/Los_Angeles"):
        input_df = make_df(spark, [(text,) for text in expected], "text string")
        assert (
            dict(rows_of(input_df.select("text", parse_iso_timestamp(F.col("text")))))
            == expected
        )


def test_inferred_schema_load_preserves_all_keys(spark, lake):
    record = {
        "Id": 1,
        "id": "x",
        "id_2": True,
        "Rating": 7,
        "Day": "2024-02-01",
        "a.b": {},
        "Empty": None,
    }
    first = document(record, None)
    second = document(
        {
            "Rating": 6.5,
            "id": 3,
            "Studio": {"name": "a", "Name": "b", "OBJECT<": [1, 2.5]},
            "Tags": [],
        }
    )

    for batch_id in ("monday", "tuesday", "tuesday"):
        bronze, field_names = load_tagged(
            lake,
            create_documents_df(spark, first, second),
            "export",
            batch_id,
            feb_timestamp(1),
            "named",
        )
    with pytest.raises(ValueError, match="do not fit"):
        load_tagged(
            lake,
            create_documents_df(spark, first),
            "export",
            "wednesday",
            feb_timestamp(1),
            "named",
        )

    catalog_df = spark.table(lake.catalog_name("named"))
    assert list(field_names.values()) == [
        "Day",
        "Empty",
        "Id",
        "Rating",
        "Studio",
        "Tags",
        "a.b",
        "id_3",
        "id_2",
    ]
    assert rows_of(catalog_df.select("resource", "movie")) == [
        ("export", None),
        (
            "export",
            (None, None, None, 6.5, ("b", (1.0, 2.5), "a"), (), None, "3", None),
        ),
        ("export", ("2024-02-01", None, 1, 7.0, None, None, "{}", '"x"', True)),
    ]
    assert bronze.read().count() == 2 * catalog_df.count()


def test_read_raw_infers_schema_when_none_is_declared(spark, tmp_path):
    (tmp_path / "one.json").write_text(document({"Id": 1, "Seen": "2024-02-01"}))
    (tmp_path / "other.json").write_text(document({"Id": 2.5, "Extra": [True]}))

    records_df = read_raw(spark, str(tmp_path), declared=None)

    assert records_df.dtypes == [
        ("movie", "struct<Extra:array<boolean>,Id:double,Seen:string>")
    ]
    assert rows_of(records_df.select("movie.Id")) == [(1.0,), (2.5,)]


def test_inferred_schema_load_supports_very_wide_records(spark, lake):
    body = document({f"key{i}": i for i in range(10_001)})

    bronze, field_names = load_tagged(
        lake, create_documents_df(spark, body), "export", "monday", feb_timestamp(1)
    )

    assert len(field_names) == 10_001
    assert rows_of(bronze.read().select("movie.key0", "movie.key10000")) == [
        (0, 10_000)
    ]


def test_duplicate_nested_key_does_not_drop_other_keys(spark):
    body = '{"movie":[{"Title":"a","Rating":7,"Studio":{"n":1,"n":2}},{"Id":1}]}'

    records_df, _ = parse_inferred_records(create_documents_df(spark, body))

    assert records_df.dtypes == [
        (
            "movie",
            "struct<Id:bigint,Rating:bigint,Studio:struct<n:bigint>,Title:string>",
        )
    ]
    assert rows_of(records_df) == [((None, 7, (2,), "a"),), ((1, None, None, None),)]
    assert observed_schema(create_documents_df(spark, body)).count() == 4


def test_mixed_type_values_are_preserved_as_json_at_any_depth(spark):
    body = document(
        {
            "a`.b": "7",
            "List": [1, "1", None, []],
            "Cast": [{"Fee": 'a "b": \\'}, {"Fee": 2}],
        },
        {"a`.b": 7},
    )

    records_df, _ = parse_inferred_records(create_documents_df(spark, body))

    assert rows_of(records_df.select("movie.*")) == [
        (None, None, "7"),
        (((r'"a \"b\": \\"',), ("2",)), ("1", '"1"', None, "[]"), '"7"'),
    ]


def test_string_containing_json_is_not_parsed_as_object(spark):
    record = {
        "Id": 6,
        "Title": '{"a": 1}',
        "genres": ['{"id": 2}', {"id": 3, "name": "{x"}],
    }
    bodies = [document('{"Id": 5}', record), r'{"movie": ["\u007b\"Id\": 5}"]}']

    records_df = unnest(
        parse_declared_records(create_documents_df(spark, *bodies), keep=["file_id"])
    )

    assert rows_of(records_df.select("file_id", "id", "title", "genres")) == [
        (0, None, None, None),
        (0, 6, '{"a": 1}', (None, (3, "{x"))),
        (1, None, None, None),
    ]
    assert rows_of(
        check_documents(create_documents_df(spark, *bodies)).select(
            "records_without_id"
        )
    ) == [(1,), (1,)]
