"""Test the queries against their reference SQL and the pipeline end to end."""

import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from filmstrata.llm import queries
from filmstrata.llm.encoding import TokenizerFile
from filmstrata.sources.filesystem import FileSystem
from tests.compare import assert_same_rows, rows_of
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    prose,
    with_clashing_columns,
)
from tests.rows import make_df
from tests.stops import SimulatedCrash, stop_before_call

DEFINED_BY_SQL = [
    "benchmark_contamination",
    "quality_verdicts",
    "warc_round_trip",
    "jaccard_components",
]

CLEAN = {doc_id: prose(doc_id) for doc_id in range(100, 140)}

# The email address is synthetic.
FLAWED = {
    **dict(enumerate(EDGE_CASE_TEXTS)),
    20: "buy now " * 50,
    21: "mail a@b.example, SSN 123-45-6789",
    200: CLEAN[100],
    201: replace_words(CLEAN[101], 40),
    202: f"{prose(202)} {prose(1, 15)}",
}


def write_snapshot(spark, folder, rows):
    tables = {
        "documents": with_clashing_columns(documents(spark, rows)),
        "benchmark": make_df(
            spark,
            [(1, prose(1, 20)), (2, "two words"), (None, "one"), (3, None)],
            BENCHMARK_SCHEMA,
        ),
        "pages": make_df(
            spark,
            [(row[0], None, row[1]) for row in rows],
            "page_id bigint, url string, html string",
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def awkward_corpus(spark, tmp_path_factory):
    rows = [
        (doc_id, text, ["a", "b", "b", None][doc_id % 4])
        for doc_id, text in (CLEAN | FLAWED).items()
    ]
    return write_snapshot(spark, tmp_path_factory.mktemp("awkward_corpus"), rows)


@pytest.mark.parametrize("name", DEFINED_BY_SQL)
@pytest.mark.parametrize("snapshot", ["medium_snapshot", "awkward_corpus"])
def test_query_matches_reference_sql(spark, request, snapshot, name):
    data_dir = request.getfixturevalue(snapshot)
    table_columns = {
        "documents": "doc_id, text, lang",
        "benchmark": "item_id, text",
        "pages": "page_id, html",
    }
    with duckdb.connect() as connection:
        for table, columns in table_columns.items():
            connection.read_parquet(f"{data_dir}/{table}.parquet").select(
                columns
            ).create_view(table)
        expected = connection.sql(
            getattr(queries, f"{name.upper()}_SQL")
        ).to_arrow_table()

    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_only_base_spans_are_counted_and_hashed(spark, awkward_corpus):
    pii_df = queries.personal_data(spark, awkward_corpus).where("doc_id IN (0, 21)")

    assert rows_of(pii_df) == [
        (0, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        (
            21,
            1,
            0,
            0,
            0,
            hashlib.sha256(b"email:5:16").hexdigest(),
            "email:5:16,ssn:22:33",
        ),
    ]


def test_each_pipeline_stage_writes_expected_output(spark, awkward_corpus, tmp_path):
    result = rows_of(corpus_pipeline.run_pipeline(spark, awkward_corpus, str(tmp_path)))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert all(
        df.dtypes == spark.read.parquet(f"{awkward_corpus}/documents.parquet").dtypes
        for df in stage_dfs
    )
    assert (filtered, deduplicated, decontaminated) == (
        Counter([*CLEAN, 200, 201, 202]),
        Counter([*CLEAN, 202]),
        Counter([*CLEAN]),
    )
    assert mixed == {doc_id: 1 if doc_id % 4 in (1, 2) else 2 for doc_id in CLEAN}

    tokenizer = Tokenizer.from_str(TokenizerFile.load(queries.TOKENIZER).definition)
    offset = 0
    for row, doc_id in zip(result, sorted(mixed.elements()), strict=True):
        token_ids = [
            *tokenizer.encode(CLEAN[doc_id], add_special_tokens=False).ids,
            queries.END_ID,
        ]
        assert row == (
            doc_id,
            offset,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        offset += len(token_ids)
    assert list((tmp_path / "tokens").glob("*.arrows"))


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("quality_rules", [None, 1, 1, 2, 5]),
        ("near_duplicates", [1, 3, 4, 5]),
        ("decontamination", [1, 2, 3, 4, 5]),
        ("source_mix", [1, 1, 2, 2, 5]),
        ("token_files", [None, 1, 1, 2, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, awkward_corpus, name, expected_ids
):
    rows = [
        (1, prose(7)),
        (1, prose(7)),
        (2, prose(7)),
        (3, None),
        (4, ""),
        (None, prose(8)),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (5, prose(9, 60_000), None)])
    ).replace("en", None, "lang")
    stage = dict(corpus_pipeline.STAGES)[name]

    assert rows_of(stage(spark, docs, awkward_corpus).select("doc_id")) == [
        (doc_id,) for doc_id in expected_ids
    ]
    assert stage(spark, docs.limit(0), awkward_corpus).isEmpty()


def test_pipeline_completes_when_all_rows_are_filtered_out(spark, tmp_path):
    data_dir = write_snapshot(spark, tmp_path, [(1, None), (1, None), (None, prose(1))])

    assert corpus_pipeline.run_pipeline(spark, data_dir).isEmpty()


def test_resuming_after_crash_at_each_stage_matches_uninterrupted_run(
    spark, awkward_corpus, tmp_path
):
    for _ in corpus_pipeline.STAGES:
        with stop_before_call(FileSystem, "rename", 1), pytest.raises(SimulatedCrash):
            corpus_pipeline.run_pipeline(
                spark, awkward_corpus, str(tmp_path), resume=True
            )

    with stop_before_call(FileSystem, "rename", 1):
        resumed_df = corpus_pipeline.run_pipeline(
            spark, awkward_corpus, str(tmp_path), resume=True
        )

    assert_same_rows(resumed_df, corpus_pipeline.run_pipeline(spark, awkward_corpus))
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_pipeline(spark, awkward_corpus, str(tmp_path))
