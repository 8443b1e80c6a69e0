"""Tests for the CLI. All texts and the email address are synthetic."""

import os
import re

import pytest

from filmstrata.llm.__main__ import COMMANDS, main
from filmstrata.llm.mapped import MemoryMappedCorpus
from tests.compare import rows_of
from tests.llm.samples import BENCHMARK_SCHEMA, documents, replace_words, prose
from tests.rows import make_df


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


@pytest.fixture
def stored(tmp_path):
    def write_parquet(df, name):
        df.write.parquet(str(tmp_path / name))
        return tmp_path / name

    return write_parquet


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])

    assert COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out


def test_cleaning_commands_can_be_chained(spark, run, stored, tmp_path):
    bodies = [
        prose(0),
        prose(1),
        f"{prose(2)} mail a@b.example",
        replace_words(prose(0), 40),
        prose(9),
        "?",
    ]
    docs = documents(spark, [f"{body}\nPage {i} of 9" for i, body in enumerate(bodies)])
    extra_args = {
        "drop-contaminated": [
            stored(make_df(spark, [(1, prose(9, 15))], BENCHMARK_SCHEMA), "benchmark")
        ]
    }

    table_path = stored(docs, "docs")
    for command in (
        "redact",
        "drop-boilerplate",
        "drop-contaminated",
        "drop-near-copies",
        "filter-quality",
    ):
        run(command, table_path, *extra_args.get(command, []), tmp_path / command)
        table_path = tmp_path / command

    cleaned_df = spark.read.parquet(str(table_path))
    assert cleaned_df.dtypes == docs.dtypes
    assert rows_of(cleaned_df.select("doc_id", "text")) == [
        (0, prose(0)),
        (1, prose(1)),
        (2, f"{prose(2)} mail <EMAIL>"),
    ]


def test_written_tokens_match_reported_count_for_mix(
    spark, run, stored, tmp_path, capsys
):
    docs_path = stored(
        documents(
            spark, [(1, prose(1), "books"), (2, prose(2), None), (3, prose(3), "web")]
        ),
        "docs",
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    run(
        "mix", docs_path, tmp_path / "mix", "books=3", "=1", "--budget", 0.5, "--blocks"
    )
    run("count-tokens", tmp_path / "mix", tokenizer_path, "--limits", 16)
    run(
        "write-tokens",
        tmp_path / "mix",
        tokenizer_path,
        1,
        tmp_path / "tokens",
        "--sequence-length",
        32,
    )

    n_docs, n_tokens = map(int, re.findall(r"\d+", capsys.readouterr().out)[:2])
    assert rows_of(spark.read.parquet(str(tmp_path / "mix")).select("n_words")) == [
        (30,),
        (90,),
    ]
    assert (
        sum(mask.true_count for _, mask in MemoryMappedCorpus(str(tmp_path / "tokens")))
        == n_tokens + n_docs
    )


def test_score_quality_scores_every_document(spark, run, stored, tmp_path):
    labels_path = stored(make_df(spark, [], "doc_id bigint, quality int"), "labels")

    run(
        "score-quality",
        stored(documents(spark, ["a", None]), "docs"),
        labels_path,
        tmp_path / "scores",
    )

    assert rows_of(
        spark.read.parquet(str(tmp_path / "scores")).select("doc_id", "score")
    ) == [(0, 0.5), (1, 0.5)]


def test_archive_and_restore_pages_round_trip(spark, run, stored, tmp_path):
    rows = [(1, "u", "a" * 100), (2, "v", "a" * 100), (3, "w", "b")]
    pages = make_df(spark, rows, "page_id bigint, url string, html string")

    run("archive-pages", stored(pages, "pages"), tmp_path / "archives")
    run("restore-pages", tmp_path / "archives", tmp_path / "restored")
    (tmp_path / "archives" / "damaged.warc.gz").write_bytes(b"not gzip")
    run("read-records", tmp_path / "archives", tmp_path / "records", "--lenient")

    assert (
        rows_of(spark.read.parquet(str(tmp_path / "restored")).select(pages.columns))
        == rows
    )
    validity_df = spark.read.parquet(str(tmp_path / "records")).selectExpr(
        "fault IS NULL"
    )
    assert rows_of(validity_df) == [(False,), (True,), (True,), (True,)]
