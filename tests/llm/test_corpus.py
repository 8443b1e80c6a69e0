"""Tests for the helpers shared by all operators."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from filmstrata.llm import tasks
from filmstrata.llm.corpus import (
    join_annotations,
    deduplicate_by_key,
    only_ids,
    without_ids,
)
from filmstrata.llm.tasks import (
    TaskFolder,
    limit_batch_size,
    get_part_file_name,
    ship_library,
)
from filmstrata.llm.words import split_batch, split_words
from tests.compare import rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_clashing_columns, words


def test_spark_and_arrow_split_words_identically(spark):
    spark_words = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", split_words(F.col("text"))
    )
    arrow_words = split_batch(pa.array(["sliced away", *EDGE_CASE_TEXTS])[1:])

    assert [list(tokens) for _, tokens in rows_of(spark_words)] == list(
        map(words, EDGE_CASE_TEXTS)
    )
    assert arrow_words.counts.tolist() == [len(words(text)) for text in EDGE_CASE_TEXTS]
    assert arrow_words.vocabulary.take(arrow_words.codes).cast(
        "string"
    ).to_pylist() == sum(map(words, EDGE_CASE_TEXTS), [])


def test_deduplicate_drops_null_ids_and_keeps_max_text_per_id(spark):
    docs = with_clashing_columns(
        documents(
            spark, [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d")]
        )
    )

    deduplicated_df = deduplicate_by_key(docs)

    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df.select("doc_id", "text", "row")) == [
        (1, "b", "extra"),
        (2, "c", "extra"),
    ]


@pytest.mark.parametrize(
    "limit", ["10m", "20k", "-1"], ids=["broadcast", "bitmaps", "shuffle"]
)
def test_annotations_and_id_filters_work_with_every_join_strategy(
    spark, setting, limit
):
    docs = with_clashing_columns(spark.range(-5, 4_000).toDF("doc_id"))
    annotations = spark.range(-4, 5_000, 2).selectExpr("id AS doc_id", "id + 1 AS note")

    with setting("spark.sql.autoBroadcastJoinThreshold", limit):
        joined = rows_of(join_annotations(docs.select("doc_id"), annotations))
        matched, unmatched = (
            rows_of(fn(docs, annotations).select("doc_id", "_bucket"))
            for fn in (only_ids, without_ids)
        )

    assert joined == [
        (doc_id, None if doc_id % 2 else doc_id + 1) for doc_id in range(-5, 4_000)
    ]
    assert matched == [(doc_id, "extra") for doc_id in range(-4, 4_000, 2)]
    assert unmatched == [(doc_id, "extra") for doc_id in range(-5, 4_000, 2)]


def test_limit_batch_size_never_splits_a_text(monkeypatch):
    monkeypatch.setattr(tasks, "_BATCH_BYTES", 10)
    texts = ["abc", None, "x" * 50, "", "defg", "hijkl", "mnop"]
    batch = pa.record_batch({"text": texts})

    chunks = [
        chunk["text"].to_pylist() for chunk in limit_batch_size([batch, batch[:0]])
    ]

    assert sum(chunks, []) == texts
    assert len(chunks) > 2 and all(chunks)


def test_task_failure_during_write_commits_only_retry_output(spark, tmp_path):
    ship_library(spark)
    output_dir = TaskFolder.new(spark, str(tmp_path / "new folder"))

    def write_partition(batches):
        with output_dir.create(get_part_file_name(".txt")) as stream:
            stream.write(b"first half, ")
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")
            stream.write(b"second half")
        yield from batches

    spark.range(0, 2, 1, 2).mapInArrow(write_partition, "id bigint").collect()

    visible_files = {
        path.name: path.read_text() for path in (tmp_path / "new folder").glob("[!.]*")
    }
    assert visible_files == dict.fromkeys(
        ["part-00000000.txt", "part-00000001.txt"], "first half, second half"
    )
    with pytest.raises(FileExistsError):
        TaskFolder.new(spark, str(tmp_path / "new folder"))
