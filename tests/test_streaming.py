"""Tests for streaming recovery: crashes between writes, batch replay and restarts with new input."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from filmstrata.jobs.bronze import append_batch
from filmstrata.schema import BRONZE, DAY, DELIVERIES, STATUS_REQUESTS, UPLOADS
from filmstrata.sources.landing import land_uploads
from filmstrata.sources.raw import stream_documents
from filmstrata.sources.table import StoredTable
from filmstrata.streaming import duplicates
from filmstrata.streaming.deliveries import (
    genre_usage,
    write_streaming_aggregate,
    quality_per_period,
)
from filmstrata.streaming.duplicates import MARKS, mark_arriving_rows
from filmstrata.streaming.loads import load_arriving_files, load_arriving_rows
from filmstrata.streaming.runner import stream_folder
from filmstrata.streaming.status import STATUS_LOG, merge_arriving_requests
from tests.compare import assert_same_rows, rows_of
from tests.rows import (
    arrow_table,
    feb_timestamp,
    bronze_row,
    data_files,
    delivery,
    document,
    make_df,
    genres,
    movie,
    status_request,
    upload,
)
from tests.stops import stop_before_call


class FileStreamSource:
    """A Parquet streaming source in which each added file becomes one micro-batch."""

    def __init__(self, lake, schema):
        self.folder = Path(lake.folder("feed"))
        self.schema = schema
        self.numbers = count()
        self.folder.mkdir(parents=True)
        self.stream = stream_folder(
            lake.spark, str(self.folder), schema, files_per_batch=1
        )

    def add(self, *rows):
        path = self.folder / f"{next(self.numbers)}.parquet"
        pq.write_table(arrow_table(list(rows), self.schema), path)
        return path


@pytest.fixture
def checkpoint(lake):
    return lake.folder("checkpoint")


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_files_load_exactly_once_with_contiguous_surrogate_keys(
    spark, lake, checkpoint
):
    def land_file(file_id, *movie_ids):
        body = document(*({"Id": movie_id} for movie_id in movie_ids))
        land_uploads(make_df(spark, [upload(file_id, body)], UPLOADS), lake.raw_folder)

    def run_stream():
        load_arriving_files(
            stream_documents(spark, lake.raw_folder, 1), lake.bronze, checkpoint
        )

    land_file(1, 10, 10)
    run_stream()
    delete_last_commit(checkpoint)
    append_batch(
        lake.bronze,
        make_df(spark, [bronze_row(0, movie(20))], BRONZE).select("movie"),
        "by_hand",
    )
    land_file(2, 30)
    with pytest.raises(StreamingQueryException), stop_before_call(
        StoredTable, "_change", 0
    ):
        run_stream()
    run_stream()
    land_file(3, 40)
    os.utime(Path(lake.raw_folder, "movie_3.json"), (0, feb_timestamp(1).timestamp()))
    run_stream()

    bronze_df = spark.table(lake.bronze.name).select("surrogatekey", "movie.id")
    assert rows_of(bronze_df) == [(1, 10), (2, 10), (3, 20), (4, 30), (5, 40)]


def test_stream_with_new_checkpoint_is_not_treated_as_replay(lake):
    source = FileStreamSource(lake, BRONZE)
    quarantine = lake.table("rejected", BRONZE)
    source.add(bronze_row(1, movie()))

    for checkpoint_name in ("one", "other"):
        load_arriving_rows(
            source.stream, lake.silver, quarantine, lake.folder(checkpoint_name)
        )

    assert lake.silver.read().count() == 2


def test_crash_between_silver_and_quarantine_writes_does_not_drop_or_duplicate_rows(
    lake, checkpoint
):
    source = FileStreamSource(lake, BRONZE)
    quarantine = lake.table("rejected", BRONZE)
    source.add(
        bronze_row(1, movie(runtime=-4)),
        bronze_row(2, None),
        bronze_row(3, movie(), "loaded"),
    )

    with pytest.raises(StreamingQueryException), stop_before_call(
        StoredTable, "_change", 1
    ):
        load_arriving_rows(source.stream, lake.silver, quarantine, checkpoint)
    assert lake.silver.read().count() + quarantine.read().count() == 1
    source.add(bronze_row(4, movie(runtime=-4, budget=None)))
    load_arriving_rows(source.stream, lake.silver, quarantine, checkpoint)

    assert rows_of(lake.silver.read().select("surrogatekey", "runtime")) == [(1, 4)]
    assert rows_of(quarantine.read().select("surrogatekey", "movie.runtime")) == [
        (2, None),
        (4, -4),
    ]


def test_duplicate_flags_are_correct_after_each_batch(lake, checkpoint, either_join):
    source = FileStreamSource(lake, BRONZE)
    flags_table = lake.table("marks", MARKS, DAY)

    def process_batch(*rows):
        source.add(*rows)
        mark_arriving_rows(source.stream, flags_table, checkpoint)
        return rows_of(flags_table.read().select("surrogatekey", "status", "first_key"))

    first_batch = [
        bronze_row(5, movie(1)),
        bronze_row(6, movie(2)),
        bronze_row(7, None, "loaded"),
    ]
    unchanged_flags = [(6, "non_duplicated", 6), (7, "loaded", None)]
    assert process_batch(*first_batch) == [(5, "non_duplicated", 5), *unchanged_flags]
    delete_last_commit(checkpoint)
    assert process_batch(
        *first_batch[1:], *first_batch[1:], bronze_row(8, movie(1), day=2)
    ) == [
        (5, "duplicated", 5),
        *unchanged_flags,
        (8, "duplicated", 5),
    ]
    assert process_batch(first_batch[0])[0] == (5, "duplicated", 5)
    assert process_batch(bronze_row(2, movie(1), day=3)) == [
        (2, "duplicated", 2),
        (5, "duplicated", 2),
        *unchanged_flags,
        (8, "duplicated", 2),
    ]


def test_batch_reprocesses_only_affected_duplicate_flags(
    lake, checkpoint, no_broadcast, monkeypatch
):
    source = FileStreamSource(lake, BRONZE)
    flags_table = lake.table("marks", MARKS, DAY)
    prefilter = duplicates.sieve
    row_counts = []

    def prefilter_spy(df, keys_df):
        row_counts.append(prefilter(df, keys_df).count())
        return prefilter(df, keys_df)

    source.add(
        *(
            bronze_row(key, movie(min(key, 1_000)), day=1 + key % 4)
            for key in range(2_000)
        )
    )
    mark_arriving_rows(source.stream, flags_table, checkpoint)
    files_before = data_files(flags_table.path)
    monkeypatch.setattr(duplicates, "sieve", prefilter_spy)
    source.add(
        bronze_row(2_000, movie(7)),
        bronze_row(2_001, movie(1_000)),
        bronze_row(2_002, movie(-1)),
    )
    mark_arriving_rows(source.stream, flags_table, checkpoint)

    assert 0 < sum(row_counts) < 100
    assert len(files_before - data_files(flags_table.path)) == 1
    assert rows_of(
        flags_table.read().where("status = 'duplicated'").groupBy("first_key").count()
    ) == [(7, 2), (1_000, 1_001)]


def test_late_request_does_not_overwrite_newer_status(spark, lake, checkpoint):
    lake.bronze.overwrite(
        make_df(
            spark, [bronze_row(key, movie(key), day=key) for key in (1, 2, 3)], BRONZE
        )
    )
    source = FileStreamSource(lake, STATUS_REQUESTS)
    status_log = lake.table("log", STATUS_LOG)

    source.add(
        status_request(1, 1, "quarantined", day=5),
        status_request(2, 2, "quarantined", day=5),
        status_request(3, 99, "loaded"),
    )
    with pytest.raises(StreamingQueryException), stop_before_call(
        StoredTable, "_change", 1
    ):
        merge_arriving_requests(source.stream, lake.bronze, status_log, checkpoint)
    source.add(
        status_request(4, 1, "duplicated", day=4),
        status_request(5, 2, "duplicated", day=5),
        status_request(6, 3, "Loaded"),
    )
    merge_arriving_requests(source.stream, lake.bronze, status_log, checkpoint)

    statuses_df = lake.bronze.read().select("surrogatekey", "status")
    assert rows_of(statuses_df) == [(1, "quarantined"), (2, "duplicated"), (3, "new")]


def test_stream_uses_requested_state_partitions_and_preserves_session_config(
    spark, lake, checkpoint
):
    source = FileStreamSource(lake, DELIVERIES)
    original_conf = spark.conf.getAll
    source.add(delivery(1, feb_timestamp(20), [movie()]))

    write_streaming_aggregate(
        genre_usage(source.stream),
        lake.folder("totals"),
        checkpoint,
        state_partitions=2,
    )

    assert sorted(
        path.name for path in Path(checkpoint, "state", "0").glob("[0-9]*")
    ) == ["0", "1"]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("totals", [genre_usage, quality_per_period])
def test_streaming_aggregates_match_batch_aggregates(spark, lake, checkpoint, totals):
    drama = movie(1, runtime=-1, genres=genres((1, "Drama"), (1, "Drama"), (2, "")))
    first_batch = [
        delivery(1, feb_timestamp(20), [drama, None]),
        delivery(2, feb_timestamp(20, 6), None),
    ]
    late_batch = [first_batch[0], delivery(3, feb_timestamp(1), [drama])]
    source = FileStreamSource(lake, DELIVERIES)

    for batch, cumulative_rows in [
        (first_batch, first_batch),
        (late_batch, first_batch + late_batch[1:]),
    ]:
        source.add(*batch)
        table = write_streaming_aggregate(
            totals(source.stream), lake.folder("totals"), checkpoint
        )
        assert_same_rows(
            table.read(), totals(make_df(spark, cumulative_rows, DELIVERIES))
        )
        delete_last_commit(checkpoint)
