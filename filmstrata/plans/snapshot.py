"""Helpers for reading snapshot tables and creating an isolated lake for each plan."""

import math
import uuid
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmstrata.lake import Lake
from filmstrata.operators.slicing import is_clustered
from filmstrata.schema import (
    BRONZE,
    DAY,
    DELIVERIES,
    GENRE_ENTRY,
    LANGUAGE_LOOKUP,
    SILVER,
    STATUS_REQUESTS,
    UPLOADS,
)
from filmstrata.session import run_concurrently, scratch_folder
from filmstrata.sources.catalog import register_table
from filmstrata.sources.filesystem import FileSystem
from filmstrata.sources.landing import land_uploads
from filmstrata.streaming.runner import stream_folder

TABLES = {
    "movie_files": UPLOADS,
    "movie_deliveries": DELIVERIES,
    "bronze_movies": BRONZE,
    "silver_movies": SILVER,
    "status_updates": STATUS_REQUESTS,
    "known_genres": GENRE_ENTRY,
    "known_languages": LANGUAGE_LOOKUP,
}

# Plans use a fixed row timestamp by default so that runs are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 3, 19, 6, tzinfo=timezone.utc)

# Default number of micro-batches when replaying a table as a stream.
DEFAULT_BATCHES = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(_table_path(data_dir, name))


def register_snapshot_table(
    spark: SparkSession, data_dir: str, source_name: str, registered_name: str
) -> None:
    """Register a snapshot table in the catalog as ``registered_name``, without copying its data."""
    location = FileSystem(spark, data_dir).qualified(_table_path(data_dir, source_name))
    register_table(spark, registered_name, location, TABLES[source_name])


def create_empty_lake(spark: SparkSession, own_database: bool = False) -> Lake:
    """Create a lake in the shared scratch folder, using the current database unless ``own_database`` is set."""
    return Lake(
        spark,
        scratch_folder(spark, "lake"),
        f"movies_{uuid.uuid4().hex}" if own_database else None,
    )


def create_lake_with_uploads(
    spark: SparkSession, data_dir: str, own_database: bool = False
) -> Lake:
    """Create a lake and write the snapshot's uploads to its raw folder."""
    lake = create_empty_lake(spark, own_database)
    land_uploads(read_table(spark, data_dir, "movie_files"), lake.raw_folder)
    return lake


def lake_with_copy(spark: SparkSession, data_dir: str, *names: str) -> Lake:
    """Create a lake containing a copy of ``bronze_movies``, ``silver_movies`` or both."""
    lake = create_empty_lake(spark)
    tables = {"bronze_movies": lake.bronze, "silver_movies": lake.silver}

    def copy_table(name: str) -> None:
        df = read_table(spark, data_dir, name)
        tables[name].overwrite(df, clustered=is_clustered(df, DAY))

    run_concurrently(spark, *(partial(copy_table, name) for name in names))
    return lake


def replay_table(
    lake: Lake, data_dir: str, name: str, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay all rows of a snapshot table, unchanged, as a stream of roughly ``num_batches`` micro-batches.

    Micro-batches consist of whole files, so a table with too few files is first copied and split into smaller ones.
    """
    df = read_table(lake.spark, data_dir, name)
    if len(df.inputFiles()) < max(num_batches, 2):
        data_dir = lake.folder("arriving")
        df.write.option(
            "maxRecordsPerFile", compute_batch_size(df.count(), num_batches)
        ).parquet(_table_path(data_dir, name))
        df = read_table(lake.spark, data_dir, name)
    files_per_batch = compute_batch_size(len(df.inputFiles()), num_batches)
    return stream_folder(
        lake.spark, _table_path(data_dir, name), TABLES[name], files_per_batch
    )


def compute_batch_size(total: int, num_batches: int) -> int:
    """Return the batch size (at least 1) needed to fit ``total`` items into ``num_batches`` batches."""
    return max(1, math.ceil(total / num_batches))


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
