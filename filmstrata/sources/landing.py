"""Land uploads in the raw folder as byte-for-byte copies written by the executors."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.operators.slicing import coalesce_small_files
from filmstrata.sources.filesystem import FileSystem

# Each file takes three sequential storage calls, so task duration scales with file count.
_MIN_FILES_PER_TASK = 100
_MAX_FILES_PER_TASK = 2_000


def raw_file_name(file_id: Column) -> Column:
    """Return the file name of an upload in the raw folder."""
    return F.concat(F.lit("movie_"), file_id.cast("string"), F.lit(".json"))


def raw_file_id(file_name: Column) -> Column:
    """Extract the file id from a name built by ``raw_file_name``, or return null if the name does not match."""
    return F.regexp_extract(file_name, r"^movie_(-?\d+)\.json$", 1).try_cast("bigint")


def path_basename(path: Column) -> Column:
    """Return the last component of a path. Unlike ``_metadata.file_name``, it is not percent-encoded."""
    return F.substring_index(path, "/", -1)


def read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file in a folder as a row of ``path``, ``modificationTime``, ``length`` and ``content``."""
    return coalesce_small_files(spark.read.format("binaryFile").load(folder))


def land_uploads(uploads: DataFrame, raw_folder: str) -> int:
    """Write uploads (``file_id``, ``body``) to the raw folder and return the upload count."""
    name = raw_file_name(F.col("file_id")).alias("file_name")
    return land_files(
        rebalance_files(
            uploads.select(name, F.col("body").cast("binary").alias("content"))
        ),
        raw_folder,
    )


def land_folder(
    spark: SparkSession, upload_folder: str, raw_folder: str, prefix: str = ""
) -> int:
    """Copy a folder's files to the raw folder, prepending ``prefix`` to their names. Spark skips empty files."""
    files = read_binary_files(spark, upload_folder)
    name = F.concat(F.lit(prefix), path_basename(F.col("path")))
    return land_files(
        rebalance_files(files.select(name.alias("file_name"), "content")), raw_folder
    )


def land_files(files: DataFrame, raw_folder: str) -> int:
    """Write one file per (``file_name``, ``content``) row and return the number of input rows.

    Spark's writers cannot set a file name or omit the trailing newline, so tasks write through
    PyArrow. Each file is staged next to the raw folder and then renamed into it, so failures and
    retries never leave partial or duplicate files there. An existing file with the same name but
    different content is archived in ``<raw_folder>.replaced``.
    """
    hadoop_fs = FileSystem(files.sparkSession, raw_folder)
    location = hadoop_fs.qualified(raw_folder)
    for suffix in ("", ".incoming", ".replaced"):
        hadoop_fs.make_folder(location + suffix)
    arrow_fs, folder = hadoop_fs.for_tasks(location)

    def write_file(name: str, content: bytes) -> None:
        if not name or "/" in name or name.startswith((".", "_")):
            raise ValueError(f"{name!r} cannot be the name of a raw file")
        target = f"{folder}/{name}"
        attempt_id = uuid.uuid4().hex
        if arrow_fs.get_file_info(target).is_file:
            with arrow_fs.open_input_stream(target, compression=None) as stream:
                if stream.read() == content:
                    return
            arrow_fs.move(target, f"{folder}.replaced/{name}.{attempt_id}")
        with arrow_fs.open_output_stream(
            f"{folder}.incoming/{attempt_id}", compression=None
        ) as stream:
            stream.write(content)
        arrow_fs.move(f"{folder}.incoming/{attempt_id}", target)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                write_file(name.as_py(), content.as_py())
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    batch_counts = files.select("file_name", "content").mapInArrow(
        write_batches, "files bigint"
    )
    return batch_counts.agg(F.sum("files")).first()[0] or 0


def rebalance_files(files: DataFrame) -> DataFrame:
    """Repartition by file name if any partition far exceeds the target file count. The check reads no file content."""
    partition_counts = files.groupBy(F.spark_partition_id()).count()
    total_files, max_per_task = (
        value or 0
        for value in partition_counts.agg(F.sum("count"), F.max("count")).first()
    )
    files_per_core = total_files // files.sparkSession.sparkContext.defaultParallelism
    target_count = min(max(files_per_core, _MIN_FILES_PER_TASK), _MAX_FILES_PER_TASK)
    return (
        files.repartition(total_files // target_count, "file_name")
        if max_per_task > 2 * target_count
        else files
    )
