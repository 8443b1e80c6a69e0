"""Batch and streaming readers that parse a folder of multi-line JSON files into one row per record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmstrata.functions.documents import (
    coerce_to_json_object,
    parse_json_lenient,
    extract_json_records,
    cast_record,
)
from filmstrata.operators.nesting import explode_list
from filmstrata.schema import DECLARED_RECORD, RECORD
from filmstrata.sources.inference import (
    infer_record_type,
    inferred_record,
    stored_names,
)
from filmstrata.sources.landing import (
    path_basename,
    raw_file_id,
    raw_file_name,
    read_binary_files,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_documents(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Read each non-empty file as a row of ``file_id``, ``file_name``, ``uploaded_at`` (its mtime) and ``body``."""
    return _as_documents(read_binary_files(spark, raw_folder))


def uploads_to_documents(uploads_df: DataFrame) -> DataFrame:
    """Convert uploads to the ``read_documents`` schema, so they can be inspected without landing them as files."""
    return uploads_df.select(
        "file_id",
        raw_file_name(F.col("file_id")).alias("file_name"),
        "uploaded_at",
        "body",
    )


def stream_documents(
    spark: SparkSession, raw_folder: str, files_per_batch: int
) -> DataFrame:
    """Return the streaming equivalent of ``read_documents``, which emits each file once."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _as_documents(
        reader.load(raw_folder, **file_stream_options(files_per_batch))
    )


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file stream options. By default Spark would skip files a week older than the newest one."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def extract_raw_records(
    documents_df: DataFrame, keep: Sequence[str] = (), root_key: str = RECORD
) -> DataFrame:
    """Explode the record array into rows of the ``keep`` columns, a 1-based ``record_pos`` and the JSON ``text``.

    Null elements have a null ``text``. Documents that are invalid or lack the array produce no rows.
    """
    exploded_df = explode_list(
        documents_df,
        extract_json_records(F.col("body"), root_key),
        "text",
        keep,
        position="record_pos",
    )
    return exploded_df.withColumn("text", coerce_to_json_object(F.col("text")))


def with_typed_record(
    records_df: DataFrame, declared: StructType = DECLARED_RECORD, alias: str = RECORD
) -> DataFrame:
    """Add a struct of the declared fields, with lowercase names, to the output of ``extract_raw_records``.

    JSON keys are case-sensitive. Values that are missing or do not match their declared type become null.
    """
    parsed_df = records_df.withColumn(
        alias, parse_json_lenient(F.col("text"), declared)
    )
    return parsed_df.withColumn(alias, cast_record(F.col(alias), declared))


def parse_declared_records(
    documents_df: DataFrame,
    keep: Sequence[str] = (),
    declared: StructType = DECLARED_RECORD,
    root_key: str = RECORD,
) -> DataFrame:
    """Parse each record into a row of the ``keep`` columns, ``record_pos`` and a typed struct named ``root_key``."""
    return with_typed_record(
        extract_raw_records(documents_df, keep, root_key), declared, root_key
    ).drop("text")


def parse_inferred_records(
    documents_df: DataFrame, root_key: str = RECORD
) -> tuple[DataFrame, dict[str, str]]:
    """Return the records as a struct column named ``root_key``, and a mapping from JSON key to field name.

    The schema is the union of all records' fields, so inferring it requires a full scan of the documents.
    """
    raw_records_df = extract_raw_records(documents_df, root_key=root_key)
    record_type = infer_record_type(raw_records_df)
    return raw_records_df.select(
        inferred_record(F.col("text"), record_type).alias(root_key)
    ), stored_names(record_type)


def read_raw(
    spark: SparkSession,
    raw_folder: str,
    declared: StructType | None = DECLARED_RECORD,
    root_key: str = RECORD,
) -> DataFrame:
    """Read all records in a raw folder into a single struct column, skipping malformed files.

    With ``declared=None`` the schema is inferred. Records are rebalanced across partitions regardless
    of file sizes, so a downstream sort can sample them without parsing every file a second time.
    """
    documents_df = read_documents(spark, raw_folder)
    if declared is None:
        records_df, _ = parse_inferred_records(documents_df, root_key)
    else:
        records_df = parse_declared_records(documents_df, (), declared, root_key)
    return records_df.select(root_key).hint("rebalance")


def _as_documents(files_df: DataFrame) -> DataFrame:
    file_name = path_basename(F.col("path"))
    return files_df.select(
        raw_file_id(file_name).alias("file_id"),
        file_name.alias("file_name"),
        F.col("modificationTime").alias("uploaded_at"),
        F.col("content").cast("string").alias("body"),
    )
