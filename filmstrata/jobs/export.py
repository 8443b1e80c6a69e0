"""Export bronze to raw JSON files that can be re-ingested to produce the same records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from filmstrata.operators.joins import lookup_join
from filmstrata.schema import DAY, DECLARED_RECORD, KEY, RECORD
from filmstrata.sources.filesystem import FileSystem
from filmstrata.sources.landing import land_files
from filmstrata.sources.staging import TableChange, StagingArea

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

# Each day is hashed into buckets of about this many files. Buckets are numbered and written independently.
_FILES_PER_GROUP = 64


def export_raw(
    bronze: DataFrame,
    folder: str,
    records_per_file: int = 1000,
    record_schema: StructType = DECLARED_RECORD,
) -> None:
    """Export each bronze record to ``folder`` exactly once, with a single ingest date per file.

    Files are staged next to the folder, which is then swapped as a whole; its previous contents are backed up.
    NaN and infinite values are written as null because JSON cannot represent them.
    """
    fs = FileSystem(bronze.sparkSession, folder)
    staging = StagingArea(fs, folder)
    staging.finish_pending()
    change = TableChange(whole_folder=fs.exists(folder))
    land_files(
        _build_export_files(bronze, records_per_file, record_schema),
        staging.rows_folder(change),
    )
    staging.mark_complete(change)
    staging.finish_pending()


def parse_export_date(file_name: Column) -> Column:
    """Parse the ingest date from an exported file's name."""
    return F.split_part(file_name, F.lit("_"), F.lit(2)).try_cast("date")


def _build_export_files(
    bronze: DataFrame, records_per_file: int, record_schema: StructType
) -> DataFrame:
    bucket_counts = bronze.groupBy(DAY).agg(
        F.ceil(F.count("*") / (_FILES_PER_GROUP * records_per_file)).alias("lots")
    )
    records = lookup_join(bronze, bucket_counts, [DAY], "inner").select(
        DAY,
        KEY,
        F.pmod(F.xxhash64(KEY), F.col("lots")).alias("lot"),
        _serialize_record(F.col(RECORD), record_schema).alias("json"),
    )
    row_index = F.row_number().over(Window.partitionBy(DAY, "lot").orderBy(KEY)) - 1
    file_groups = records.withColumn(
        "number", F.floor(row_index / records_per_file)
    ).groupBy(DAY, "lot", "number")
    body = F.concat(
        F.lit(f'{{"{RECORD}": [\n'),
        F.array_join(F.collect_list("json"), ",\n"),
        F.lit("\n]}\n"),
    )
    file_name = F.format_string(
        "movie_%s_%d_%d.json", F.col(DAY).cast("string"), "lot", "number"
    )
    return file_groups.agg(body.cast("binary").alias("content")).withColumn(
        "file_name", file_name
    )


def _serialize_record(record: Column, record_schema: StructType) -> Column:
    def extract_field(field: StructField) -> Column:
        value = record[field.name.lower()]
        is_double = isinstance(field.dataType, DoubleType)
        return (
            F.when(F.abs(value) < float("inf"), value) if is_double else value
        ).alias(field.name)

    return F.when(record.isNull(), "null").otherwise(
        F.to_json(F.struct(*map(extract_field, record_schema)), _JSON_OPTIONS)
    )
