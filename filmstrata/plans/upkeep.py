"""Plans for bronze table maintenance: schema evolution, archiving, compaction and export."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from filmstrata.functions.records import flat_fields, is_record_not_null
from filmstrata.jobs.bronze import append_batch
from filmstrata.jobs.export import export_raw, parse_export_date
from filmstrata.jobs.upkeep import archive_old_rows, compact_by_key
from filmstrata.operators.nesting import unnest
from filmstrata.operators.slicing import choose_partition_count
from filmstrata.plans.snapshot import (
    DEFAULT_RUN_TIME,
    create_empty_lake,
    lake_with_copy,
    read_table,
)
from filmstrata.plans.sql_parts import (
    RAW_RECORDS,
    RECORD_ORDER,
    INGEST_METADATA_COLUMNS,
    flat_columns,
    json_field,
    utc_timestamp,
)
from filmstrata.schema import DAY, KEY, struct_of
from filmstrata.sources.landing import land_uploads
from filmstrata.sources.raw import parse_declared_records, read_raw
from filmstrata.sources.table import FILE_COLUMN

ADDED_FIELDS = struct_of(Rating=DoubleType(), Restored=BooleanType())

_SHOWN_SQL = f"""movie IS NOT NULL AS has_record, movie.id, movie.title, {utc_timestamp("ingesttime")} AS ingesttime, status,
       p_ingestdate"""


def bronze_schema_evolve(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Add two fields to the record schema, load the uploads with it and return both existing and new rows."""
    lake = lake_with_copy(spark, data_dir, "bronze_movies")
    land_uploads(read_table(spark, data_dir, "movie_files"), lake.raw_folder)
    lake.declare_fields(ADDED_FIELDS)
    append_batch(
        lake.bronze,
        read_raw(spark, lake.raw_folder, lake.declared_record),
        "uploads",
        run_time,
    )
    return unnest(spark.table(lake.bronze.name)).select(
        KEY,
        is_record_not_null().alias("has_record"),
        "id",
        "title",
        "rating",
        "restored",
        "status",
        "ingesttime",
        DAY,
    )


BRONZE_SCHEMA_EVOLVE_SQL = f"""
WITH {RAW_RECORDS},
widened AS (
    SELECT movie, {json_field("element", "Rating", DoubleType())} AS rating,
           CASE WHEN json_type(element -> 'Restored') = 'BOOLEAN' THEN (element -> 'Restored')::BOOL END AS restored,
           {INGEST_METADATA_COLUMNS}
    FROM raw_records
)
SELECT surrogatekey, movie IS NOT NULL AS has_record, movie.id, movie.title, NULL::DOUBLE AS rating,
       NULL::BOOLEAN AS restored, status, {utc_timestamp("ingesttime")} AS ingesttime, p_ingestdate
FROM bronze_movies
UNION ALL
SELECT (SELECT coalesce(max(surrogatekey), 0) FROM bronze_movies)
           + row_number() OVER (ORDER BY {RECORD_ORDER}, rating NULLS FIRST, restored NULLS FIRST),
       movie IS NOT NULL, movie.id, movie.title, rating, restored, status, ingesttime, p_ingestdate
FROM widened
"""


def bronze_archive(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 15)
) -> DataFrame:
    """Archive old bronze rows that are already in silver and return each row with the table that now stores it."""
    lake = lake_with_copy(spark, data_dir, "bronze_movies", "silver_movies")
    archive_old_rows(lake.bronze, lake.silver, lake.archive, cutoff)
    retained, archived = (
        table.read().withColumn("stored_in", F.lit(name))
        for name, table in (("bronze", lake.bronze), ("archive", lake.archive))
    )
    return _select_output_columns(retained, before=["stored_in"]).union(
        _select_output_columns(archived, before=["stored_in"])
    )


BRONZE_ARCHIVE_SQL = f"""
SELECT surrogatekey,
       CASE WHEN p_ingestdate < DATE '2024-02-15' AND status IN ('loaded', 'duplicated', 'non_duplicated')
                 AND surrogatekey IN (SELECT surrogatekey FROM silver_movies)
                 AND surrogatekey < max(surrogatekey) OVER () THEN 'archive' ELSE 'bronze' END AS stored_in,
       {_SHOWN_SQL}
FROM bronze_movies
"""


def bronze_compact(
    spark: SparkSession, data_dir: str, rows_per_file: int = 20_000
) -> DataFrame:
    """Compact bronze's per-run files into fewer files with disjoint key ranges and return each row's data file."""
    bronze = create_empty_lake(spark).bronze
    rows = read_table(spark, data_dir, "bronze_movies")
    bronze.overwrite(_repartition_by_ingest_run(rows), clustered=True)
    compact_by_key(bronze, rows_per_file)
    compacted = bronze.read_with_files().withColumn(
        "data_file", F.substring_index(FILE_COLUMN, "/", -2)
    )
    return _select_output_columns(compacted, after=["data_file"])


# File boundaries are unspecified, so this query omits data_file.
COMPACTED_ROWS_SQL = f"SELECT surrogatekey, {_SHOWN_SQL} FROM bronze_movies"


def bronze_to_raw_export(
    spark: SparkSession, data_dir: str, records_per_file: int = 1000
) -> DataFrame:
    """Export bronze to a raw folder, read it back and return the parsed records with their file names."""
    lake = create_empty_lake(spark)
    export_raw(
        read_table(spark, data_dir, "bronze_movies"), lake.raw_folder, records_per_file
    )
    records = unnest(parse_declared_records(lake.documents(), keep=["file_name"]))
    ingest_date = parse_export_date(F.col("file_name")).alias(DAY)
    return records.select(
        "file_name",
        ingest_date,
        is_record_not_null().alias("has_record"),
        *flat_fields(),
    )


_FINITE = {
    name: f"CASE WHEN isfinite(movie.{name}) THEN movie.{name} END"
    for name in ("budget", "price", "revenue")
}

# The assignment of records to files within an ingest date is unspecified, so this query omits file_name.
EXPORTED_RECORDS_SQL = f"""
SELECT p_ingestdate, movie IS NOT NULL AS has_record, {flat_columns(**_FINITE)} FROM bronze_movies
"""


def _repartition_by_ingest_run(rows: DataFrame) -> DataFrame:
    """Give each ingest run its own partitions so that a single write reproduces the file layout of many appends."""
    runs = rows.groupBy("ingesttime").count().toArrow()
    row_counts = runs["count"].to_numpy()
    task_counts = (
        row_counts * choose_partition_count(rows) // max(row_counts.sum(), 1) + 1
    )
    task_ranges = (
        runs.select(["ingesttime"])
        .append_column("_tasks", [task_counts])
        .append_column("_end", [task_counts.cumsum()])
    )
    joined = rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(task_ranges)), "ingesttime"
    )
    partition_id = F.col("_end") - 1 - F.pmod(F.xxhash64(KEY), F.col("_tasks"))
    return joined.repartitionById(
        max(int(task_counts.sum()), 1), partition_id.cast("int")
    )


def _select_output_columns(
    bronze: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
) -> DataFrame:
    lineage = ("ingesttime", "status", DAY)
    return unnest(bronze).select(
        KEY,
        *before,
        is_record_not_null().alias("has_record"),
        "id",
        "title",
        *lineage,
        *after,
    )
