"""Load the bronze table, assign its surrogate keys and register it in the catalog."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from filmstrata.functions.records import flat_fields, is_record_not_null
from filmstrata.jobs.bronze import (
    append_batch,
    backfill_by_day,
    load_tagged,
    build_key_mapping,
)
from filmstrata.operators.lineage import filter_by_status
from filmstrata.operators.nesting import explode_list, unnest
from filmstrata.plans.snapshot import (
    DEFAULT_RUN_TIME,
    create_empty_lake,
    lake_with_copy,
    create_lake_with_uploads,
    read_table,
    register_snapshot_table,
)
from filmstrata.plans.sql_parts import (
    DELIVERED_RECORDS,
    RAW_ELEMENTS,
    RAW_RECORDS,
    RECORD_ORDER,
    INGEST_METADATA_COLUMNS,
    flat_columns,
    json_field,
    utc_timestamp,
)
from filmstrata.reports.quality import status_counts
from filmstrata.schema import DAY, KEY, NEW, RECORD
from filmstrata.sources.inference import stored_number, stored_text
from filmstrata.sources.raw import read_raw

_LINEAGE = ("ingesttime", "status", DAY)


def raw_to_bronze(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load uploads into a new bronze table with the declared schema, keyed in record order, and return it flattened."""
    lake = create_lake_with_uploads(spark, data_dir)
    append_batch(lake.bronze, read_raw(spark, lake.raw_folder), "uploads", run_time)
    return _flatten_bronze(lake.bronze.read())


RAW_TO_BRONZE_SQL = f"""
WITH {RAW_RECORDS}
SELECT row_number() OVER (ORDER BY {RECORD_ORDER}) AS surrogatekey, movie IS NOT NULL AS has_record,
       {flat_columns()}, {INGEST_METADATA_COLUMNS}
FROM raw_records
"""


def raw_to_bronze_tagged(
    spark: SparkSession,
    data_dir: str,
    source_tag: str = "movie_upload",
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load uploads with an inferred schema and a source tag, and return title, created date, rating and lineage."""
    lake = create_lake_with_uploads(spark, data_dir)
    bronze, names = load_tagged(lake, lake.documents(), source_tag, "uploads", run_time)

    def extract_field(
        key: str, reader: Callable[[Column, StructField], Column]
    ) -> Column:
        return (
            reader(F.col(RECORD), bronze.schema[RECORD].dataType[names[key]])
            if key in names
            else F.lit(None)
        )

    return bronze.read().select(
        "resource",
        F.col(RECORD).isNotNull().alias("has_record"),
        extract_field("Title", stored_text).cast("string").alias("title"),
        extract_field("CreatedDate", stored_text).cast("string").alias("createddate"),
        extract_field("Rating", stored_number).cast("double").alias("rating"),
        *_LINEAGE,
    )


RAW_TO_BRONZE_TAGGED_SQL = f"""
WITH {RAW_ELEMENTS}
SELECT 'movie_upload' AS resource, element IS NOT NULL AS has_record, element ->> 'Title' AS title,
       element ->> 'CreatedDate' AS createddate, {json_field("element", "Rating", DoubleType())} AS rating, {INGEST_METADATA_COLUMNS}
FROM raw_elements
"""


def bronze_append_batch(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Append deliveries to bronze with surrogate keys after the current maximum, and return the appended rows."""
    lake = lake_with_copy(spark, data_dir, "bronze_movies")
    records = explode_list(read_table(spark, data_dir, "movie_deliveries"))
    batch = append_batch(lake.bronze, records, "deliveries", run_time)
    return _flatten_bronze(lake.bronze.read().where(batch.holds_row()))


BRONZE_APPEND_BATCH_SQL = f"""
SELECT (SELECT coalesce(max(surrogatekey), 0) FROM bronze_movies)
           + row_number() OVER (ORDER BY {RECORD_ORDER}) AS surrogatekey,
       movie IS NOT NULL AS has_record, {flat_columns()}, {INGEST_METADATA_COLUMNS}
FROM (SELECT unnest(movie) AS movie FROM movie_deliveries)
"""


def bronze_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty bronze table from historical deliveries, as if they had been loaded in daily batches."""
    bronze = create_empty_lake(spark).bronze
    backfill_by_day(bronze, read_table(spark, data_dir, "movie_deliveries"))
    return _flatten_bronze(bronze.read()).select(
        KEY, "has_record", "id", "title", "updateddate", *_LINEAGE
    )


BRONZE_BACKFILL_BY_DAY_SQL = f"""
WITH {DELIVERED_RECORDS},
days AS (
    SELECT {utc_timestamp("sent_at")}::DATE AS p_ingestdate, max({utc_timestamp("sent_at")}) AS ingesttime FROM deliveries GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY p_ingestdate, {RECORD_ORDER}) AS surrogatekey, movie IS NOT NULL AS has_record,
       movie.id, movie.title, {utc_timestamp("movie.updateddate")} AS updateddate, ingesttime, 'new' AS status, p_ingestdate
FROM delivered JOIN days ON {utc_timestamp("sent_at")}::DATE = p_ingestdate
"""


def bronze_renumber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each bronze surrogate key to a new gapless key assigned in record order."""
    return build_key_mapping(read_table(spark, data_dir, "bronze_movies"))


BRONZE_RENUMBER_SQL = f"""
SELECT surrogatekey AS old_key, row_number() OVER (ORDER BY {RECORD_ORDER}, surrogatekey) AS new_key
FROM bronze_movies
"""


def registered_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite and then append to bronze, registering it after each write, and count its rows via the catalog."""
    lake = create_empty_lake(spark, own_database=True)
    lake.create_database()
    bronze_df = read_table(spark, data_dir, "bronze_movies")
    lake.bronze.overwrite(bronze_df.where(F.col("status") != NEW))
    lake.bronze.register()
    lake.bronze.append(filter_by_status(bronze_df, NEW))
    lake.bronze.register()
    return status_counts(spark.table(lake.bronze.name))


REGISTERED_PARTITION_COUNTS_SQL = """
SELECT p_ingestdate, status, count(*) AS row_count, count(*) FILTER (movie IS NULL) AS null_records,
       min(surrogatekey) AS first_key, max(surrogatekey) AS last_key
FROM bronze_movies
GROUP BY ALL
"""


def bronze_pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze by table name and return the flattened rows that are pending for the next load."""
    register_snapshot_table(spark, data_dir, "bronze_movies", "movie_bronze")
    return _flatten_bronze(filter_by_status(spark.table("movie_bronze"), NEW))


BRONZE_PENDING_ROWS_SQL = f"""
SELECT surrogatekey, movie IS NOT NULL AS has_record, {flat_columns()},
       {utc_timestamp("ingesttime")} AS ingesttime, status, p_ingestdate
FROM bronze_movies
WHERE status = 'new'
"""


def _flatten_bronze(bronze: DataFrame) -> DataFrame:
    return unnest(bronze).select(
        KEY, is_record_not_null().alias("has_record"), *flat_fields(), *_LINEAGE
    )
