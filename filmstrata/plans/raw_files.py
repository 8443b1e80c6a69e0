"""Plans for landing and validating uploaded files before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.functions.records import flat_fields
from filmstrata.jobs.uploads import FILE_QUARANTINE_SCHEMA, quarantine_bad_files
from filmstrata.operators.nesting import unnest
from filmstrata.plans.snapshot import (
    create_empty_lake,
    create_lake_with_uploads,
    read_table,
)
from filmstrata.plans.sql_parts import RAW_ELEMENTS, RAW_RECORDS, utc_timestamp
from filmstrata.reports.raw_files import (
    observed_schema,
    raw_inventory,
    detect_schema_drift,
)
from filmstrata.schema import DECLARED_RECORD
from filmstrata.sources.raw import uploads_to_documents
from filmstrata.sources.salvage import recover_truncated_records


def land_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all uploads to a raw folder and list the files, mapping duplicates to their first upload."""
    lake = create_lake_with_uploads(spark, data_dir)
    return raw_inventory(lake.raw_folder, read_table(spark, data_dir, "movie_files"))


LAND_UPLOADED_FILES_SQL = """
SELECT file_id, 'movie_' || file_id || '.json' AS file_name, strlen(body) AS size_bytes, sha256(body) AS sha256,
       first_value(file_id) OVER (PARTITION BY body ORDER BY uploaded_at, file_id) AS first_file_id
FROM movie_files
"""


def raw_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every upload and quarantine files that would silently load no records."""
    quarantine = create_empty_lake(spark).table(
        "file_quarantine", FILE_QUARANTINE_SCHEMA
    )
    validation_results = quarantine_bad_files(
        _read_upload_documents(spark, data_dir), quarantine
    )
    return validation_results.select(
        "file_id", "outcome", "record_count", "null_records", "records_without_id"
    )


RAW_FILE_VALIDATION_SQL = f"""
WITH {RAW_RECORDS}
SELECT file_id,
       CASE WHEN document IS NULL THEN 'corrupt' WHEN elements IS NULL THEN 'no_list'
            WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       count(record_pos) AS record_count,
       count(record_pos) - count(element) AS null_records,
       count(element) - count(movie.id) AS records_without_id
FROM raw_lists LEFT JOIN raw_records USING (file_id)
GROUP BY ALL
"""


def raw_file_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete records from truncated uploads, which a normal load would drop entirely."""
    return unnest(
        recover_truncated_records(_read_upload_documents(spark, data_dir))
    ).select("file_id", "record_pos", *flat_fields())


def raw_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and data types from the uploaded records and compare them with the declared schema."""
    return observed_schema(_read_upload_documents(spark, data_dir))


RAW_SCHEMA_INFERENCE_SQL = f"""
WITH {RAW_ELEMENTS},
members AS (
    SELECT key AS field_name, nullif(type, 'NULL') AS kind, value FROM raw_elements, json_each(element)
)
SELECT field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT') AND try_cast(value AS BIGINT) IS NOT NULL)
                 FILTER (kind IS NOT NULL) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS data_type,
       field_name IN {DECLARED_RECORD.names} AS declared
FROM members
GROUP BY field_name
"""


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per upload date: undeclared fields, missing fields and unparseable values."""
    return detect_schema_drift(_read_upload_documents(spark, data_dir))


RAW_SCHEMA_DRIFT_SQL = f"""
WITH {RAW_RECORDS},
keys AS (
    SELECT *, unnest(list_distinct(json_keys(element) || {DECLARED_RECORD.names})) AS field_name
    FROM raw_records WHERE element IS NOT NULL
)
SELECT {utc_timestamp("uploaded_at")}::DATE AS upload_day, field_name,
       CASE WHEN field_name NOT IN {DECLARED_RECORD.names} THEN 'undeclared'
            WHEN NOT list_contains(json_keys(element), field_name) THEN 'missing'
            WHEN (element ->> field_name) IS NOT NULL AND (to_json(movie) ->> lower(field_name)) IS NULL
                 THEN 'unreadable' END AS problem,
       count(*) AS record_count, count(DISTINCT file_id) AS file_count
FROM keys
WHERE problem IS NOT NULL
GROUP BY ALL
"""


def _read_upload_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads_to_documents(read_table(spark, data_dir, "movie_files"))
