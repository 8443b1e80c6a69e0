"""Plans for merging status updates into bronze and detecting duplicates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.records import flat_fields, is_record_not_null
from filmstrata.jobs.status import (
    mark_redelivered_as_duplicates,
    merge_statuses,
    runtime_outcomes,
    store_duplicate_marks,
    store_recent_duplicate_marks,
    get_latest_valid_requests,
)
from filmstrata.operators.duplicates import group_by_record, split_duplicate_groups
from filmstrata.operators.nesting import unnest
from filmstrata.plans.snapshot import lake_with_copy, read_table
from filmstrata.plans.sql_parts import (
    DUPLICATE_MARK,
    VALID_STATUSES,
    LATEST_REQUESTS,
    flat_columns,
    utc_timestamp,
)
from filmstrata.reports.audits import find_invalid_requests
from filmstrata.schema import DAY, KEY


def bronze_quality_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the runtime rule's results into bronze by key and return each row's old and new status."""
    bronze = lake_with_copy(spark, data_dir, "bronze_movies").bronze
    merge_statuses(bronze, runtime_outcomes(bronze.read()))
    joined = unnest(bronze.read()).join(_read_old_statuses(spark, data_dir), KEY)
    return joined.select(KEY, "runtime", "ingesttime", DAY, "old_status", "status")


BRONZE_QUALITY_STATUS_MERGE_SQL = f"""
SELECT surrogatekey, movie.runtime, {utc_timestamp("ingesttime")} AS ingesttime, p_ingestdate, status AS old_status,
       CASE WHEN movie.runtime >= 0 THEN 'loaded' WHEN movie.runtime < 0 THEN 'quarantined' ELSE status END AS status
FROM bronze_movies
"""


def status_merge_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending status requests to bronze in a single merge, equivalent to applying them sequentially."""
    bronze = lake_with_copy(spark, data_dir, "bronze_movies").bronze
    latest_requests = get_latest_valid_requests(
        read_table(spark, data_dir, "status_updates")
    )
    merge_statuses(bronze, latest_requests)
    joined = (
        bronze.read()
        .join(_read_old_statuses(spark, data_dir), KEY)
        .join(latest_requests.drop("status"), KEY, "left")
    )
    return joined.select(KEY, "old_status", "status", "issued_at")


STATUS_MERGE_BY_KEY_SQL = f"""
WITH {LATEST_REQUESTS}
SELECT surrogatekey, b.status AS old_status, coalesce(w.status, b.status) AS status, {utc_timestamp("issued_at")} AS issued_at
FROM bronze_movies b LEFT JOIN winners w USING (surrogatekey)
"""


def status_merge_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark bronze rows whose exact record was redelivered as ``duplicated`` and return the old and new statuses."""
    bronze = lake_with_copy(spark, data_dir, "bronze_movies").bronze
    mark_redelivered_as_duplicates(
        bronze, read_table(spark, data_dir, "movie_deliveries")
    )
    return (
        unnest(bronze.read())
        .join(_read_old_statuses(spark, data_dir), KEY)
        .select(KEY, "id", "old_status", "status")
    )


STATUS_MERGE_BY_RECORD_SQL = """
WITH delivered AS (SELECT DISTINCT unnest(movie) AS record FROM movie_deliveries)
SELECT surrogatekey, movie.id, status AS old_status,
       CASE WHEN record IS NULL THEN status ELSE 'duplicated' END AS status
FROM bronze_movies LEFT JOIN delivered ON movie IS NOT DISTINCT FROM record
"""


def status_merge_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status requests that match no bronze row, have an invalid status or would make the merge ambiguous."""
    return find_invalid_requests(
        read_table(spark, data_dir, "status_updates"),
        read_table(spark, data_dir, "bronze_movies"),
    )


STATUS_MERGE_SOURCE_CHECK_SQL = f"""
WITH counted AS (
    SELECT *, nullif(count(surrogatekey) OVER (PARTITION BY surrogatekey, issued_at), 0) AS source_rows
    FROM status_updates
)
SELECT DISTINCT update_id, u.surrogatekey, u.status, {utc_timestamp("issued_at")} AS issued_at,
       CASE WHEN u.surrogatekey IS NULL THEN 'null_key'
            WHEN b.surrogatekey IS NULL THEN 'unknown_key'
            WHEN u.status IS NULL OR u.status NOT IN {VALID_STATUSES} THEN 'bad_status'
            WHEN source_rows > 1 THEN 'ambiguous' END AS problem,
       source_rows
FROM counted u LEFT JOIN bronze_movies b ON u.surrogatekey = b.surrogatekey
WHERE problem IS NOT NULL
"""


def bronze_mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every bronze row ``duplicated`` or ``non_duplicated`` by comparing whole records."""
    bronze = lake_with_copy(spark, data_dir, "bronze_movies").bronze
    store_duplicate_marks(bronze)
    return unnest(bronze.read()).select(KEY, "id", "ingesttime", DAY, "status")


BRONZE_MARK_DUPLICATES_SQL = f"""
SELECT surrogatekey, movie.id, {utc_timestamp("ingesttime")} AS ingesttime, p_ingestdate,
       CASE WHEN movie IS NULL THEN status ELSE {DUPLICATE_MARK} END AS status
FROM bronze_movies
"""


def bronze_mark_recent_duplicates(
    spark: SparkSession, data_dir: str, days: int = 1
) -> DataFrame:
    """Refresh the duplicate statuses affected by the last ``days`` ingest partitions and return all bronze rows."""
    bronze = lake_with_copy(spark, data_dir, "bronze_movies").bronze
    recent_partitions = sorted(bronze.partitions_of(bronze.read()))[-days:]
    store_recent_duplicate_marks(bronze, min(recent_partitions, default=date.max))
    return unnest(bronze.read()).select(KEY, "id", DAY, "status")


BRONZE_MARK_RECENT_DUPLICATES_SQL = f"""
SELECT surrogatekey, movie.id, p_ingestdate,
       CASE WHEN movie IS NULL OR max(p_ingestdate) OVER (PARTITION BY movie.id) < max(p_ingestdate) OVER () THEN status
            ELSE {DUPLICATE_MARK} END AS status
FROM bronze_movies
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated bronze record with its lowest key and occurrence count."""
    return split_duplicate_groups(_read_flat_record_groups(spark, data_dir))[0]


DUPLICATE_GROUPS_SQL = f"""
SELECT first_key, copies, movie IS NOT NULL AS has_record, {flat_columns()}
FROM (SELECT movie, min(surrogatekey) AS first_key, count(*) AS copies FROM bronze_movies GROUP BY movie)
WHERE copies > 1
"""


def unique_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that occur exactly once in bronze, with their keys. Complements ``duplicate_groups``."""
    return (
        split_duplicate_groups(_read_flat_record_groups(spark, data_dir))[1]
        .drop("copies")
        .withColumnRenamed("first_key", KEY)
    )


UNIQUE_RECORDS_SQL = f"""
SELECT surrogatekey, movie IS NOT NULL AS has_record, {flat_columns()}
FROM bronze_movies
QUALIFY count(*) OVER (PARTITION BY movie) = 1
"""


def _read_flat_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = group_by_record(
        read_table(spark, data_dir, "bronze_movies"), F.min(KEY).alias("first_key")
    )
    return unnest(groups).select(
        "first_key", "copies", is_record_not_null().alias("has_record"), *flat_fields()
    )


def _read_old_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_movies").select(
        KEY, F.col("status").alias("old_status")
    )
