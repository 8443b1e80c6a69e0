"""End-to-end pipeline runs that load uploads or deliveries into all five tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.jobs.bronze import Batch
from filmstrata.jobs.normalize import rebuild_lookups
from filmstrata.jobs.refresh import (
    extend_with_batch,
    refresh_from_raw,
    refresh_with_batch,
)
from filmstrata.lake import Lake
from filmstrata.operators.lookups import prepare_language_lookup, with_language_key
from filmstrata.operators.nesting import explode_list, unnest
from filmstrata.plans.snapshot import (
    DEFAULT_RUN_TIME,
    lake_with_copy,
    create_lake_with_uploads,
    read_table,
)
from filmstrata.plans.sql_parts import (
    DUPLICATE_MARK,
    LOADABLE,
    RAW_RECORDS,
    RECORD_ORDER,
    floored_budget,
)
from filmstrata.reports.quality import stage_counts
from filmstrata.schema import KEY


def full_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rebuild all five tables from the uploads and return the load outcome of each bronze row."""
    lake = create_lake_with_uploads(spark, data_dir)
    refresh_from_raw(lake, run_time)
    bronze = unnest(lake.bronze.read()).select(
        KEY, "id", "title", "originallanguage", "status"
    )
    silver = lake.silver.read().select(
        KEY, F.lit(True).alias("in_silver"), "runtime", "budget"
    )
    enriched_bronze = with_language_key(
        bronze, prepare_language_lookup(lake.languages.read())
    )
    df = enriched_bronze.join(silver, KEY, "left").fillna({"in_silver": False})
    return df.select(
        KEY,
        "id",
        "title",
        "in_silver",
        "runtime",
        "budget",
        "originallanguage_id",
        "status",
    )


FULL_REFRESH_SQL = f"""
WITH {RAW_RECORDS}
SELECT row_number() OVER (ORDER BY {RECORD_ORDER}) AS surrogatekey, movie.id, movie.title, {LOADABLE} AS in_silver,
       CASE WHEN {LOADABLE} THEN abs(movie.runtime) END AS runtime,
       CASE WHEN {LOADABLE} THEN {floored_budget()} END AS budget,
       dense_rank() OVER (ORDER BY movie.originallanguage NULLS FIRST) AS originallanguage_id,
       CASE WHEN movie IS NULL THEN 'new' ELSE {DUPLICATE_MARK} END AS status
FROM raw_records
"""


def upload_to_tables_counted(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Land the uploads, build all five tables in a new database, and count the rows at each stage."""
    lake = create_lake_with_uploads(spark, data_dir, own_database=True)
    refresh_from_raw(lake, run_time)
    return stage_counts(lake)


UPLOAD_TO_TABLES_COUNTED_SQL = f"""
WITH {RAW_RECORDS},
timed AS (SELECT movie FROM raw_records WHERE movie.runtime IS NOT NULL),
entries AS (SELECT unnest(movie.genres) AS entry FROM raw_records)
SELECT 'files' AS stage, count(*) AS row_count FROM movie_files
UNION ALL SELECT 'bronze', count(*) FROM raw_records
UNION ALL SELECT 'runtime_clean', count(*) FROM timed WHERE movie.runtime >= 0
UNION ALL SELECT 'runtime_quarantined', count(*) FROM timed WHERE movie.runtime < 0
UNION ALL SELECT 'budget_clean', count(*) FROM timed WHERE movie.budget >= 1000000
UNION ALL SELECT 'budget_repaired', count(*) FROM timed WHERE movie.budget < 1000000
UNION ALL SELECT 'silver', count(movie.budget) FROM timed
UNION ALL SELECT 'duplicate_groups', count(*) FROM (SELECT movie FROM raw_records GROUP BY movie HAVING count(*) > 1)
UNION ALL SELECT 'genre', count(DISTINCT entry) FROM entries WHERE entry.name <> ''
UNION ALL SELECT 'junction', count(*) FROM entries
UNION ALL SELECT 'language', count(*) FROM (SELECT DISTINCT movie.originallanguage FROM raw_records)
"""


def incremental_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the deliveries into the existing tables and return each bronze row with any values added to silver."""
    lake = lake_with_copy(spark, data_dir, "bronze_movies", "silver_movies")
    return _run_incremental_load(lake, data_dir, refresh_with_batch, run_time).drop(
        "originallanguage"
    )


_BRONZE_AFTER_DELIVERIES = f"""bronze AS (
    SELECT surrogatekey, movie, status, false AS appended FROM bronze_movies
    UNION ALL
    SELECT (SELECT coalesce(max(surrogatekey), 0) FROM bronze_movies) + row_number() OVER (ORDER BY {RECORD_ORDER}),
           movie, 'new', true
    FROM (SELECT unnest(movie) AS movie FROM movie_deliveries)
)"""

_ADDED_TO_SILVER = f"""CASE WHEN appended AND {LOADABLE} THEN abs(movie.runtime) END AS silver_runtime,
       CASE WHEN appended AND {LOADABLE} THEN {floored_budget()} END AS silver_budget"""

INCREMENTAL_REFRESH_SQL = f"""
WITH {_BRONZE_AFTER_DELIVERIES}
SELECT surrogatekey, movie.id, appended, {_ADDED_TO_SILVER},
       CASE WHEN movie IS NULL THEN status ELSE {DUPLICATE_MARK} END AS status
FROM bronze
"""


def incremental_extend(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Append the deliveries to all five tables without a rebuild, flagging duplicates only for delivered movies.

    The lookup and junction tables are first initialized from the snapshot's bronze table. Each returned row includes
    its language id: existing languages keep their ids, and new languages get ids above the previous maximum.
    """
    lake = lake_with_copy(spark, data_dir, "bronze_movies", "silver_movies")
    rebuild_lookups(lake, unnest(read_table(spark, data_dir, "bronze_movies")))
    df = _run_incremental_load(lake, data_dir, extend_with_batch, run_time)
    return with_language_key(df, prepare_language_lookup(lake.languages.read())).drop(
        "originallanguage"
    )


INCREMENTAL_EXTEND_SQL = f"""
WITH {_BRONZE_AFTER_DELIVERIES},
languages AS (
    SELECT name, row_number() OVER (ORDER BY is_new, name NULLS FIRST) AS originallanguage_id
    FROM (SELECT movie.originallanguage AS name, bool_and(appended) AS is_new FROM bronze GROUP BY ALL)
)
SELECT surrogatekey, movie.id, appended, {_ADDED_TO_SILVER},
       CASE WHEN movie IS NOT NULL AND bool_or(appended) OVER (PARTITION BY movie.id) THEN {DUPLICATE_MARK}
            ELSE status END AS status,
       originallanguage_id
FROM bronze JOIN languages ON movie.originallanguage IS NOT DISTINCT FROM name
"""


def _run_incremental_load(
    lake: Lake, data_dir: str, load_batch: Callable[..., Batch], run_time: datetime
) -> DataFrame:
    spark = lake.spark
    records = explode_list(read_table(spark, data_dir, "movie_deliveries"))
    batch = load_batch(lake, records, "deliveries", run_time)

    def select_batch_rows(silver: DataFrame) -> DataFrame:
        value_columns = (
            F.col(name).alias(f"silver_{name}") for name in ("runtime", "budget")
        )
        return silver.where(batch.holds_row()).select(KEY, *value_columns)

    # Exclude pre-existing rows: silver may contain orphaned keys that bronze has only just assigned to this batch.
    new_rows = select_batch_rows(lake.silver.read()).exceptAll(
        select_batch_rows(read_table(spark, data_dir, "silver_movies"))
    )
    df = (
        unnest(lake.bronze.read())
        .withColumn("appended", batch.holds_row())
        .join(new_rows, KEY, "left")
    )
    return df.select(
        KEY,
        "id",
        "appended",
        "silver_runtime",
        "silver_budget",
        "status",
        "originallanguage",
    )
