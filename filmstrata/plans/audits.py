"""Audit stored tables and data pending load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, NumericType, StringType

from filmstrata.plans.snapshot import read_table, register_snapshot_table
from filmstrata.plans.sql_parts import (
    DELIVERED_RECORDS,
    LOADABLE,
    VALID_STATUSES,
    floored_budget,
    normalize_text,
    utc_timestamp,
)
from filmstrata.reports.audits import compare_deliveries, reconcile
from filmstrata.reports.backlog import preview_load, status_backlog
from filmstrata.reports.identity import find_id_conflicts, find_near_duplicates
from filmstrata.reports.quality import daily_quality, profile_fields, repair_impact
from filmstrata.schema import FIELD_TYPES, FIELDS, SCALAR_FIELDS
from filmstrata.sources.catalog import create_database


def bronze_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are missing, orphaned, duplicated or mismatched in silver, or loaded but still marked new."""
    return reconcile(
        read_table(spark, data_dir, "bronze_movies"),
        read_table(spark, data_dir, "silver_movies"),
    )


_OTHER_FIELDS_DIFFER = " OR ".join(
    f"s.{name} IS DISTINCT FROM movie.{name}"
    for name in FIELDS
    if name not in ("runtime", "budget")
)

BRONZE_SILVER_RECONCILE_SQL = f"""
WITH held AS (SELECT surrogatekey, count(*) AS silver_rows FROM silver_movies GROUP BY ALL),
findings AS (
    SELECT surrogatekey, 'orphan' AS finding FROM held ANTI JOIN bronze_movies USING (surrogatekey)
    UNION SELECT surrogatekey, 'missing' FROM bronze_movies ANTI JOIN held USING (surrogatekey)
          WHERE status <> 'new' AND {LOADABLE}
    UNION SELECT surrogatekey, 'unmarked' FROM bronze_movies JOIN held USING (surrogatekey) WHERE status = 'new'
    UNION SELECT surrogatekey, 'repeated' FROM held WHERE silver_rows > 1
    UNION SELECT surrogatekey, 'differs' FROM bronze_movies JOIN silver_movies s USING (surrogatekey)
          WHERE abs(s.runtime) IS DISTINCT FROM abs(movie.runtime)
             OR ({floored_budget("s.budget")}) IS DISTINCT FROM ({floored_budget()}) OR {_OTHER_FIELDS_DIFFER}
)
SELECT surrogatekey, finding, coalesce(silver_rows, 0) AS silver_rows FROM findings LEFT JOIN held USING (surrogatekey)
"""


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered record with bronze and report whether it is unchanged, changed or new."""
    deliveries = read_table(spark, data_dir, "movie_deliveries")
    return compare_deliveries(deliveries, read_table(spark, data_dir, "bronze_movies"))


DELIVERY_DIFF_SQL = f"""
WITH {DELIVERED_RECORDS},
held AS (SELECT movie AS record, count(*) AS copies FROM bronze_movies WHERE movie IS NOT NULL GROUP BY movie)
SELECT delivery_id, record_pos, movie.id,
       CASE WHEN movie IS NULL THEN 'null_record' WHEN copies > 0 THEN 'unchanged' WHEN movie.id IS NULL THEN 'no_id'
            WHEN movie.id IN (SELECT record.id FROM held) THEN 'changed' ELSE 'new' END AS outcome,
       coalesce(copies, 0) AS bronze_copies
FROM delivered LEFT JOIN held ON movie IS NOT DISTINCT FROM record
"""


def quality_by_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each rule, duplicates and pending rows in bronze per ingest date."""
    return daily_quality(read_table(spark, data_dir, "bronze_movies"))


QUALITY_BY_INGEST_DAY_SQL = f"""
SELECT p_ingestdate, count(*) AS row_count,
       count(*) FILTER (status = 'new') AS new_rows,
       count(*) FILTER (movie IS NULL) AS null_records,
       count(*) FILTER (movie.runtime < 0) AS negative_runtimes,
       count(*) FILTER (movie.budget < 1000000) AS low_budgets,
       count(*) FILTER (NOT {LOADABLE}) AS unloadable_rows,
       count(*) FILTER (movie.runtime >= 0 AND movie.budget >= 1000000) AS clean_rows,
       count(*) FILTER (movie IS NOT NULL AND copies > 1) AS duplicated_rows,
       count(*) FILTER (movie IS NOT NULL AND first_day < p_ingestdate) AS resent_rows
FROM (
    SELECT *, count(*) OVER same AS copies, min(p_ingestdate) OVER same AS first_day
    FROM bronze_movies WINDOW same AS (PARTITION BY movie)
)
GROUP BY p_ingestdate
"""


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze record field: null, empty and distinct counts, min/max values and maximum length."""
    return profile_fields(read_table(spark, data_dir, "bronze_movies"))


def _field_profile_sql(name: str) -> str:
    value = f"movie.{name}"
    number = value if isinstance(FIELD_TYPES[name], NumericType) else "NULL"
    length = (
        f"len({value})"
        if isinstance(FIELD_TYPES[name], (StringType, ArrayType))
        else "NULL"
    )
    return f"""
    SELECT '{name}' AS field_name, count(*) - count({value}) AS null_count,
           count(*) FILTER ({length} = 0) AS empty_count, count(DISTINCT {value}) AS distinct_count,
           min({number})::DOUBLE AS min_value, max({number})::DOUBLE AS max_value, max({length})::INT AS max_length
    FROM bronze_movies WHERE movie IS NOT NULL
    """


FIELD_PROFILE_SQL = "UNION ALL".join(map(_field_profile_sql, FIELDS))


def movie_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ids with multiple distinct records in bronze and list the fields that differ."""
    return find_id_conflicts(read_table(spark, data_dir, "bronze_movies"))


_VARYING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [movie.{name}]) > 1 THEN '{name}' END" for name in FIELDS
)

MOVIE_ID_CONFLICTS_SQL = f"""
SELECT movie.id, count(*) AS row_count, count(DISTINCT movie) AS record_count,
       concat_ws(',', {_VARYING_FIELDS}) AS differing_fields
FROM bronze_movies
WHERE movie.id IS NOT NULL
GROUP BY 1
HAVING record_count > 1
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bronze records that differ only in case, leading/trailing spaces, genre order or null vs. empty values."""
    return find_near_duplicates(read_table(spark, data_dir, "bronze_movies"))


_PLAIN_FIELDS = ", ".join(
    (
        normalize_text(f"movie.{name}")
        if isinstance(FIELD_TYPES[name], StringType)
        else f"movie.{name}"
    )
    for name in SCALAR_FIELDS
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
SELECT min(surrogatekey) AS first_key, movie.id, count(DISTINCT movie) AS record_count, count(*) AS row_count
FROM bronze_movies
WHERE movie IS NOT NULL
GROUP BY {_PLAIN_FIELDS}, coalesce(list_sort(movie.genres), [])
HAVING record_count > 1
"""


def repair_impact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of runtime and budget repairs by language and release decade, with subtotals."""
    return repair_impact(read_table(spark, data_dir, "bronze_movies"))


REPAIR_IMPACT_ROLLUP_SQL = f"""
SELECT CASE grouping(originallanguage, release_decade) WHEN 0 THEN 'decade' WHEN 1 THEN 'language' ELSE 'total' END
           AS grain,
       originallanguage, release_decade, count(*) AS row_count,
       count(*) FILTER (movie.runtime < 0) AS runtime_repairs, count(*) FILTER (movie.budget < 1e6) AS budget_repairs,
       sum(movie.budget) AS budget_before, sum({floored_budget()}) AS budget_after
FROM (
    SELECT movie, movie.originallanguage, (year({utc_timestamp("movie.releasedate")}) // 10 * 10)::INT AS release_decade
    FROM bronze_movies WHERE {LOADABLE}
)
GROUP BY ROLLUP (originallanguage, release_decade)
"""


def pending_load_preview(
    spark: SparkSession, data_dir: str, database: str = "movie_lake"
) -> DataFrame:
    """Switch to ``database``, register the snapshot tables and preview what loading the new bronze rows would add."""
    catalog_names = {
        "bronze_movies": "movie_bronze",
        "silver_movies": "silver_runtime_clean_table",
        "known_genres": "genre",
        "known_languages": "languageLookup",
    }
    create_database(spark, database, use=True)
    for snapshot_table, catalog_name in catalog_names.items():
        register_snapshot_table(spark, data_dir, snapshot_table, catalog_name)
    return preview_load(*map(spark.table, catalog_names.values()))


PENDING_LOAD_PREVIEW_SQL = f"""
WITH pending AS (
    SELECT movie,
           CASE WHEN surrogatekey IN (SELECT surrogatekey FROM silver_movies) THEN 'already_loaded'
                WHEN {LOADABLE} THEN 'to_append' ELSE 'unloadable' END AS fate
    FROM bronze_movies WHERE status = 'new'
),
appended AS (SELECT movie FROM pending WHERE fate = 'to_append'),
entries AS (SELECT unnest(movie.genres) AS entry FROM pending)
SELECT 'pending' AS measure, count(*) AS item_count FROM pending
UNION ALL SELECT 'already_loaded', count(*) FROM pending WHERE fate = 'already_loaded'
UNION ALL SELECT 'unloadable', count(*) FROM pending WHERE fate = 'unloadable'
UNION ALL SELECT 'to_append', count(*) FROM appended
UNION ALL SELECT 'runtime_repairs', count(*) FROM appended WHERE movie.runtime < 0
UNION ALL SELECT 'budget_repairs', count(*) FROM appended WHERE movie.budget < 1000000
UNION ALL SELECT 'new_movies', count(id) FROM (SELECT movie.id FROM appended EXCEPT SELECT id FROM silver_movies)
UNION ALL SELECT 'new_genres', count(*)
FROM (SELECT entry.id, entry.name FROM entries WHERE entry.name <> '' EXCEPT SELECT id, name FROM known_genres)
UNION ALL SELECT 'new_languages', count(*)
FROM (SELECT movie.originallanguage FROM pending EXCEPT SELECT name FROM known_languages)
"""


def status_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows in, entering and leaving each status per day, based on the status update requests."""
    return status_backlog(
        read_table(spark, data_dir, "bronze_movies"),
        read_table(spark, data_dir, "status_updates"),
    )


STATUS_BACKLOG_BY_DAY_SQL = f"""
WITH requests AS (
    SELECT *, {utc_timestamp("issued_at")}::DATE AS issued_on FROM status_updates SEMI JOIN bronze_movies USING (surrogatekey)
    WHERE status IN {VALID_STATUSES}
),
days AS (
    SELECT unnest(generate_series(
        min(p_ingestdate), greatest(max(p_ingestdate), (SELECT max(issued_on) FROM requests)), INTERVAL 1 DAY
    ))::DATE AS status_day
    FROM bronze_movies
),
closings AS (
    SELECT status_day, b.surrogatekey, coalesce(r.status, 'new') AS closing
    FROM days JOIN bronze_movies b ON p_ingestdate <= status_day
    LEFT JOIN requests r ON r.surrogatekey = b.surrogatekey AND issued_on <= status_day
    QUALIFY row_number() OVER (
        PARTITION BY status_day, b.surrogatekey ORDER BY issued_at DESC, list_position({VALID_STATUSES}, r.status) DESC
    ) = 1
),
moves AS (SELECT *, lag(closing) OVER (PARTITION BY surrogatekey ORDER BY status_day) AS earlier FROM closings)
SELECT status_day, status, count(*) FILTER (closing = status) AS row_count,
       count(*) FILTER (closing = status AND earlier IS DISTINCT FROM status) AS entered_rows,
       count(*) FILTER (earlier = status AND closing <> status) AS left_rows
FROM (SELECT status_day, unnest(['new'] || {VALID_STATUSES}) AS status FROM days) JOIN moves USING (status_day)
GROUP BY ALL
"""
