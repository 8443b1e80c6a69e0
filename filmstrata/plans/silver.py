"""Plans for loading silver from bronze and repairing an existing silver table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.records import flat_fields
from filmstrata.functions.rules import RULES
from filmstrata.jobs.repairs import (
    CONVERTED,
    MAX_RUNTIME_MINUTES,
    convert_runtimes_to_minutes,
    remove_repeats,
    repair_budgets,
    runtime_in_minutes,
    classify_runtime_unit,
)
from filmstrata.jobs.silver import (
    load_all,
    load_new_rows,
    load_with_quarantine,
    rebuild_days,
    release_quarantine,
    write_by_validation_status,
    write_distinct_records,
    write_with_language_keys,
)
from filmstrata.operators.lineage import filter_by_status
from filmstrata.plans.snapshot import create_empty_lake, lake_with_copy, read_table
from filmstrata.plans.sql_parts import LOADABLE, flat_columns, floored_budget
from filmstrata.schema import DAY, KEY, LOADED, QUARANTINED


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of bronze into an empty silver table using the runtime rule, and return it with new bronze statuses."""
    lake = lake_with_copy(spark, data_dir, "bronze_movies")
    load_all(lake.bronze, lake.silver, "all_of_bronze")
    statuses = lake.bronze.read().select(KEY, F.col("status").alias("bronze_status"))
    return (
        lake.silver.read().select(KEY, DAY, *flat_fields()).join(statuses, KEY, "left")
    )


BRONZE_TO_SILVER_SQL = f"""
SELECT surrogatekey, p_ingestdate, {flat_columns(runtime="abs(movie.runtime)")},
       CASE WHEN movie.runtime >= 0 THEN 'loaded' ELSE 'quarantined' END AS bronze_status
FROM bronze_movies
WHERE movie.runtime IS NOT NULL
"""


def bronze_to_silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only rows that pass both rules, quarantine failures per rule, and return each row's destination."""
    routed = load_with_quarantine(
        create_empty_lake(spark),
        read_table(spark, data_dir, "bronze_movies"),
        "all_of_bronze",
    )
    return routed.read().select(
        KEY, "destination", "id", "title", "runtime", "budget", DAY
    )


BRONZE_TO_SILVER_STRICT_SQL = """
SELECT surrogatekey, 'silver' AS destination, movie.id, movie.title, movie.runtime, movie.budget, p_ingestdate
FROM bronze_movies WHERE movie.runtime >= 0 AND movie.budget >= 1000000
UNION ALL
SELECT surrogatekey, 'runtime_quarantine', movie.id, movie.title, abs(movie.runtime), movie.budget, p_ingestdate
FROM bronze_movies WHERE movie.runtime < 0
UNION ALL
SELECT surrogatekey, 'budget_quarantine', movie.id, movie.title, movie.runtime, 1000000, p_ingestdate
FROM bronze_movies WHERE movie.budget < 1000000
"""


def quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bronze row as clean, quarantined or unknown, retaining nulls, and return the validation results."""
    table = write_by_validation_status(
        read_table(spark, data_dir, "bronze_movies"),
        create_empty_lake(spark).folder("by_verdict"),
    )
    return table.read().select(
        KEY, "runtime", "budget", "runtime_check", "budget_check", "verdict"
    )


QUALITY_SPLIT_SQL = """
SELECT surrogatekey, runtime, budget,
       CASE WHEN runtime >= 0 THEN 'clean' WHEN runtime < 0 THEN 'quarantined' ELSE 'unknown' END AS runtime_check,
       CASE WHEN budget >= 1e6 THEN 'clean' WHEN budget < 1e6 THEN 'quarantined' ELSE 'unknown' END AS budget_check,
       CASE WHEN 'quarantined' IN (runtime_check, budget_check) THEN 'quarantined'
            WHEN 'unknown' IN (runtime_check, budget_check) THEN 'unknown' ELSE 'clean' END AS verdict
FROM (SELECT surrogatekey, movie.runtime, movie.budget FROM bronze_movies)
"""


def silver_load_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze rows with status ``new`` into the existing silver table and return each row's outcome."""
    lake = lake_with_copy(spark, data_dir, "bronze_movies", "silver_movies")
    outcomes = load_new_rows(lake.bronze, lake.silver)
    counts = lake.silver.read().groupBy(KEY).agg(F.count("*").alias("silver_rows"))
    statuses = lake.bronze.read().select(KEY, "status")
    return (
        outcomes.join(counts, KEY, "left")
        .fillna({"silver_rows": 0})
        .join(statuses, KEY)
    )


SILVER_LOAD_NEW_ROWS_SQL = f"""
SELECT surrogatekey,
       CASE WHEN held IS NOT NULL THEN 'already_loaded' WHEN {LOADABLE} THEN 'appended' ELSE 'skipped' END AS action,
       CASE WHEN action = 'appended' THEN abs(movie.runtime) END AS runtime,
       CASE WHEN action = 'appended' THEN {floored_budget()} END AS budget,
       coalesce(held, (action = 'appended')::BIGINT) AS silver_rows,
       CASE WHEN movie.runtime >= 0 THEN 'loaded' WHEN movie.runtime < 0 THEN 'quarantined' ELSE 'new' END AS status
FROM bronze_movies b
LEFT JOIN (SELECT surrogatekey, count(*) AS held FROM silver_movies GROUP BY ALL) USING (surrogatekey)
WHERE b.status = 'new'
"""


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined bronze rows into silver and report how many silver rows each one replaced."""
    lake = lake_with_copy(spark, data_dir, "bronze_movies", "silver_movies")
    release_quarantine(lake.bronze, lake.silver)
    quarantined_keys = filter_by_status(
        read_table(spark, data_dir, "bronze_movies"), QUARANTINED
    ).select(KEY)
    old_counts = read_table(spark, data_dir, "silver_movies").groupBy(KEY).count()
    new_values = (
        lake.silver.read()
        .groupBy(KEY)
        .agg(*(F.max(rule.field).alias(rule.field) for rule in RULES))
    )
    df = (
        quarantined_keys.join(lake.bronze.read(), KEY)
        .join(old_counts, KEY, "left")
        .join(new_values, KEY, "left")
    )
    is_released = F.col("status") == LOADED
    return df.select(
        KEY,
        is_released.alias("released"),
        *(F.when(is_released, F.col(rule.field)).alias(rule.field) for rule in RULES),
        F.coalesce(F.when(is_released, F.col("count")), F.lit(0)).alias(
            "replaced_rows"
        ),
        "status",
    )


QUARANTINE_RELEASE_SQL = f"""
SELECT surrogatekey, {LOADABLE} AS released,
       CASE WHEN released THEN abs(movie.runtime) END AS runtime,
       CASE WHEN released THEN {floored_budget()} END AS budget,
       CASE WHEN released THEN coalesce(held, 0) ELSE 0 END AS replaced_rows,
       CASE WHEN released THEN 'loaded' ELSE 'quarantined' END AS status
FROM bronze_movies b
LEFT JOIN (SELECT surrogatekey, count(*) AS held FROM silver_movies GROUP BY ALL) USING (surrogatekey)
WHERE b.status = 'quarantined'
"""


def silver_rebuild_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 1),
    last_day: date = date(2024, 2, 7),
) -> DataFrame:
    """Rebuild the silver partitions in an inclusive date range from bronze and return the full table."""
    silver = lake_with_copy(spark, data_dir, "silver_movies").silver
    rebuild_days(
        read_table(spark, data_dir, "bronze_movies"), silver, first_day, last_day
    )
    return silver.read().select(KEY, DAY, "id", "price", "runtime", "budget")


SILVER_REBUILD_DAYS_SQL = f"""
SELECT surrogatekey, p_ingestdate, id, price, runtime, budget
FROM silver_movies WHERE p_ingestdate NOT BETWEEN '2024-02-01' AND '2024-02-07'
UNION ALL
SELECT surrogatekey, p_ingestdate, movie.id, movie.price, abs(movie.runtime), {floored_budget()}
FROM bronze_movies WHERE p_ingestdate BETWEEN '2024-02-01' AND '2024-02-07' AND {LOADABLE}
"""


def silver_budget_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite silver with low budgets clamped to the minimum and return the table."""
    silver = lake_with_copy(spark, data_dir, "silver_movies").silver
    repair_budgets(silver)
    return silver.read().select(KEY, DAY, *flat_fields())


SILVER_BUDGET_REPAIR_SQL = f"""
SELECT surrogatekey, p_ingestdate, {flat_columns("s.", budget=floored_budget("s.budget"))}
FROM silver_movies s
WHERE s.budget IS NOT NULL
"""


def silver_runtime_unit_repair(
    spark: SparkSession, data_dir: str, longest: int = MAX_RUNTIME_MINUTES
) -> DataFrame:
    """Convert silver runtimes that are only plausible as seconds to minutes, and return the old and new values."""
    silver = lake_with_copy(spark, data_dir, "silver_movies").silver
    convert_runtimes_to_minutes(silver, longest)
    base_columns = [KEY, DAY, "id", "title", "budget"]

    def select_with_outcome(df: DataFrame, runtime: Column) -> DataFrame:
        old_runtime = F.col("runtime").alias("old_runtime")
        outcome = classify_runtime_unit(longest).alias("outcome")
        return df.select(*base_columns, old_runtime, runtime.alias("runtime"), outcome)

    # Silver has no unique join key, so use a multiset difference to find the rows that were not converted.
    classified = select_with_outcome(
        read_table(spark, data_dir, "silver_movies"), runtime_in_minutes(longest)
    )
    converted = classified.where(F.col("outcome") == CONVERTED)
    unconverted = (
        silver.read()
        .select(*base_columns, "runtime")
        .exceptAll(converted.select(*base_columns, "runtime"))
    )
    return converted.union(select_with_outcome(unconverted, F.col("runtime")))


SILVER_RUNTIME_UNIT_REPAIR_SQL = """
SELECT surrogatekey, p_ingestdate, id, title, budget, runtime AS old_runtime,
       CASE WHEN size BETWEEN 601 AND 36000 THEN sign(runtime) * ((size + 30) // 60) ELSE runtime END::INT8 AS runtime,
       CASE WHEN size <= 600 THEN 'kept' WHEN size <= 36000 THEN 'converted' ELSE 'implausible' END AS outcome
FROM (SELECT *, abs(runtime::HUGEINT) AS size FROM silver_movies)
"""


def silver_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix negative runtimes in silver, deduplicate it, and return each row with its occurrence count."""
    deduplicated = remove_repeats(
        lake_with_copy(spark, data_dir, "silver_movies").silver
    )
    return deduplicated.select(KEY, DAY, "id", "price", "runtime", "budget", "copies")


SILVER_REMOVE_REPEATS_SQL = """
SELECT surrogatekey, p_ingestdate, id, price, runtime, budget, copies
FROM (SELECT *, count(*) AS copies FROM (SELECT * REPLACE (abs(runtime) AS runtime) FROM silver_movies) GROUP BY ALL)
"""


def silver_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a cleaned silver table with one row per distinct bronze record."""
    bronze = read_table(spark, data_dir, "bronze_movies")
    table = write_distinct_records(
        bronze, create_empty_lake(spark).folder("distinct_silver")
    )
    return table.read().select(KEY, DAY, "copies", *flat_fields())


SILVER_DISTINCT_RECORDS_SQL = f"""
SELECT surrogatekey, p_ingestdate, count(*) OVER (PARTITION BY movie) AS copies,
       {flat_columns(runtime="abs(movie.runtime)", budget=floored_budget())}
FROM bronze_movies
WHERE {LOADABLE}
QUALIFY row_number() OVER (PARTITION BY movie ORDER BY ingesttime, surrogatekey) = 1
"""


def silver_language_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver with a foreign key to the existing language lookup and return each row's keys."""
    silver, languages = (
        read_table(spark, data_dir, name)
        for name in ("silver_movies", "known_languages")
    )
    table = write_with_language_keys(
        silver, languages, create_empty_lake(spark).folder("keyed_silver")
    )
    return table.read().select(KEY, "id", "originallanguage", "originallanguage_id")


SILVER_LANGUAGE_KEYS_SQL = """
SELECT surrogatekey, id, originallanguage, originallanguage_id
FROM silver_movies LEFT JOIN known_languages ON originallanguage IS NOT DISTINCT FROM name
"""
