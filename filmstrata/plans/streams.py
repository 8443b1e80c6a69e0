"""Plans that run the streaming jobs by replaying a snapshot in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.records import is_record_not_null
from filmstrata.operators.nesting import unnest
from filmstrata.operators.slicing import choose_partition_count
from filmstrata.plans.snapshot import (
    DEFAULT_BATCHES,
    create_empty_lake,
    lake_with_copy,
    create_lake_with_uploads,
    read_table,
    replay_table,
    compute_batch_size,
)
from filmstrata.plans.sql_parts import (
    DELIVERED_RECORDS,
    DUPLICATE_MARK,
    LOADABLE,
    RAW_RECORDS,
    LATEST_REQUESTS,
    floored_budget,
    utc_timestamp,
)
from filmstrata.schema import BRONZE, DAY, KEY
from filmstrata.sources.raw import stream_documents
from filmstrata.streaming.deliveries import (
    genre_usage,
    write_streaming_aggregate,
    quality_per_period,
)
from filmstrata.streaming.duplicates import MARKS, mark_arriving_rows
from filmstrata.streaming.loads import (
    TRACED_BRONZE,
    TRACED_SILVER,
    load_arriving_files,
    load_arriving_rows,
)
from filmstrata.streaming.status import STATUS_LOG, merge_arriving_requests


def stream_raw_to_bronze(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream each raw file into bronze exactly once and return every row with its source file and position."""
    lake = create_lake_with_uploads(spark, data_dir)
    bronze = lake.table("traced_bronze", TRACED_BRONZE, DAY, "movie_bronze")
    documents = stream_documents(
        spark, lake.raw_folder, compute_batch_size(lake.count_raw_files(), batches)
    )
    load_arriving_files(documents, bronze, lake.checkpoint("raw_files"))
    fields = ("id", "title", "runtime", "budget")
    return unnest(bronze.read()).select(
        "file_id",
        "record_pos",
        KEY,
        is_record_not_null().alias("has_record"),
        *fields,
        "status",
        "ingesttime",
        DAY,
    )


# Surrogate keys and ingest times depend on how files are split into micro-batches, so this query omits them.
RECORDS_BY_ORIGIN_SQL = f"""
WITH {RAW_RECORDS}
SELECT file_id, record_pos, movie IS NOT NULL AS has_record, movie.id, movie.title, movie.runtime, movie.budget,
       'new' AS status
FROM raw_records
"""


def stream_bronze_to_silver(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Repair and load streamed ``new`` bronze rows into silver, or quarantine them, and return each row's destination."""
    lake = create_empty_lake(spark)
    silver = lake.table(
        "traced_silver", TRACED_SILVER, DAY, "silver_runtime_clean_table"
    )
    quarantine = lake.table("rejected", BRONZE)
    bronze_stream = replay_table(lake, data_dir, "bronze_movies", batches)
    load_arriving_rows(bronze_stream, silver, quarantine, lake.checkpoint("silver"))
    columns = (KEY, DAY, "destination", "id", "title", "runtime", "budget", "repaired")
    loaded = silver.read().withColumn("destination", F.lit("silver"))
    rejected = unnest(quarantine.read()).withColumns(
        {"destination": F.lit("rejected"), "repaired": F.lit(False)}
    )
    return loaded.select(*columns).unionByName(rejected.select(*columns))


STREAM_BRONZE_TO_SILVER_SQL = f"""
SELECT surrogatekey, p_ingestdate, 'silver' AS destination, movie.id, movie.title, abs(movie.runtime) AS runtime,
       {floored_budget()} AS budget, movie.runtime < 0 OR movie.budget < 1000000 AS repaired
FROM bronze_movies WHERE status = 'new' AND {LOADABLE}
UNION ALL
SELECT surrogatekey, p_ingestdate, 'rejected', movie.id, movie.title, movie.runtime, movie.budget, false
FROM bronze_movies WHERE status = 'new' AND NOT {LOADABLE}
"""


def stream_mark_duplicates(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Incrementally mark duplicates in a stream of bronze rows and return the final statuses."""
    lake = create_empty_lake(spark)
    duplicate_marks = lake.table("duplicate_marks", MARKS, DAY)
    bronze_stream = replay_table(lake, data_dir, "bronze_movies", batches)
    state_partitions = choose_partition_count(
        read_table(spark, data_dir, "bronze_movies")
    )
    mark_arriving_rows(
        bronze_stream,
        duplicate_marks,
        lake.checkpoint("duplicate_marks"),
        state_partitions,
    )
    return duplicate_marks.read().select(KEY, "status", "first_key")


STREAM_MARK_DUPLICATES_SQL = f"""
SELECT surrogatekey, CASE WHEN movie IS NULL THEN status ELSE {DUPLICATE_MARK} END AS status,
       CASE WHEN movie IS NOT NULL THEN min(surrogatekey) OVER (PARTITION BY movie) END AS first_key
FROM bronze_movies
"""


def stream_status_merge(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Merge a stream of status requests into bronze and return each row's final status and request timestamp."""
    lake = lake_with_copy(spark, data_dir, "bronze_movies")
    status_log = lake.table("status_log", STATUS_LOG)
    request_stream = replay_table(lake, data_dir, "status_updates", batches)
    state_partitions = choose_partition_count(
        read_table(spark, data_dir, "status_updates")
    )
    merge_arriving_requests(
        request_stream,
        lake.bronze,
        status_log,
        lake.checkpoint("statuses"),
        state_partitions,
    )
    latest_request_times = (
        status_log.read().groupBy(KEY).agg(F.max("issued_at").alias("issued_at"))
    )
    return (
        lake.bronze.read().select(KEY, "status").join(latest_request_times, KEY, "left")
    )


STREAM_STATUS_MERGE_SQL = f"""
WITH {LATEST_REQUESTS}
SELECT surrogatekey, coalesce(w.status, b.status) AS status, {utc_timestamp("issued_at")} AS issued_at
FROM bronze_movies b LEFT JOIN winners w USING (surrogatekey)
"""


def stream_genre_lookup(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain the genre lookup and its usage counts from the delivery stream and return the final table."""
    return _run_streaming_aggregate(spark, data_dir, batches, genre_usage)


STREAM_GENRE_LOOKUP_SQL = f"""
WITH {DELIVERED_RECORDS}
SELECT entry.id, entry.name, count(*) AS entry_count, min(sent) AS first_seen, max(sent) AS last_seen
FROM (SELECT {utc_timestamp("sent_at")} AS sent, unnest(movie.genres) AS entry FROM delivered)
WHERE entry.name <> ''
GROUP BY ALL
"""


def stream_quality_windows(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Count streamed deliveries, records and rule failures in six-hour tumbling windows on ``sent_at``."""
    return _run_streaming_aggregate(spark, data_dir, batches, quality_per_period)


STREAM_QUALITY_WINDOWS_SQL = f"""
WITH {DELIVERED_RECORDS}
SELECT time_bucket(INTERVAL 6 HOUR, {utc_timestamp("sent_at")}) AS window_start,
       count(DISTINCT delivery_id) AS delivery_count,
       count(record_pos) AS record_count,
       count(*) FILTER (movie.runtime < 0) AS negative_runtimes,
       count(*) FILTER (movie.budget < 1000000) AS low_budgets,
       count(record_pos) FILTER (NOT {LOADABLE}) AS unloadable_records
FROM (SELECT delivery_id, sent_at FROM deliveries) LEFT JOIN delivered USING (delivery_id, sent_at)
GROUP BY ALL
"""


def _run_streaming_aggregate(
    spark: SparkSession,
    data_dir: str,
    batches: int,
    totals_of: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    lake = create_empty_lake(spark)
    aggregated = totals_of(replay_table(lake, data_dir, "movie_deliveries", batches))
    state_partitions = choose_partition_count(
        read_table(spark, data_dir, "movie_deliveries")
    )
    return write_streaming_aggregate(
        aggregated, lake.folder("totals"), lake.checkpoint("totals"), state_partitions
    ).read()
