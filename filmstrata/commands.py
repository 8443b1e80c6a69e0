"""CLI commands that operate on a lake.

Each public function is one command. Every parameter after ``lake`` becomes a CLI argument, or an option
if it has a default, and the function's docstring is the help text.
"""

from collections.abc import Callable
from datetime import date, datetime
from typing import Annotated
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from filmstrata.jobs import (
    bronze,
    current,
    export,
    masters,
    normalize,
    refresh,
    repairs,
    silver,
    status,
    upkeep,
    uploads,
)
from filmstrata.lake import Lake
from filmstrata.models.budget import estimate_budgets
from filmstrata.models.genre import predict_genres
from filmstrata.operators.lookups import find_orphan_links
from filmstrata.operators.nesting import explode_list, unnest
from filmstrata.reports import (
    audits,
    backlog,
    catalog,
    identity,
    lookups,
    quality,
    raw_files,
    sketches,
)
from filmstrata.schema import BRONZE, DAY, DELIVERIES, MOVIE, STATUS_REQUESTS, UPLOADS
from filmstrata.sources import landing
from filmstrata.sources.raw import read_raw, stream_documents
from filmstrata.sources.salvage import recover_truncated_records
from filmstrata.streaming.deliveries import (
    genre_usage,
    write_streaming_aggregate,
    quality_per_period,
)
from filmstrata.streaming.duplicates import MARKS, mark_arriving_rows
from filmstrata.streaming.loads import load_arriving_files, load_arriving_rows
from filmstrata.streaming.runner import stream_folder
from filmstrata.streaming.status import STATUS_LOG, merge_arriving_requests

_RAW_STREAM = "raw_files"

REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "stage-counts": quality.stage_counts,
    "file-checks": lambda lake: raw_files.check_documents(lake.documents()).drop(
        "body"
    ),
    "salvaged-records": lambda lake: recover_truncated_records(lake.documents()),
    "observed-schema": lambda lake: raw_files.observed_schema(lake.documents()),
    "schema-drift": lambda lake: raw_files.detect_schema_drift(lake.documents()),
    "status-counts": lambda lake: quality.status_counts(lake.bronze.read()),
    "daily-quality": lambda lake: quality.daily_quality(lake.bronze.read()),
    "field-profile": lambda lake: quality.profile_fields(lake.bronze.read()),
    "repair-impact": lambda lake: quality.repair_impact(lake.bronze.read()),
    "reconcile": lambda lake: audits.reconcile(lake.bronze.read(), lake.silver.read()),
    "pending-load": lambda lake: backlog.preview_load(
        lake.bronze.read(),
        lake.silver.read(),
        lake.genres.read(),
        lake.languages.read(),
    ),
    "orphan-links": lambda lake: find_orphan_links(
        lake.junction.read(), lake.genres.read()
    ),
    "ambiguous-genres": lambda lake: lookups.find_ambiguous_genres(
        unnest(lake.bronze.read())
    ),
    "misspelt-languages": lambda lake: lookups.find_language_variants(
        unnest(lake.bronze.read())
    ),
    "near-copies": lambda lake: identity.find_near_duplicates(lake.bronze.read()),
    "id-conflicts": lambda lake: identity.find_id_conflicts(lake.bronze.read()),
    "version-history": lambda lake: identity.version_history(lake.bronze.read()),
    "identity-clusters": lambda lake: identity.identity_clusters(lake.bronze.read()),
    "catalog": lambda lake: catalog.build_movie_catalog(
        lake.bronze.read(), lake.genres.read(), lake.languages.read()
    ),
    "genre-finance": lambda lake: catalog.finance_by_genre_and_year(lake.bronze.read()),
    "most-profitable": lambda lake: catalog.most_profitable_by_genre(
        lake.bronze.read()
    ),
    "genre-pairs": lambda lake: catalog.genre_affinity(lake.junction.read()),
    "distinct-counts": lambda lake: sketches.distinct_counts_by_day(lake.bronze.read()),
    "frequent-ids": lambda lake: sketches.frequent_ids(lake.bronze.read()),
    "percentiles": lambda lake: sketches.percentiles_by_language(lake.bronze.read()),
    "budget-estimates": lambda lake: estimate_budgets(lake.bronze.read()),
    "genre-proposals": lambda lake: predict_genres(lake.bronze.read()),
}

# CLI argument types, each annotated with its keyword arguments for argparse's add_argument.
BatchId = Annotated[str, {"help": "a name for the batch; repeat it when retrying"}]
BronzeDir = Annotated[
    str, {"help": "a Parquet folder of bronze rows, to which files are only ever added"}
]
Count = Annotated[int, {"type": int, "help": "default: %(default)s"}]
Day = Annotated[
    date | None,
    {"type": date.fromisoformat, "help": "an ingest day, such as 2024-03-19"},
]
Days = Annotated[
    list[date],
    {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "ingest days, such as 2024-03-19",
    },
]
DeliveriesPath = Annotated[
    str, {"help": "a Parquet table of delivery_id, sent_at and movie"}
]
ExtendFlag = Annotated[
    bool,
    {
        "action": "store_true",
        "help": "rebuild no lookup, and mark only the batch's movies",
    },
]
FieldsDDL = Annotated[
    str,
    {"help": "JSON keys and their types, such as 'Rating double, Restored boolean'"},
]
Flag = Annotated[bool, {"action": "store_true"}]
JsonDir = Annotated[str, {"help": "a folder of JSON files"}]
OutputDir = Annotated[str | None, {"help": "a folder that does not exist yet"}]
ReportName = Annotated[str, {"choices": REPORTS}]
StatusRequestsPath = Annotated[
    str, {"help": "a Parquet table of update_id, surrogatekey, status and issued_at"}
]
RunTime = Annotated[
    datetime | None,
    {"type": datetime.fromisoformat, "help": "the ingest time (default: now)"},
]
SourceTag = Annotated[str, {"help": "a name for where the files came from"}]
StatePartitions = Annotated[
    int | None,
    {"type": int, "help": "fixed by the first run (default: shuffle partitions)"},
]
UploadsPath = Annotated[
    str, {"help": "a Parquet table of file_id, uploaded_at and body"}
]


def land_folder(lake: Lake, folder: JsonDir) -> None:
    """Copy a folder's files into the raw folder."""
    print(
        f"landed {landing.land_folder(lake.spark, folder, lake.raw_folder)} files in {lake.raw_folder}"
    )


def land_uploads(lake: Lake, table: UploadsPath) -> None:
    """Write each row of an uploads table as a file in the raw folder."""
    file_count = landing.land_uploads(
        lake.spark.read.schema(UPLOADS).parquet(table), lake.raw_folder
    )
    print(f"landed {file_count} files in {lake.raw_folder}")


def quarantine_files(lake: Lake) -> None:
    """Copy raw files that yield no records into the file quarantine table."""
    quarantine = lake.table("file_quarantine", uploads.FILE_QUARANTINE_SCHEMA)
    uploads.quarantine_bad_files(lake.documents(), quarantine).groupBy(
        "outcome"
    ).count().show()


def rebuild(lake: Lake, run_time: RunTime = None) -> None:
    """Rebuild all five tables from the raw folder only. Records ingested as deliveries are not included."""
    _fail_if_stream_checkpoint_exists(lake)
    refresh.refresh_from_raw(lake, run_time)


def add_folder(
    lake: Lake,
    folder: JsonDir,
    batch_id: BatchId,
    run_time: RunTime = None,
    extend: ExtendFlag = False,
) -> None:
    """Copy a folder of JSON files into the raw folder and load them into all five tables as a new batch."""
    _fail_if_stream_checkpoint_exists(lake)
    landing.land_folder(
        lake.spark, folder, lake.raw_folder, prefix=f"batch_{quote(batch_id, safe='')}_"
    )
    add_batch = refresh.extend_with_batch if extend else refresh.refresh_with_batch
    print(
        add_batch(
            lake, read_raw(lake.spark, folder, lake.declared_record), batch_id, run_time
        )
    )


def add_deliveries(
    lake: Lake,
    table: DeliveriesPath,
    batch_id: BatchId,
    run_time: RunTime = None,
    extend: ExtendFlag = False,
) -> None:
    """Load the records from a deliveries table into all five tables as a new batch."""
    add_batch = refresh.extend_with_batch if extend else refresh.refresh_with_batch
    print(
        add_batch(lake, explode_list(_read_deliveries(lake, table)), batch_id, run_time)
    )


def backfill(lake: Lake, table: DeliveriesPath) -> None:
    """Backfill an empty bronze table from historical deliveries, day by day."""
    bronze.backfill_by_day(lake.bronze, _read_deliveries(lake, table))


def load_tagged(
    lake: Lake, source_tag: SourceTag, batch_id: BatchId, run_time: RunTime = None
) -> None:
    """Load the raw folder, with an inferred schema, into a separate bronze table without surrogate keys."""
    bronze.load_tagged(lake, lake.documents(), source_tag, batch_id, run_time)


def load_all(lake: Lake, batch_id: BatchId) -> None:
    """Load every bronze row into an empty silver table, applying only the runtime rule."""
    silver.load_all(lake.bronze, lake.silver, batch_id)


def load_new(lake: Lake) -> None:
    """Load the bronze rows marked new into silver."""
    silver.load_new_rows(lake.bronze, lake.silver).groupBy("action").count().show()


def load_strictly(lake: Lake, batch_id: BatchId) -> None:
    """Load rows that pass every rule into a separate silver table, and the rest into per-rule quarantine tables."""
    silver.load_with_quarantine(lake, lake.bronze.read(), batch_id)


def split_by_verdict(lake: Lake) -> None:
    """Flatten bronze and write one folder per validation status: clean, quarantined and unknown."""
    silver.write_by_validation_status(lake.bronze.read(), lake.folder("by_verdict"))


def store_distinct(lake: Lake) -> None:
    """Write deduplicated records to a separate silver table."""
    silver.write_distinct_records(lake.bronze.read(), lake.folder("distinct_silver"))


def store_language_keys(lake: Lake) -> None:
    """Write a copy of silver with the language key added to each row."""
    silver.write_with_language_keys(
        lake.silver.read(), lake.languages.read(), lake.folder("keyed_silver")
    )


def release_quarantine(lake: Lake) -> None:
    """Repair quarantined bronze rows and load them into silver."""
    silver.release_quarantine(lake.bronze, lake.silver)


def rebuild_days(lake: Lake, first_day: Day, last_day: Day) -> None:
    """Rebuild the silver partitions for a date range from bronze."""
    silver.rebuild_days(lake.bronze.read(), lake.silver, first_day, last_day)


def rebuild_lookups(lake: Lake, without_duplicates: Flag = False) -> None:
    """Rebuild both lookup tables and the junction table from bronze, optionally using only records that occur once."""
    if without_duplicates:
        normalize.rebuild_lookups_from_non_duplicates(lake, lake.bronze.read())
    else:
        normalize.rebuild_lookups(lake, unnest(lake.bronze.read()))


def extend_lookups(lake: Lake, table: DeliveriesPath, batch_id: BatchId) -> None:
    """Add new entries from deliveries to both lookup tables and the junction table, preserving existing ids."""
    normalize.extend_lookups(lake, _read_deliveries(lake, table), batch_id)


def rebuild_current(lake: Lake) -> None:
    """Rebuild the current movies table from bronze."""
    current.rebuild_current(lake.table("current_movies", MOVIE), lake.bronze.read())


def update_current(lake: Lake, table: DeliveriesPath) -> None:
    """Upsert deliveries into the current movies table."""
    actions = current.upsert_deliveries(
        lake.table("current_movies", MOVIE), _read_deliveries(lake, table)
    )
    actions.groupBy("action").count().show()


def rebuild_masters(lake: Lake) -> None:
    """Rebuild the film master records and the id-to-film mapping."""
    tables = lake.table("film_masters", masters.MASTERS_SCHEMA), lake.table(
        "film_ids", masters.FILM_IDS_SCHEMA
    )
    masters.rebuild_masters(lake.bronze.read(), *tables)


def mark_duplicates(lake: Lake, since: Day = None) -> None:
    """Mark bronze rows as duplicated or non_duplicated, optionally only for movies ingested since a given date."""
    if since:
        status.store_recent_duplicate_marks(lake.bronze, since)
    else:
        status.store_duplicate_marks(lake.bronze)


def merge_statuses(lake: Lake, table: StatusRequestsPath) -> None:
    """Apply a table of status requests to bronze."""
    requests = lake.spark.read.schema(STATUS_REQUESTS).parquet(table)
    status.merge_statuses(lake.bronze, status.get_latest_valid_requests(requests))


def status_backlog(lake: Lake, table: StatusRequestsPath, rows: Count = 50) -> None:
    """Show bronze row counts by day and status according to a table of status requests, latest day first."""
    requests = lake.spark.read.schema(STATUS_REQUESTS).parquet(table)
    backlog.status_backlog(lake.bronze.read(), requests).orderBy(
        "status_day", "status", ascending=False
    ).show(rows)


def convert_seconds(lake: Lake, longest: Count = repairs.MAX_RUNTIME_MINUTES) -> None:
    """Convert silver runtimes to minutes where they exceed --longest but are plausible as seconds."""
    repairs.convert_runtimes_to_minutes(lake.silver, longest)


def repair_budgets(lake: Lake) -> None:
    """Raise low budgets in silver to the minimum and remove rows without a budget."""
    repairs.repair_budgets(lake.silver)


def remove_repeats(lake: Lake) -> None:
    """Repair the runtimes in silver and deduplicate rows that were loaded twice."""
    repairs.remove_repeats(lake.silver)


def repair_genre_names(lake: Lake) -> None:
    """Write a copy of bronze with blank genre names filled in."""
    repairs.repair_genre_names(
        lake.bronze.read(),
        lake.table("bronze_with_genre_names", lake.bronze.schema, DAY),
    )


def compact(lake: Lake, days: Days) -> None:
    """Compact small files in the given daily partitions of bronze and silver."""
    for table in (lake.bronze, lake.silver):
        table.compact(days)


def compact_by_key(lake: Lake, rows_per_file: Count = 1_000_000) -> None:
    """Rewrite bronze partitions whose files are too small, too large or have overlapping key ranges."""
    print(f"rewrote {len(upkeep.compact_by_key(lake.bronze, rows_per_file))} days")


def archive(lake: Lake, cutoff: Day) -> None:
    """Move processed bronze rows that predate the cutoff and exist in silver to the archive."""
    upkeep.archive_old_rows(lake.bronze, lake.silver, lake.archive, cutoff)


def declare_fields(lake: Lake, fields: FieldsDDL) -> None:
    """Add fields to the bronze record schema for future loads. The new fields read as null in existing rows."""
    lake.declare_fields(DataType.fromDDL(fields))
    lake.bronze.register()


def restore_raw(lake: Lake, records_per_file: Count = 1_000) -> None:
    """Restore a lost raw folder by exporting the records in bronze and its archive as JSON files."""
    _fail_if_stream_checkpoint_exists(lake)
    records = lake.bronze.read().union(lake.archive.read())
    export.export_raw(records, lake.raw_folder, records_per_file, lake.declared_record)


def follow_files(lake: Lake, files_per_batch: Count = 100_000) -> None:
    """Append raw files that have arrived since the last run to bronze. Use instead of rebuild and add-folder."""
    checkpoint = lake.checkpoint(_RAW_STREAM)
    if lake.bronze.has_files() and not lake.has_folder(checkpoint):
        raise SystemExit(
            "bronze was filled in another way; a first run would load every raw file into it again"
        )
    documents = stream_documents(lake.spark, lake.raw_folder, files_per_batch)
    load_arriving_files(documents, lake.bronze, checkpoint, lake.declared_record)


def follow_bronze(
    lake: Lake,
    folder: BronzeDir,
    files_per_batch: Count = 1_000,
    state_partitions: StatePartitions = None,
) -> None:
    """Load bronze rows that have arrived since the last run into silver, and mark duplicates."""
    bronze_stream = stream_folder(lake.spark, folder, BRONZE, files_per_batch)
    load_arriving_rows(
        bronze_stream,
        lake.silver,
        lake.table("rejected", BRONZE),
        lake.checkpoint("silver"),
    )
    marks_table = lake.table("duplicate_marks", MARKS, DAY)
    mark_arriving_rows(
        bronze_stream, marks_table, lake.checkpoint("duplicate_marks"), state_partitions
    )


def follow_statuses(
    lake: Lake,
    table: StatusRequestsPath,
    files_per_batch: Count = 1_000,
    state_partitions: StatePartitions = None,
) -> None:
    """Merge status requests that have arrived since the last run into bronze."""
    requests = stream_folder(lake.spark, table, STATUS_REQUESTS, files_per_batch)
    log_table = lake.table("status_log", STATUS_LOG)
    merge_arriving_requests(
        requests, lake.bronze, log_table, lake.checkpoint("statuses"), state_partitions
    )


def follow_deliveries(
    lake: Lake,
    table: DeliveriesPath,
    files_per_batch: Count = 1_000,
    state_partitions: StatePartitions = None,
) -> None:
    """Count genres and rule failures in the deliveries that have arrived since the last run."""
    deliveries = stream_folder(lake.spark, table, DELIVERIES, files_per_batch)
    for name, aggregate in (
        ("genre_usage", genre_usage),
        ("quality_periods", quality_per_period),
    ):
        write_streaming_aggregate(
            aggregate(deliveries),
            lake.folder(name),
            lake.checkpoint(name),
            state_partitions,
        )


def report(
    lake: Lake, name: ReportName, output: OutputDir = None, rows: Count = 50
) -> None:
    """Write a report to a new Parquet folder, or show its first rows."""
    if not (lake.bronze.has_files() or lake.has_folder(lake.raw_folder)):
        raise SystemExit(f"there is no lake at {lake.root}")
    report_df = REPORTS[name](lake)
    if output:
        report_df.write.parquet(output)
    else:
        report_df.show(rows, truncate=60)


def _fail_if_stream_checkpoint_exists(lake: Lake) -> None:
    if lake.has_folder(lake.checkpoint(_RAW_STREAM)):
        raise SystemExit(
            "follow-files loads this lake and would load the same files again; land them and run that"
        )


def _read_deliveries(lake: Lake, path: str) -> DataFrame:
    return lake.spark.read.schema(DELIVERIES).parquet(path)
