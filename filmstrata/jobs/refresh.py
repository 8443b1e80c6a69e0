"""Full and incremental refreshes of all tables in a lake."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.jobs.bronze import Batch, append_batch
from filmstrata.jobs.normalize import add_to_lookups, rebuild_lookups
from filmstrata.jobs.status import (
    store_duplicate_marks,
    update_related_duplicate_statuses,
)
from filmstrata.lake import Lake
from filmstrata.operators.duplicates import number_and_mark_duplicates
from filmstrata.operators.lineage import add_ingest_metadata
from filmstrata.operators.nesting import unnest
from filmstrata.operators.quality import to_silver_rows
from filmstrata.session import run_concurrently
from filmstrata.sources.raw import read_raw


def refresh_from_raw(lake: Lake, run_time: datetime | None = None) -> None:
    """Rebuild and register all five tables from the raw folder, leaving the raw files unchanged.

    Overwrites any output from previous or interrupted runs. Each table is written once: duplicate
    marking would overwrite every ``loaded`` and ``quarantined`` status anyway, so bronze is
    written directly with its final statuses.
    """
    lake.create_database()
    ingested_df = add_ingest_metadata(
        number_and_mark_duplicates(
            read_raw(lake.spark, lake.raw_folder, lake.declared_record)
        ),
        run_time,
    )

    def write_bronze_and_lookups() -> None:
        lake.bronze.overwrite(
            ingested_df.withColumn("status", F.coalesce("mark", "status")),
            clustered=True,
        )
        lake.bronze.register()
        rebuild_lookups(lake, unnest(lake.bronze.read()))

    def write_silver() -> None:
        lake.silver.overwrite(to_silver_rows(ingested_df), clustered=True)
        lake.silver.register()

    run_concurrently(lake.spark, write_bronze_and_lookups, write_silver)


def refresh_with_batch(
    lake: Lake, records: DataFrame, batch_id: str, run_time: datetime | None = None
) -> Batch:
    """Append a batch to bronze and silver, rebuild the lookups and recompute duplicate statuses.

    Both appends are idempotent per ``batch_id`` and the other stages are recomputed from bronze,
    so retrying after a failure at any stage produces the same tables.
    """
    lake.create_database()
    batch = append_batch(lake.bronze, records, batch_id, run_time)
    bronze_df = lake.bronze.read()
    run_concurrently(
        lake.spark,
        lambda: _append_to_silver(lake, bronze_df.where(batch.holds_row()), batch_id),
        lambda: rebuild_lookups(lake, unnest(bronze_df)),
    )
    store_duplicate_marks(lake.bronze)
    return batch


def extend_with_batch(
    lake: Lake, records: DataFrame, batch_id: str, run_time: datetime | None = None
) -> Batch:
    """Load a batch like ``refresh_with_batch``, but incrementally, without rebuilding any table.

    Appends to the lookup and junction tables, preserving existing ids, and recomputes duplicate statuses
    only for movies in the batch. Incorrect or missing data for other movies is not repaired.
    """
    lake.create_database()
    batch = append_batch(lake.bronze, records, batch_id, run_time)
    batch_df = lake.bronze.read().where(batch.holds_row())
    run_concurrently(
        lake.spark,
        lambda: _append_to_silver(lake, batch_df, batch_id),
        lambda: add_to_lookups(lake, unnest(batch_df), batch_id),
    )
    update_related_duplicate_statuses(lake.bronze, batch.holds_row())
    return batch


def _append_to_silver(lake: Lake, batch_df: DataFrame, batch_id: str) -> None:
    lake.silver.append(to_silver_rows(batch_df), batch_id, clustered=True)
    lake.silver.register()
