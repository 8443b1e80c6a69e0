"""Load silver from bronze: flatten records, apply data quality rules and repair values where needed."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.dates import inclusive_date_range
from filmstrata.functions.rules import RULES, RUNTIME, Rule, is_loadable
from filmstrata.jobs.status import runtime_outcome, set_own_status
from filmstrata.lake import Lake
from filmstrata.operators.duplicates import group_by_record
from filmstrata.operators.joins import measure
from filmstrata.operators.lineage import filter_by_status
from filmstrata.operators.lookups import prepare_language_lookup, with_language_key
from filmstrata.operators.nesting import unnest
from filmstrata.operators.quality import (
    repair_invalid_values,
    route_by_quality,
    to_silver_rows,
    with_checks,
)
from filmstrata.operators.slicing import is_clustered
from filmstrata.schema import DAY, FIELDS, KEY, LOADED, NEW, QUARANTINED, SILVER
from filmstrata.session import materialize, run_concurrently
from filmstrata.sources.edits import upsert
from filmstrata.sources.table import StoredTable, save_table


def load_all(bronze: StoredTable, silver: StoredTable, batch_id: str) -> None:
    """Append all bronze rows with a runtime to silver, repairing negative runtimes, and update their bronze status."""
    silver.append(to_silver_rows(bronze.read(), [RUNTIME]), batch_id, clustered=True)
    run_concurrently(
        bronze.spark, silver.register, lambda: set_own_status(bronze, runtime_outcome())
    )


def load_with_quarantine(
    lake: Lake, bronze: DataFrame, batch_id: str, rules: Sequence[Rule] = RULES
) -> StoredTable:
    """Append valid rows to a separate silver table, and each rule's failing rows, after repair, to a quarantine.

    Uses a single write partitioned by ``destination`` and registers the partition of valid rows as
    table ``silver``. Returns the full partitioned table.
    """
    routed_df = route_by_quality(unnest(bronze).select(*SILVER.names), "silver", rules)
    path = lake.folder("strict")
    routed_table = save_table(
        routed_df,
        path,
        "append",
        partition_column="destination",
        clustered=True,
        batch_id=batch_id,
    )
    lake.table("strict/destination=silver", SILVER, name="silver").register()
    return routed_table


def load_new_rows(bronze: StoredTable, silver: StoredTable) -> DataFrame:
    """Append bronze rows with status ``new`` that are missing from silver, then update their status.

    If a run fails between the two writes, a retry finds the rows in silver and only updates their status.
    Returns each new row's key, the ``action`` taken and, for appended rows, the silver runtime and budget.
    """
    pending_df = filter_by_status(bronze.read(), NEW)
    loaded_keys = pending_df.select(KEY).join(
        silver.read().select(KEY).distinct(), KEY, "left_semi"
    )
    loaded_lookup = measure(loaded_keys.withColumn("present", F.lit(True)), KEY)
    flagged_df = loaded_lookup.join_onto(unnest(pending_df), [KEY])
    action = (
        F.when(F.col("present"), "already_loaded")
        .when(is_loadable(), "appended")
        .otherwise("skipped")
    )
    repaired_df = repair_invalid_values(flagged_df).withColumn("action", action)
    should_append = F.col("action") == "appended"
    value_columns = [
        F.when(should_append, F.col(rule.field)).alias(rule.field) for rule in RULES
    ]
    outcomes, _ = run_concurrently(
        bronze.spark,
        lambda: materialize(repaired_df.select(KEY, "action", *value_columns)),
        lambda: silver.append(
            repaired_df.where(should_append), clustered=loaded_lookup.small
        ),
    )
    update_status = partial(
        set_own_status, bronze, F.when(F.col("status") == NEW, runtime_outcome())
    )
    run_concurrently(bronze.spark, silver.register, update_status)
    return outcomes


def release_quarantine(bronze: StoredTable, silver: StoredTable) -> None:
    """Repair quarantined bronze rows, upsert them into silver by key and mark them ``loaded``.

    Silver is written first, so an interrupted run leaves the rows quarantined and the upsert is safe to retry.
    """
    upsert(silver, to_silver_rows(filter_by_status(bronze.read(), QUARANTINED)), KEY)
    update_status = partial(
        set_own_status,
        bronze,
        F.when((F.col("status") == QUARANTINED) & is_loadable(), LOADED),
    )
    run_concurrently(bronze.spark, silver.register, update_status)


def rebuild_days(
    bronze: DataFrame, silver: StoredTable, start_date: date, end_date: date
) -> None:
    """Rebuild only the silver partitions from ``start_date`` to ``end_date``, inclusive."""
    in_range_df = bronze.where(F.col(DAY).between(start_date, end_date))
    silver.replace(
        to_silver_rows(in_range_df),
        inclusive_date_range(start_date, end_date),
        is_clustered(in_range_df, DAY),
    )
    silver.register()


def write_distinct_records(bronze: DataFrame, path: str) -> StoredTable:
    """Write a silver table of deduplicated loadable records, keeping the key and date of the earliest ingestion."""
    first_seen = F.min(F.struct("ingesttime", KEY, DAY)).alias("first")
    grouped_df = group_by_record(unnest(bronze).where(is_loadable()), first_seen)
    deduplicated_df = repair_invalid_values(unnest(grouped_df)).select(
        f"first.{KEY}", f"first.{DAY}", "copies", *FIELDS
    )
    return save_table(deduplicated_df, path, "overwrite", partition_column=DAY)


def write_with_language_keys(
    silver: DataFrame, languages: DataFrame, path: str
) -> StoredTable:
    """Write silver with a foreign key to the language lookup. The key is null for unmatched languages."""
    lookup = prepare_language_lookup(languages)
    clustered = lookup.small and is_clustered(silver, DAY)
    return save_table(
        with_language_key(silver, lookup),
        path,
        "overwrite",
        partition_column=DAY,
        clustered=clustered,
    )


def write_by_validation_status(
    bronze: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> StoredTable:
    """Write all bronze rows, flattened and unrepaired, partitioned by ``verdict`` in one pass without a shuffle."""
    validated_df = with_checks(unnest(bronze).select(KEY, *FIELDS), rules)
    return save_table(
        validated_df, path, "overwrite", partition_column="verdict", clustered=True
    )
