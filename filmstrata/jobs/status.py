"""Update the status of existing bronze rows, without changing other columns or inserting or deleting rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.records import record_digest
from filmstrata.functions.rules import RUNTIME
from filmstrata.operators.bitmaps import sieve
from filmstrata.operators.duplicates import mark_duplicates
from filmstrata.operators.joins import measure
from filmstrata.operators.nesting import explode_list, unnest
from filmstrata.schema import (
    DAY,
    DUPLICATED,
    KEY,
    PROCESSED_STATUSES,
    LOADED,
    QUARANTINED,
)
from filmstrata.sources.edits import merge_into, update, update_by_key
from filmstrata.sources.table import StoredTable


def runtime_outcome() -> Column:
    """Return ``loaded`` if the runtime rule passes, ``quarantined`` if it fails, or null for a null runtime."""
    return F.when(RUNTIME.passes(), LOADED).when(RUNTIME.fails(), QUARANTINED)


def runtime_outcomes(bronze: DataFrame) -> DataFrame:
    """Build a merge source with the key and runtime validation status of each row with a non-null runtime."""
    with_runtime_df = unnest(bronze).where(F.col(RUNTIME.field).isNotNull())
    return with_runtime_df.select(KEY, runtime_outcome().alias("status"))


def merge_statuses(bronze: StoredTable, source: DataFrame) -> None:
    """Merge statuses from ``source`` into bronze by key. Matched keys must be unique in the source."""
    merge_into(bronze, source, KEY, ["status"])


def merge_statuses_by_record(bronze: StoredTable, source: DataFrame) -> None:
    """Merge statuses from ``source`` into bronze by record digest. Matched records must be unique in the source."""
    _merge_by_digest(bronze, source.select(record_digest().alias("match"), "status"))


def mark_redelivered_as_duplicates(bronze: StoredTable, deliveries: DataFrame) -> None:
    """Mark bronze rows as ``duplicated`` if their record exactly matches one in ``deliveries``."""
    digests = explode_list(deliveries).select(record_digest().alias("match")).distinct()
    _merge_by_digest(bronze, digests.withColumn("status", F.lit(DUPLICATED)))


def set_own_status(bronze: StoredTable, status: Column) -> None:
    """Set each row's status from an expression over its columns and record fields. Null keeps the current status.

    Equivalent to merging bronze into itself by key, so no join is needed.
    """
    update(bronze, "status", F.coalesce(status, F.col("status")), widen=unnest)


def store_duplicate_marks(bronze: StoredTable) -> None:
    """Mark every bronze row with a non-null record as ``duplicated`` or ``non_duplicated``."""
    update_by_key(bronze, KEY, ["status"], mark_duplicates)


def store_recent_duplicate_marks(bronze: StoredTable, start_date: date) -> None:
    """Recompute the duplicate statuses affected by rows ingested on or after ``start_date``."""
    update_related_duplicate_statuses(bronze, F.col(DAY) >= start_date)


def update_related_duplicate_statuses(bronze: StoredTable, is_added: Column) -> None:
    """Recompute duplicate statuses for all rows sharing a movie id (null-safe) with a row matching ``is_added``.

    Identical records have the same id, so the added rows cannot affect any other status. Other records
    are not hashed or shuffled, except for a few false positives when there are too many ids to broadcast.
    """

    def mark_related_duplicates(bronze_df: DataFrame) -> DataFrame:
        flattened_df = unnest(bronze_df)
        added_ids = measure(flattened_df.where(is_added).select("id").distinct(), "id")
        if added_ids.small:
            return mark_duplicates(
                added_ids.join_onto(flattened_df, ["id"], "left_semi", null_safe=True)
            )
        candidates = sieve(flattened_df, added_ids.rows)
        matched_keys = added_ids.join_onto(
            candidates.select(KEY, "id"), ["id"], "left_semi", null_safe=True
        )
        return mark_duplicates(candidates).join(matched_keys, KEY, "left_semi")

    update_by_key(bronze, KEY, ["status"], mark_related_duplicates)


def get_latest_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the latest valid status request per key from a batch or streaming DataFrame.

    Matches the result of sequential merges: the latest ``issued_at`` wins, and ties go to the later refresh stage.
    """
    statuses = F.array(*map(F.lit, PROCESSED_STATUSES))
    valid_df = requests.where(
        F.col(KEY).isNotNull() & F.col("status").isin(*PROCESSED_STATUSES)
    )
    sort_key = F.struct(
        "issued_at",
        F.array_position(statuses, F.col("status")).cast("int").alias("step"),
    )
    latest_df = valid_df.groupBy(KEY).agg(F.max(sort_key).alias("last"))
    return latest_df.select(
        KEY,
        F.element_at(statuses, F.col("last.step")).alias("status"),
        "last.issued_at",
    )


def _merge_by_digest(bronze: StoredTable, source: DataFrame) -> None:
    merge_into(bronze, source, KEY, ["status"], match=record_digest())
