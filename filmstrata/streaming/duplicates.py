"""Incrementally flag duplicates in a stream of bronze rows.

The flags live in a separate narrow table (``MARKS``) that stores a digest instead of the full record. The
streaming state holds the minimum and maximum key per digest, which is enough to flag a row. Existing
flags are rechecked only for records that were already seen in an earlier micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from filmstrata.functions.records import record_digest
from filmstrata.operators.bitmaps import sieve
from filmstrata.operators.joins import JoinSide, measure
from filmstrata.schema import DAY, DUPLICATED, KEY, NON_DUPLICATED, struct_of
from filmstrata.session import materialize
from filmstrata.sources.edits import in_key_range, update_by_key
from filmstrata.sources.table import StoredTable
from filmstrata.streaming.runner import run_available_now

MARKS = struct_of(
    surrogatekey=LongType(),
    record=BinaryType(),
    status=StringType(),
    first_key=LongType(),
    p_ingestdate=DateType(),
)


def mark_arriving_rows(
    bronze_df: DataFrame,
    flags_table: StoredTable,
    checkpoint: str,
    state_partitions: int | None = None,
) -> None:
    """Set the duplicate flag of each incoming row, and update earlier rows when a duplicate of them arrives.

    A record is duplicated if it has two distinct keys, so a redelivered row is not a duplicate of itself.
    The table and the checkpoint must stay in sync: reset both or neither.
    """
    rows = bronze_df.select(KEY, record_digest().alias("record"), "status", DAY)
    state_df = rows.groupBy("record").agg(
        F.min(KEY).alias("smallest_key"),
        F.max(KEY).alias("greatest_key"),
        F.count("*").alias("sightings"),
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        rows_and_state_df = materialize(batch_df)
        records = measure(_summarize_batch_records(rows_and_state_df))
        incoming_df = rows_and_state_df.where(F.col(KEY).isNotNull()).select(
            *rows.columns
        )
        if flags_table.has_files():
            _update_stale_marks(flags_table, records)
            existing_keys_df = (
                flags_table.read().where(in_key_range(incoming_df, KEY)).select(KEY)
            )
            incoming_df = incoming_df.join(
                sieve(existing_keys_df, incoming_df.select(KEY)), KEY, "left_anti"
            )
        flags_table.append(
            _with_marks(incoming_df.dropDuplicates([KEY]), records, "left"), batch_id
        )

    run_available_now(
        rows.unionByName(state_df, allowMissingColumns=True),
        checkpoint,
        write_batch,
        "update",
        state_partitions,
    )


def _summarize_batch_records(rows_and_state_df: DataFrame) -> DataFrame:
    """Return each digest's key range, ``mark`` (flag), ``known`` (seen before) and ``came`` (min key in this batch)."""
    min_key = F.min("smallest_key")
    max_key = F.max("greatest_key")
    return (
        rows_and_state_df.where(F.col("record").isNotNull())
        .groupBy("record")
        .agg(
            min_key.alias("smallest_key"),
            max_key.alias("greatest_key"),
            F.when(min_key < max_key, DUPLICATED)
            .otherwise(NON_DUPLICATED)
            .alias("mark"),
            (F.max("sightings") > F.count(KEY)).alias("known"),
            (F.min(KEY) == min_key).alias("came"),
        )
    )


def _update_stale_marks(flags_table: StoredTable, records: JoinSide) -> None:
    """Update the existing duplicate flags invalidated by a micro-batch.

    This covers previously unique rows, and all rows of a record whose minimum key arrived late.
    Other existing duplicates are skipped, so frequent records are not reshuffled in every micro-batch.
    """
    duplicates_df = records.rows.where(F.col("known") & (F.col("mark") == DUPLICATED))
    min_key, max_key = duplicates_df.agg(
        F.min("smallest_key"), F.max("greatest_key")
    ).first()
    if min_key is None:
        return
    stale_statuses = F.when(
        F.col("came"), F.lit([NON_DUPLICATED, DUPLICATED])
    ).otherwise(F.lit([NON_DUPLICATED]))
    candidates_df = duplicates_df.select(
        "record", F.explode(stale_statuses).alias("status")
    )

    def recompute_flags(existing_df: DataFrame) -> DataFrame:
        return _with_marks(
            sieve(
                existing_df.where(F.col(KEY).between(min_key, max_key)), candidates_df
            ),
            records,
            "inner",
        )

    update_by_key(flags_table, KEY, ["status", "first_key"], recompute_flags)


def _with_marks(rows: DataFrame, records: JoinSide, how: str) -> DataFrame:
    flag_columns = {
        "status": F.coalesce("mark", "status"),
        "first_key": F.col("smallest_key"),
    }
    return records.join_onto(rows, ["record"], how).withColumns(flag_columns)
