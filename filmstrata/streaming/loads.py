"""Streaming loads from raw files to bronze and from bronze to silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructType

from filmstrata.functions.rules import fails_any, is_loadable
from filmstrata.jobs.bronze import append_batch
from filmstrata.operators.lineage import filter_by_status
from filmstrata.operators.nesting import unnest
from filmstrata.operators.quality import get_clean_and_repaired_rows
from filmstrata.schema import BRONZE, DECLARED_RECORD, NEW, SILVER, struct_of
from filmstrata.session import run_concurrently
from filmstrata.sources.raw import parse_declared_records
from filmstrata.sources.table import StoredTable
from filmstrata.streaming.runner import run_available_now

# These audit columns are populated if the target table has them. Plain bronze and silver tables work as well.
TRACED_BRONZE = StructType(
    [*BRONZE, *struct_of(file_id=LongType(), record_pos=IntegerType())]
)
TRACED_SILVER = StructType([*SILVER, *struct_of(repaired=BooleanType())])


def load_arriving_files(
    documents_df: DataFrame,
    bronze: StoredTable,
    checkpoint: str,
    declared: StructType = DECLARED_RECORD,
) -> None:
    """Append the records of each incoming file to bronze exactly once, with consecutive surrogate keys.

    Keys need not follow record order here, so they are assigned without sorting the micro-batch.
    """
    last_key = None

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        nonlocal last_key
        is_replay = bronze.receipt(batch_id) is not None
        append_result = append_batch(
            bronze,
            batch_df.hint("rebalance"),
            batch_id,
            in_record_order=False,
            last_key=last_key,
        )
        # Other jobs may have assigned keys since a replayed batch was first committed.
        last_key = None if is_replay else append_result.last_key

    run_available_now(
        parse_declared_records(documents_df, ["file_id"], declared),
        checkpoint,
        write_batch,
    )


def load_arriving_rows(
    bronze_df: DataFrame, silver: StoredTable, quarantine: StoredTable, checkpoint: str
) -> None:
    """Append each incoming ``new`` bronze row exactly once: to silver with any repairs, or to quarantine unchanged.

    Each table tracks its committed batches, so it is safe to retry after a failure between the two writes.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        flattened_df = unnest(batch_df).withColumn(
            "repaired", F.coalesce(fails_any(), F.lit(False))
        )
        run_concurrently(
            silver.spark,
            lambda: silver.append(get_clean_and_repaired_rows(flattened_df), batch_id),
            lambda: quarantine.append(flattened_df.where(~is_loadable()), batch_id),
        )

    run_available_now(filter_by_status(bronze_df, NEW), checkpoint, write_batch)
    silver.register()
