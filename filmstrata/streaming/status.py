"""Merge a stream of status requests into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, TimestampType

from filmstrata.jobs.status import merge_statuses, get_latest_valid_requests
from filmstrata.schema import struct_of
from filmstrata.session import materialize, run_concurrently
from filmstrata.sources.table import StoredTable
from filmstrata.streaming.runner import run_available_now

STATUS_LOG = struct_of(
    surrogatekey=LongType(), status=StringType(), issued_at=TimestampType()
)


def merge_arriving_requests(
    requests_df: DataFrame,
    bronze: StoredTable,
    status_log: StoredTable,
    checkpoint: str,
    state_partitions: int | None = None,
) -> None:
    """Apply the latest status request to each bronze row, and append those requests to ``status_log``.

    The streaming state holds the latest request per key. Each micro-batch merges that request rather than
    the one that just arrived, so neither a late request nor a replay can overwrite a newer status.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        latest_df = materialize(batch_df)
        run_concurrently(
            bronze.spark,
            lambda: merge_statuses(bronze, latest_df),
            lambda: status_log.append(latest_df, batch_id),
        )

    run_available_now(
        get_latest_valid_requests(requests_df),
        checkpoint,
        write_batch,
        "update",
        state_partitions,
    )
