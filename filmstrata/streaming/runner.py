"""Helpers for streaming from a folder and running a query in micro-batches."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmstrata.session import (
    SMALL_FILE_SETTINGS,
    changed_settings,
    filter_unset_settings,
)
from filmstrata.sources.raw import file_stream_options

_LOG = logging.getLogger(__name__)

# Without a watermark, state is unbounded, so it must be kept on executor disks rather than in memory.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark launches one listing task per file in a micro-batch.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def stream_folder(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read a folder of Parquet files as a stream. Files may be added to the folder, but not replaced."""
    return (
        spark.readStream.schema(schema)
        .options(**file_stream_options(files_per_batch))
        .parquet(folder)
    )


def run_available_now(
    stream_df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``write_batch(batch_df, batch_id)`` for each available micro-batch, blocking until all are written.

    An interrupted batch is replayed with the same rows and id. The id includes the checkpoint's query id,
    so a stream started from a fresh checkpoint is not mistaken for a replay of an older one.
    ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first run.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}-{epoch_id}")
        _LOG.info("%s: batch %d is stored", checkpoint, epoch_id)

    spark = stream_df.sparkSession
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    defaults = {
        **_ROCKSDB_STATE_SETTINGS,
        **SMALL_FILE_SETTINGS,
        _LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism,
    }
    with changed_settings(spark, filter_unset_settings(spark, defaults)):
        with changed_settings(
            spark,
            (
                {"spark.sql.shuffle.partitions": state_partitions}
                if state_partitions
                else {}
            ),
        ):
            query = (
                writer.option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()
