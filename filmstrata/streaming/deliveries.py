"""Streaming aggregations over deliveries.

Duplicate and late deliveries can arrive at any time, so there is no watermark. The state holds one id per
delivery and one row per group. Deliveries are projected to the aggregation inputs before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.records import project_array_fields
from filmstrata.functions.rules import BUDGET, RUNTIME
from filmstrata.operators.duplicates import deduplicate_by_key
from filmstrata.operators.lookups import is_named
from filmstrata.operators.nesting import explode_list
from filmstrata.schema import RECORD
from filmstrata.sources.table import StoredTable
from filmstrata.streaming.runner import run_available_now


def genre_usage(deliveries: DataFrame) -> DataFrame:
    """Return the entry count and first and last ``sent_at`` per named genre. Accepts batch or streaming input."""
    entries = F.filter(F.flatten(F.array_compact(F.col(RECORD)["genres"])), is_named)
    deduplicated_df = deduplicate_by_key(
        deliveries.select("delivery_id", "sent_at", entries.alias("entries")),
        "delivery_id",
    )
    by_genre = explode_list(
        deduplicated_df, "entries", "entry", keep=["sent_at"]
    ).groupBy("entry.id", "entry.name")
    return by_genre.agg(
        F.count("*").alias("entry_count"),
        F.min("sent_at").alias("first_seen"),
        F.max("sent_at").alias("last_seen"),
    )


def quality_per_period(deliveries: DataFrame, period: str = "6 hours") -> DataFrame:
    """Count deliveries, records and rule failures per ``sent_at`` window. Accepts batch or streaming input."""
    records = project_array_fields("runtime", "budget")

    def count_matching(predicate: Callable[[Column], Column]) -> Column:
        return F.array_size(F.filter(records, predicate))

    counts = {
        "record_count": F.array_size(records),
        "negative_runtimes": count_matching(
            lambda record: record["runtime"] < RUNTIME.minimum
        ),
        "low_budgets": count_matching(lambda record: record["budget"] < BUDGET.minimum),
        "unloadable_records": count_matching(
            lambda record: record["runtime"].isNull() | record["budget"].isNull()
        ),
    }
    deduplicated_df = deduplicate_by_key(
        deliveries.withColumns(counts).select("delivery_id", "sent_at", *counts),
        "delivery_id",
    )
    totals_df = deduplicated_df.groupBy(F.window("sent_at", period)).agg(
        F.count("*").alias("delivery_count"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts)
    )
    return totals_df.select(
        F.col("window.start").alias("window_start"), "delivery_count", *counts
    )


def write_streaming_aggregate(
    aggregate_df: DataFrame,
    path: str,
    checkpoint: str,
    state_partitions: int | None = None,
) -> StoredTable:
    """Overwrite the table at ``path`` with the complete streaming aggregate after every micro-batch."""
    table = StoredTable(
        aggregate_df.sparkSession, path, aggregate_df.schema.toNullable()
    )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        table.overwrite(batch_df, clustered=True)

    run_available_now(
        aggregate_df, checkpoint, write_batch, "complete", state_partitions
    )
    return table
