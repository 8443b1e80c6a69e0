"""Bronze ingestion: store records unmodified, with a surrogate key and lineage metadata."""

from datetime import date, datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from filmstrata.functions.dates import utc_date
from filmstrata.lake import Lake
from filmstrata.operators.lineage import resolve_run_time, add_ingest_metadata
from filmstrata.operators.nesting import explode_list
from filmstrata.operators.numbering import get_max_id, number_and_count, number_rows
from filmstrata.schema import DAY, KEY, NEW, RECORD
from filmstrata.session import materialize
from filmstrata.sources.raw import parse_inferred_records
from filmstrata.sources.table import StoredTable, save_table


class Batch(NamedTuple):
    """The key range and ingest date of a bronze batch. An empty batch has ``last_key < first_key``."""

    first_key: int
    last_key: int
    day: str

    def holds_row(self) -> Column:
        """Return a predicate matching this batch's rows. Filtering on it scans a single partition."""
        return (F.col(DAY) == date.fromisoformat(self.day)) & F.col(KEY).between(
            self.first_key, self.last_key
        )


def append_batch(
    bronze: StoredTable,
    records: DataFrame,
    batch_id: str,
    run_time: datetime | None = None,
    in_record_order: bool = True,
    last_key: int | None = None,
) -> Batch:
    """Append records with status ``new`` and consecutive keys starting after the current maximum.

    Idempotent per ``batch_id``: replaying a committed batch appends nothing and returns the same ``Batch``.
    Pass the maximum key as ``last_key``, if known, to avoid scanning for it.
    """
    receipt = bronze.receipt(batch_id)
    if receipt is None:
        ingest_time = resolve_run_time(run_time)
        max_key = get_max_id(bronze.read(), KEY) if last_key is None else last_key
        keyed_df, count = number_and_count(
            records, KEY, [RECORD] if in_record_order else [], max_key
        )
        receipt = Batch(
            max_key + 1, max_key + count, ingest_time.date().isoformat()
        )._asdict()
        bronze.append(
            add_ingest_metadata(keyed_df, ingest_time),
            batch_id,
            receipt,
            clustered=True,
        )
    bronze.register()
    return Batch(**receipt)


def backfill_by_day(
    bronze: StoredTable, deliveries: DataFrame, days_per_write: int = 31
) -> None:
    """Backfill historical deliveries as one batch per send date, with keys consecutive across days.

    Each day's key offset is the cumulative record count of the preceding days. This lets one Spark
    job load many days, and a restart assigns the same keys to any days that are still missing.
    """
    dated_df = deliveries.withColumn(DAY, utc_date(F.col("sent_at")))
    daily_totals = _collect_daily_totals(dated_df)
    key_offsets = dict(
        zip(
            (day[DAY] for day in daily_totals),
            accumulate((day.records for day in daily_totals), initial=0),
        )
    )
    loaded_days = {row[DAY] for row in bronze.read().select(DAY).distinct().collect()}
    missing_days = [
        day for day in daily_totals if day.records and day[DAY] not in loaded_days
    ]
    for start in range(0, len(missing_days), days_per_write):
        chunk = missing_days[start : start + days_per_write]
        row_offsets = accumulate((day.records for day in chunk), initial=0)
        key_shifts = {
            day[DAY]: key_offsets[day[DAY]] - offset
            for day, offset in zip(chunk, row_offsets)
        }
        deduplicated_df = dated_df.where(
            F.col(DAY).isin(list(key_shifts))
        ).dropDuplicates(["delivery_id"])
        numbered_df = number_rows(
            explode_list(deduplicated_df, keep=[DAY]), KEY, [DAY, RECORD]
        )
        lineage_columns = {
            KEY: F.col(KEY) + _lookup_by_day(key_shifts),
            "ingesttime": F.timestamp_micros(
                _lookup_by_day({day[DAY]: day.last_sent for day in chunk})
            ),
            "status": F.lit(NEW),
        }
        bronze.append(numbered_df.withColumns(lineage_columns), clustered=True)
    bronze.register()


def load_tagged(
    lake: Lake,
    documents: DataFrame,
    source_tag: str,
    batch_id: str,
    run_time: datetime | None = None,
    table_name: str = "bronze",
) -> tuple[StoredTable, dict[str, str]]:
    """Infer the documents' schema and load all fields into a bronze table without surrogate keys.

    Appends the rows to the lake's ``tagged_bronze`` folder and overwrites ``table_name`` with them.
    Returns the ``tagged_bronze`` table and a mapping from JSON keys to column names.
    Rejects a batch whose fields differ from those of earlier batches.
    """
    records, column_names = parse_inferred_records(documents)
    tagged_df = add_ingest_metadata(
        materialize(records.hint("rebalance")), run_time, source_tag
    )
    path = lake.folder("tagged_bronze")
    bronze = save_table(
        tagged_df,
        path,
        "append",
        partition_column=DAY,
        clustered=True,
        batch_id=batch_id,
    )
    save_table(
        tagged_df,
        lake.folder(f"named_{table_name}"),
        "overwrite",
        lake.catalog_name(table_name),
        clustered=True,
    )
    return bronze, column_names


def build_key_mapping(bronze: DataFrame) -> DataFrame:
    """Map each ``old_key`` to a sequential ``new_key`` starting at 1, ordered by record and then by old key."""
    numbered_df = number_rows(bronze, "new_key", [RECORD, KEY], keep=[KEY])
    return numbered_df.select(F.col(KEY).alias("old_key"), "new_key")


def _collect_daily_totals(dated_df: DataFrame) -> list[Row]:
    """Collect each day's record count and latest send time in epoch microseconds, sorted by day."""
    sizes = dated_df.select(
        "delivery_id", DAY, "sent_at", F.array_size(F.col(RECORD)["id"]).alias("size")
    ).distinct()
    totals = sizes.groupBy(DAY).agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("records"),
        F.unix_micros(F.max("sent_at")).alias("last_sent"),
    )
    return sorted(totals.collect())


def _lookup_by_day(values_by_day: dict[date, int]) -> Column:
    days = F.array(*map(F.lit, values_by_day))
    return F.map_from_arrays(
        days, F.array(*(F.lit(n).cast("bigint") for n in values_by_day.values()))
    )[F.col(DAY)]
