"""Add lineage metadata (ingestion time and source) to rows."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.schema import DAY, NEW


def resolve_run_time(run_time: datetime | None = None) -> datetime:
    """Return ``run_time`` in UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if run_time is None:
        return datetime.now(timezone.utc)
    return (
        run_time.astimezone(timezone.utc)
        if run_time.tzinfo
        else run_time.replace(tzinfo=timezone.utc)
    )


def add_ingest_metadata(
    rows: DataFrame, run_time: datetime | None = None, source_tag: str | None = None
) -> DataFrame:
    """Add ``ingesttime``, the status ``new``, the ingest date and, if given, ``source_tag`` as ``resource``."""
    ingest_time = resolve_run_time(run_time)
    tagged = (
        rows
        if source_tag is None
        else rows.select(F.lit(source_tag).alias("resource"), "*")
    )
    return tagged.withColumns(
        {
            "ingesttime": F.lit(ingest_time),
            "status": F.lit(NEW),
            DAY: F.lit(ingest_time.date()),
        }
    )


def filter_by_status(rows: DataFrame, status: str) -> DataFrame:
    """Return the rows whose status exactly matches ``status``."""
    return rows.where(F.col("status") == status)
