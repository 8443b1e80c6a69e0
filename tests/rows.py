"""Helpers for building test rows and small DataFrames."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from filmstrata.schema import FIELDS


def feb_timestamp(day: int, hour: int = 0, microsecond: int = 0) -> datetime:
    """Return a UTC timestamp in February 2024."""
    return datetime(2024, 2, 1, hour, tzinfo=timezone.utc) + timedelta(
        days=day - 1, microseconds=microsecond
    )


def movie(movie_id: int | None = 1, **overrides) -> dict:
    """Build a movie record, applying ``overrides`` to defaults that pass both data quality rules."""
    defaults = {
        "id": movie_id,
        "title": f"Film {movie_id}",
        "runtime": 90,
        "budget": 2e6,
    }
    return dict.fromkeys(FIELDS) | defaults | overrides


def genres(*entries: tuple | None) -> list:
    return [entry and {"id": entry[0], "name": entry[1]} for entry in entries]


def bronze_row(
    key: int, record: dict | None, status: str = "new", day: int = 1
) -> dict:
    lineage = {
        "ingesttime": feb_timestamp(day),
        "status": status,
        "p_ingestdate": feb_timestamp(day).date(),
    }
    return {"surrogatekey": key, "movie": record, **lineage}


def silver_row(key: int, record: dict, day: int = 1) -> dict:
    return {"surrogatekey": key, "p_ingestdate": feb_timestamp(day).date(), **record}


def delivery(delivery_id: int, sent_at: datetime, records: list | None) -> dict:
    return {"delivery_id": delivery_id, "sent_at": sent_at, "movie": records}


def status_request(
    update_id: int, key: int | None, status: str | None, day: int = 1
) -> dict:
    return {
        "update_id": update_id,
        "surrogatekey": key,
        "status": status,
        "issued_at": feb_timestamp(day),
    }


def upload(file_id: int, body: str, day: int = 1) -> dict:
    return {"file_id": file_id, "uploaded_at": feb_timestamp(day), "body": body}


def document(*records) -> str:
    return json.dumps({"movie": records}, indent=2)


def arrow_table(rows: list, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def data_files(table_dir: str) -> set[str]:
    """Return a table's data file paths relative to ``table_dir``. Rewriting a partition changes its file names."""
    return {
        str(path.relative_to(table_dir)) for path in Path(table_dir).rglob("part-*")
    }
