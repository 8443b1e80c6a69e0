"""Databases and external tables in the Spark catalog."""

import threading

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Registration is not atomic: a concurrent job could find the table missing between statements.
_CATALOG_LOCK = threading.Lock()


def create_database(
    spark: SparkSession, name: str, location: str | None = None, use: bool = False
) -> None:
    """Create a database if it does not exist. If ``use`` is set, also make it the session's current database."""
    location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}{location_clause}"
    )
    if use:
        spark.sql(f"USE {_quote_identifier(name)}")


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_column: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Register the files at ``location`` as external table ``name``, replacing any existing entry.

    Dropping an external table keeps its files. Dropping a managed table would delete them, so this
    raises ``ValueError`` if ``name`` is a managed table.
    """
    table = _table_identifier(spark, name)
    partition_clause = (
        f"PARTITIONED BY ({_quote_identifier(partition_column)})"
        if partition_column
        else ""
    )
    definition = f"({schema.toDDL()}) USING {file_format} {partition_clause} LOCATION {_quote_literal(location)}"
    with _CATALOG_LOCK:
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table")
            spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE TABLE {table} {definition}")
        if partition_column:
            spark.catalog.recoverPartitions(table)


def refresh_table(spark: SparkSession, name: str) -> None:
    """Invalidate the session's cached file listing for a table, if the table is registered."""
    table = _table_identifier(spark, name)
    with _CATALOG_LOCK:
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)


def _table_identifier(spark: SparkSession, name: str) -> str:
    """Return the quoted, database-qualified table name, so it cannot resolve to a temporary view."""
    return _quote_identifier(
        name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
    )


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
