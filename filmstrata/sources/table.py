"""File-based tables with writes that are safe to interrupt and retry.

Only one job may access a table at a time.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from filmstrata.sources.catalog import refresh_table, register_table
from filmstrata.sources.filesystem import FileSystem
from filmstrata.sources.staging import TableChange, StagingArea

# Types whose values Python formats the same way Spark does in partition folder names.
_PARTITION_TYPES = (DateType, IntegralType, StringType)

# Spark's placeholder for null in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The source file path column added by ``read_with_files``.
FILE_COLUMN = "_file"


@dataclass(frozen=True)
class StoredTable:
    """A table stored in the folder ``path``. Columns that are not in ``schema`` are dropped on write.

    Writes first rebalance the rows into evenly sized files per partition. Pass ``clustered=True`` to skip
    that shuffle if each task holds only a few partitions, e.g. after reading a similarly partitioned table.
    ``file_format`` must store all rows in plain data files, as ``parquet`` and ``orc`` do.
    ``rows_per_file`` limits the number of rows in each output file; 0 means no limit.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str | None = None
    name: str | None = None
    file_format: str = "parquet"
    rows_per_file: int = 0

    def __post_init__(self) -> None:
        if self.partition_column and not isinstance(
            self.schema[self.partition_column].dataType, _PARTITION_TYPES
        ):
            raise TypeError(
                f"{self.partition_column} must hold dates, whole numbers or texts to partition by"
            )

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing was written yet. Re-read after every write."""
        self._finish_pending()
        if not self._files.exists(self.path):
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
            )
        return self.spark.read.load(self.path, self.file_format, self.schema).select(
            *self.schema.names
        )

    def read_with_files(self) -> DataFrame:
        """Read the table with each row's source file path in ``FILE_COLUMN``."""
        if not self.has_files():
            return self.read().withColumn(FILE_COLUMN, F.lit(None).cast("string"))
        df = self.spark.read.load(self.path, self.file_format, self.schema)
        return df.select(
            *self.schema.names, F.col("_metadata.file_path").alias(FILE_COLUMN)
        )

    def has_files(self) -> bool:
        """Return whether the table folder contains any files."""
        self._finish_pending()
        return bool(self._files.names_in(self.path))

    def append(
        self,
        rows: DataFrame,
        batch_id: str | None = None,
        receipt: Mapping[str, Any] | None = None,
        clustered: bool = False,
    ) -> None:
        """Append rows. The write is idempotent per ``batch_id``: appending the same batch again is a no-op."""
        if batch_id is None or self.receipt(batch_id) is None:
            self._change(
                rows,
                clustered,
                TableChange(batch_id=batch_id, receipt=dict(receipt or {})),
            )

    def receipt(self, batch_id: str) -> Mapping[str, Any] | None:
        """Return the commit metadata of a batch, or ``None`` if it has not been appended."""
        self._finish_pending()
        change = self._staging.change_of_batch(batch_id)
        return change.receipt if change else None

    def overwrite(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table and reset its history of committed batches."""
        self._finish_pending()
        self._change(
            rows, clustered, TableChange(whole_folder=self._files.exists(self.path))
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[Any] | None = None,
        clustered: bool = False,
    ) -> None:
        """Replace the given partitions (all by default) with ``rows`` in a single commit.

        ``rows`` may be derived from this table. Rows that belong to other partitions are appended to them.
        """
        self._finish_pending()
        self._change(rows, clustered, TableChange(outgoing=self._names_of(partitions)))

    def replace_files(
        self, rows: DataFrame, file_paths: Sequence[str], clustered: bool = False
    ) -> None:
        """Like ``replace``, but for individual files, identified by their paths from ``read_with_files``."""
        self._finish_pending()
        self._change(rows, clustered, TableChange(outgoing=self._paths_of(file_paths)))

    def compact(self, partitions: Sequence[Any] | None = None) -> None:
        """Compact the small files left by repeated appends in the given partitions (all by default)."""
        rows = self.read()
        self.replace(
            rows if partitions is None else rows.where(self.within(partitions)),
            partitions,
        )

    def partition(self) -> Column:
        """Return the partition column. An unpartitioned table is treated as a single null partition."""
        return (
            F.col(self.partition_column)
            if self.partition_column
            else F.lit(None).cast("string")
        )

    def partitions_of(self, rows: DataFrame) -> list[Any]:
        """Collect the distinct partition values in ``rows``."""
        return [row[0] for row in rows.select(self.partition()).distinct().collect()]

    def within(self, partitions: Sequence[Any]) -> Column:
        """Return a predicate matching the given partitions. It is never null and supports partition pruning."""
        partition = self.partition()
        in_partitions = partition.isin(
            [value for value in partitions if value is not None]
        )
        return (
            in_partitions | partition.isNull()
            if None in partitions
            else in_partitions & partition.isNotNull()
        )

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition value, splitting partitions that are too large for one task."""
        return (
            rows.hint("rebalance", self.partition_column)
            if self.partition_column
            else rows.hint("rebalance")
        )

    def register(self) -> None:
        """Register the table and its current partitions in the catalog under ``name``."""
        if self.name is None:
            raise ValueError(f"the table at {self.path} has no name")
        self._finish_pending()
        self._files.make_folder(self.path)
        location = self._files.qualified(self.path)
        register_table(
            self.spark,
            self.name,
            location,
            self.schema,
            self.partition_column,
            self.file_format,
        )

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    @cached_property
    def _staging(self) -> StagingArea:
        return StagingArea(self._files, self.path)

    def _names_of(self, partitions: Sequence[Any] | None) -> list[str]:
        """List the entries in the table folder for the given partitions, or all entries for ``None``."""
        names = self._files.names_in(self.path)
        if partitions is None or (partitions and not self.partition_column):
            return names
        partition_folders = {
            f"{self.partition_column}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [name for name in names if unquote(name) in partition_folders]

    def _paths_of(self, file_paths: Sequence[str]) -> list[str]:
        """Return table-relative paths. If all of a partition's files are listed, return its folder instead."""
        names_by_folder = defaultdict(set)
        for file_path in file_paths:
            folder, name = map(unquote, file_path.split("/")[-2:])
            names_by_folder[folder].add(name)
        if not self.partition_column:
            return sorted(name for names in names_by_folder.values() for name in names)
        relative_paths = []
        for folder, names in sorted(names_by_folder.items()):
            covers_partition = names.issuperset(
                self._files.names_in(f"{self.path}/{folder}")
            )
            relative_paths += (
                [folder]
                if covers_partition
                else sorted(f"{folder}/{name}" for name in names)
            )
        return relative_paths

    def _change(self, rows: DataFrame, clustered: bool, change: TableChange) -> None:
        self._finish_pending()
        rows = rows.select(*self.schema.names)
        if rows.schema.simpleString() != self.schema.simpleString():
            rows = rows.to(self.schema)
        writer = (rows if clustered else self.cluster(rows)).write
        if self.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        writer.save(
            self._staging.rows_folder(change),
            self.file_format,
            partitionBy=self.partition_column,
        )
        self._staging.mark_complete(change)
        self._finish_pending()

    def _finish_pending(self) -> None:
        if self._staging.finish_pending() and self.name:
            refresh_table(self.spark, self.name)


def collect_file_paths(rows: DataFrame) -> list[str]:
    """Collect the distinct source file paths of rows from ``read_with_files``."""
    return [row[FILE_COLUMN] for row in rows.select(FILE_COLUMN).distinct().collect()]


def in_files(file_paths: Sequence[str]) -> Column:
    """Return a predicate matching ``read_with_files`` rows from the given files. Filtering on it skips other files."""
    return F.col(FILE_COLUMN).isin(list(file_paths))


def open_table(
    spark: SparkSession,
    path: str,
    partition_column: str | None = None,
    file_format: str = "parquet",
) -> StoredTable:
    """Open an existing table folder, inferring the schema from its files."""
    return StoredTable(
        spark,
        path,
        spark.read.load(path, file_format).schema,
        partition_column,
        None,
        file_format,
    )


def save_table(
    rows: DataFrame,
    path: str,
    mode: str,
    name: str | None = None,
    partition_column: str | None = None,
    exclude: Iterable[str] = (),
    file_format: str = "parquet",
    clustered: bool = False,
    batch_id: str | None = None,
) -> StoredTable:
    """Write rows without the ``exclude`` columns in ``append`` or ``overwrite`` mode; register the table if named.

    Appends are rejected if column names or types differ from the existing schema, as no reader could read both.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    schema = rows.drop(*exclude).schema.toNullable()
    table = StoredTable(
        rows.sparkSession, path, schema, partition_column, name, file_format
    )
    if mode == "append":
        _check_stored_schema(table)
        table.append(rows, batch_id, clustered=clustered)
    else:
        table.overwrite(rows, clustered)
    if name:
        table.register()
    return table


def _check_stored_schema(table: StoredTable) -> None:
    def get_data_fields(schema: StructType) -> set[str]:
        return {
            field.simpleString()
            for field in schema
            if field.name != table.partition_column
        }

    if table.has_files():
        existing_table = open_table(
            table.spark, table.path, file_format=table.file_format
        )
        if mismatched_fields := get_data_fields(
            existing_table.schema
        ) ^ get_data_fields(table.schema):
            raise ValueError(
                f"the rows do not fit the table at {table.path}: {', '.join(sorted(mismatched_fields))}"
            )
