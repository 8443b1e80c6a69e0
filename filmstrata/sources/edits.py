"""Copy-on-write UPDATE, MERGE, DELETE and upsert on a stored table.

Each operation first scans a few columns to find the affected rows, then rewrites only the files
that contain them. If nothing changes, nothing is written. Full rows are shuffled only when the
change set is too large to broadcast, even as key bitmaps.
"""

from collections.abc import Callable, Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.bitmaps import bitmap_join, can_broadcast_as_bitmaps, sieve
from filmstrata.operators.joins import JoinSide, clustered_join, equi_join, measure
from filmstrata.operators.merge import AMBIGUOUS_SOURCE_MESSAGE, merge_update
from filmstrata.operators.sizing import get_broadcast_threshold, row_bytes
from filmstrata.session import materialize
from filmstrata.sources.table import (
    FILE_COLUMN,
    StoredTable,
    collect_file_paths,
    in_files,
)

Transform = Callable[[DataFrame], DataFrame]


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match one target row, which would make the merge nondeterministic."""


def rewrite_where(
    table: StoredTable,
    condition: Column,
    transform: Transform,
    widen: Transform = lambda rows: rows,
) -> None:
    """Rewrite each file containing a row that matches ``condition`` by applying the row-wise ``transform``.

    ``widen`` runs first and may add helper columns for ``condition`` and ``transform``. No rows are shuffled.
    """
    target = widen(table.read_with_files())
    if affected_files := collect_file_paths(target.where(condition)):
        table.replace_files(
            transform(target.where(in_files(affected_files))),
            affected_files,
            clustered=True,
        )


def update(
    table: StoredTable, column: str, value: Column, widen: Transform = lambda rows: rows
) -> None:
    """Set ``column`` to the row-level expression ``value``, which may use helper columns added by ``widen``."""
    rewrite_where(
        table,
        ~F.col(column).eqNullSafe(value),
        lambda rows: rows.withColumn(column, value),
        widen,
    )


def update_by_key(
    table: StoredTable, key: str, columns: Sequence[str], transform: Transform
) -> None:
    """Update ``columns`` with the values produced by applying ``transform`` to the whole table.

    ``key`` must be unique in the table. ``transform`` must preserve all columns; rows it filters out are unchanged.
    """
    target = table.read_with_files()
    key_columns = [table.partition_column, key] if table.partition_column else [key]
    updated = transform(target.withColumn("_old", F.struct(*columns))).withColumn(
        "_new", F.struct(*columns)
    )
    changes = materialize(
        updated.where(F.col("_new") != F.col("_old")).select(
            FILE_COLUMN, *key_columns, "_new"
        )
    )
    changes_by_key = changes.select(key, "_new")
    change_bytes_by_file = dict(
        changes.groupBy(FILE_COLUMN)
        .agg(F.sum(row_bytes(changes_by_key.schema)))
        .collect()
    )
    if not change_bytes_by_file:
        return
    affected_files = list(change_bytes_by_file)
    rows = target.where(in_files(affected_files)).drop(FILE_COLUMN)
    if sum(change_bytes_by_file.values()) <= get_broadcast_threshold(table.spark):
        joined = rows.join(F.broadcast(changes_by_key), key, "left")
    elif can_broadcast_as_bitmaps(changes_by_key, key):
        joined = bitmap_join(rows, changes_by_key, key)
    elif table.partition_column:
        joined = clustered_join(
            rows, changes.drop(FILE_COLUMN), key, table.partition_column
        )
    else:
        joined = rows.join(changes_by_key.hint("merge"), key, "left")
    new_values = F.col("_new")
    assignments = {
        name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
        for name in columns
    }
    table.replace_files(joined.withColumns(assignments), affected_files, clustered=True)


def merge_into(
    table: StoredTable,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    match: Column | None = None,
) -> None:
    """Update ``columns`` in the target table from the source rows with the same unique ``key``.

    The scan is pruned to the source's key range, and few keys other than the source's are shuffled.
    If ``match`` is given, target rows are instead joined on that expression against the source's ``match``
    column, so one source row may update many target rows. No rows are inserted or deleted. Raises
    ``AmbiguousMergeError``, before anything is written, if multiple source rows match the same target row.
    """

    def apply_merge(rows: DataFrame) -> DataFrame:
        if match is None:
            updates = materialize(source.select(key, *columns))
            candidates = sieve(
                rows.where(in_key_range(updates, key)), updates.select(key)
            )
            return merge_update(candidates, updates, [key], columns, join=equi_join)
        updates = source.withColumnRenamed("match", "_match")
        return merge_update(
            rows.withColumn("_match", match), updates, ["_match"], columns
        )

    try:
        update_by_key(table, key, columns, apply_merge)
    except SparkRuntimeException as error:
        if AMBIGUOUS_SOURCE_MESSAGE in str(error):
            raise AmbiguousMergeError(
                error.getMessageParameters()["errorMessage"]
            ) from error
        raise


def in_key_range(rows: DataFrame, key: str) -> Column:
    """Return a predicate that ``key`` is between its min and max in ``rows``, which enables data skipping."""
    return F.col(key).between(*rows.agg(F.min(key), F.max(key)).first())


def delete_keys(table: StoredTable, keys: JoinSide, among: Column) -> None:
    """Delete the rows matching the single-column ``keys``. All of them must satisfy the ``among`` predicate."""
    affected_files, retained = _prepare_delete(table, keys, among)
    if affected_files:
        table.replace_files(retained, affected_files, clustered=keys.small)


def upsert(table: StoredTable, rows: DataFrame, key: str) -> None:
    """Insert ``rows``, replacing all existing rows with the same keys in any partition.

    ``rows`` is evaluated twice, first for its keys only. Materialize it if it is expensive to compute.
    """
    rows = rows.select(*table.schema.names)
    keys = measure(rows.select(key).distinct(), key)
    affected_files, retained = _prepare_delete(
        table, keys, in_key_range(keys.rows, key)
    )
    if affected_files:
        # If the retained rows are still clustered as they were read, only the new rows need a shuffle.
        clustered = keys.small or not table.partition_column
        table.replace_files(
            retained.unionByName(table.cluster(rows) if clustered else rows),
            affected_files,
            clustered,
        )
    elif not keys.rows.isEmpty():
        table.append(rows)


def _prepare_delete(
    table: StoredTable, keys: JoinSide, among: Column
) -> tuple[list[str], DataFrame]:
    """Return the files that contain any of the keys, and the rows to retain from those files."""
    target = table.read_with_files()
    join_keys = keys.rows.columns
    files = collect_file_paths(
        keys.join_onto(target.where(among), join_keys, "left_semi")
    )
    return files, keys.join_onto(
        target.where(in_files(files)).drop(FILE_COLUMN), join_keys, "left_anti"
    )
