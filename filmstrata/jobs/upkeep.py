"""Bronze table maintenance: archive processed rows and compact small files."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import Row
from pyspark.sql import functions as F

from filmstrata.operators.joins import measure
from filmstrata.operators.numbering import get_max_id
from filmstrata.operators.sizing import get_shuffle_partitions
from filmstrata.operators.slicing import range_partition
from filmstrata.schema import DAY, DUPLICATED, KEY, LOADED, NON_DUPLICATED
from filmstrata.sources.edits import delete_keys
from filmstrata.sources.table import FILE_COLUMN, StoredTable

PROCESSED_STATUSES = (LOADED, DUPLICATED, NON_DUPLICATED)

# A rebuild reassigns keys, so an archived row matches a bronze row only if the ingest time also matches.
_ROW_ID_COLUMNS = [KEY, "ingesttime"]

# Each task boundary leaves a partially filled file. This many files per task keeps them half full on average.
_FILES_PER_TASK = 4


def archive_old_rows(
    bronze: StoredTable, silver: StoredTable, archive: StoredTable, cutoff: date
) -> None:
    """Move processed bronze rows ingested before ``cutoff`` to the archive if their key exists in silver.

    The row with the maximum key is retained to prevent key reuse. Rows are copied before they are
    deleted, skipping those already archived, so an interrupted run is safe to retry.
    """
    bronze_df = bronze.read()
    is_old = F.col(DAY) < cutoff
    candidates = bronze_df.where(
        is_old
        & F.col("status").isin(*PROCESSED_STATUSES)
        & (F.col(KEY) < get_max_id(bronze_df, KEY))
    )
    eligible_df = candidates.select(*_ROW_ID_COLUMNS).join(
        silver.read().select(KEY).distinct(), KEY, "left_semi"
    )
    keys_to_delete = keys_to_copy = measure(eligible_df.select(KEY), KEY)
    if archive.has_files():
        keys_to_copy = measure(
            eligible_df.join(
                archive.read().where(is_old), _ROW_ID_COLUMNS, "left_anti"
            ).select(KEY),
            KEY,
        )
    if not keys_to_copy.rows.isEmpty():
        archive.append(
            keys_to_copy.join_onto(candidates, [KEY], "left_semi"),
            clustered=keys_to_copy.small,
        )
    delete_keys(bronze, keys_to_delete, among=is_old)


def compact_by_key(bronze: StoredTable, rows_per_file: int) -> list[date]:
    """Compact partitions with oversized files, too many files or overlapping key ranges, and return their dates.

    After compaction, no file exceeds ``rows_per_file`` and no partition has more files than if all were half full.
    Key ranges within a partition are disjoint, so a merge finds each key in a single file.
    """
    bronze_df = bronze.read_with_files()
    file_stats = bronze_df.groupBy(DAY, FILE_COLUMN).agg(
        F.min(KEY).alias("low"), F.max(KEY).alias("high"), F.count("*").alias("rows")
    )
    files_by_day = defaultdict(list)
    for file in file_stats.collect():
        files_by_day[file[DAY]].append(file)
    file_counts = Counter(_get_parent_dir_name(path) for path in bronze_df.inputFiles())
    row_counts = {
        day: sum(file.rows for file in nonempty_files)
        for day, nonempty_files in files_by_day.items()
        if len(nonempty_files)
        < file_counts[_get_parent_dir_name(nonempty_files[0][FILE_COLUMN])]
        or not _is_compact(nonempty_files, rows_per_file)
    }
    if not row_counts:
        return []

    rows_per_task = _FILES_PER_TASK * rows_per_file
    max_tasks = get_shuffle_partitions(bronze.spark)
    large_days = [day for day, count in row_counts.items() if count >= rows_per_task]
    repartitioned_df = (
        bronze.read()
        .where(bronze.within(list(row_counts.keys() - large_days)))
        .repartition(min(len(row_counts), max_tasks), DAY)
    )
    if large_days:
        num_tasks = min(
            sum(map(row_counts.get, large_days)) // rows_per_task, max_tasks
        )
        repartitioned_df = repartitioned_df.union(
            range_partition(
                bronze.read().where(bronze.within(large_days)), [DAY, KEY], num_tasks
            )
        )
    target = replace(bronze, rows_per_file=rows_per_file)
    target.replace(
        repartitioned_df.sortWithinPartitions(DAY, KEY),
        list(row_counts),
        clustered=True,
    )
    return sorted(row_counts)


def _is_compact(files: list[Row], rows_per_file: int) -> bool:
    return (
        all(file.rows <= rows_per_file for file in files)
        and len(files)
        <= math.ceil(2 * sum(file.rows for file in files) / rows_per_file)
        and all(
            previous.high < current.low
            for previous, current in pairwise(sorted(files, key=lambda file: file.low))
        )
    )


def _get_parent_dir_name(path: str) -> str:
    return path.split("/")[-2]
