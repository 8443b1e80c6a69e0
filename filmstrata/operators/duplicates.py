"""Detect and mark exact duplicates: records that are equal in every field.

Records are always counted with an aggregation rather than a window, so map-side partial aggregation
reduces each task's copies of a record to one row before the shuffle, regardless of the number of copies.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from filmstrata.functions.records import is_record_not_null, record_digest
from filmstrata.operators.numbering import number_rows_with_stats
from filmstrata.schema import DUPLICATED, KEY, NON_DUPLICATED, RECORD


def group_by_record(
    rows: DataFrame, *aggregates: Column, record: str = RECORD
) -> DataFrame:
    """Return one row per distinct record with its count in ``copies``. Null records form one group."""
    # If Spark uses a sort aggregate, the hash resolves nearly every comparison without comparing full records.
    grouped = rows.groupBy(F.xxhash64(record).alias("_hash"), record)
    return grouped.agg(F.count("*").alias("copies"), *aggregates).drop("_hash")


def split_duplicate_groups(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``group_by_record`` into (duplicated records, records that occur once)."""
    return groups.where(F.col("copies") > 1), groups.where(F.col("copies") == 1)


def mark_duplicates(rows: DataFrame, key: str = KEY, record: str = RECORD) -> DataFrame:
    """Set ``status`` to ``duplicated`` on every copy of a duplicate record, and ``non_duplicated`` otherwise.

    Null records never match and keep their status. The flags are joined back on the
    unique ``key`` rather than on the record, so the join has no hot keys.
    """
    record_type = rows.schema[record].dataType
    singletons = (
        rows.groupBy(record_digest(record, record_type))
        .agg(F.count("*").alias("copies"), F.min(key).alias(key))
        .where(F.col("copies") == 1)
        .select(key, F.lit(True).alias("_alone"))
    )
    probe_field = min(
        record_type, key=lambda field: not isinstance(field.dataType, NumericType)
    ).name
    flagged = rows.withColumn("_filled", is_record_not_null(record, probe_field)).join(
        singletons, key, "left"
    )
    status = (
        F.when(~F.col("_filled"), F.col("status"))
        .when(F.col("_alone"), NON_DUPLICATED)
        .otherwise(DUPLICATED)
    )
    return flagged.withColumn("status", status).select(*rows.columns)


def number_and_mark_duplicates(
    records: DataFrame, key: str = KEY, record: str = RECORD
) -> DataFrame:
    """Number the records in sort order and add the ``mark_duplicates`` status as ``mark`` (null for null records).

    Sorting makes duplicates adjacent, so marking needs no extra shuffle. Each task compares digests within its
    partition, and the first and last digests of each partition identify duplicates that span a boundary.
    """

    @F.arrow_udf("boolean")
    def equals_neighbour(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_digest = null_padding = pa.nulls(1, pa.binary())
        non_empty = (batch.cast(pa.binary()) for batch in batches if len(batch))
        for digests, next_digests in pairwise(chain(non_empty, [null_padding])):
            padded = pa.concat_arrays([prev_digest, digests, next_digests[:1]])
            equals_next = pc.equal(padded[:-1], padded[1:]).fill_null(False)
            yield pc.or_(equals_next[:-1], equals_next[1:])
            prev_digest = digests[-1:]

    digest = record_digest(record, records.schema[record].dataType).alias("_digest")
    rows, stats = number_rows_with_stats(
        records, key, [record], keep=[*records.columns, digest], at_ends="_digest"
    )
    boundary_keys = [
        curr.first for prev, curr in pairwise(stats) if prev.tail == curr.head
    ]
    spans_boundary = F.col(key).isin(
        [*boundary_keys, *(first_key - 1 for first_key in boundary_keys)]
    )
    # The result depends on adjacent rows, so mark the UDF nondeterministic to prevent filter pushdown.
    is_duplicate = equals_neighbour.asNondeterministic()("_digest") | spans_boundary
    mark = F.when(
        F.col("_digest").isNotNull(),
        F.when(is_duplicate, DUPLICATED).otherwise(NON_DUPLICATED),
    )
    return rows.withColumn("mark", mark).drop("_digest")


def select_unique_record_fields(
    rows: DataFrame, fields: Sequence[str], record: str = RECORD
) -> DataFrame:
    """Select ``fields`` from the non-null records that occur exactly once. Other fields are not shuffled."""
    digest = record_digest(record, rows.schema[record].dataType)
    field_cols = [F.col(record)[name].alias(name) for name in fields]
    groups = (
        rows.where(F.col(record).isNotNull())
        .groupBy(digest, *field_cols)
        .agg(F.count("*").alias("_copies"))
    )
    return groups.where(F.col("_copies") == 1).select(*fields)


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per ``key`` in a batch or streaming DataFrame, however late duplicates arrive."""
    return (
        deduplicate_within_partitions(rows, key) if rows.isStreaming else rows
    ).dropDuplicates([key])


def deduplicate_within_partitions(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch of a partition, without a shuffle.

    Spark deduplicates map-side automatically in batch queries. In streaming, it shuffles every copy to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def count_duplicates(rows: DataFrame, record: str = RECORD) -> DataFrame:
    """Return one row per duplicated record, containing only its ``copies`` count. Null records form one group."""
    groups = rows.groupBy(record_digest(record, rows.schema[record].dataType)).agg(
        F.count("*").alias("copies")
    )
    return split_duplicate_groups(groups)[0].select("copies")
