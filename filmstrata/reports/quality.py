"""Data quality reports for the bronze table, including the impact of repairs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from filmstrata.functions.dates import utc_year
from filmstrata.functions.records import is_record_not_null, record_digest
from filmstrata.functions.rules import BUDGET, RUNTIME, is_loadable, passes_all
from filmstrata.lake import Lake
from filmstrata.operators.duplicates import count_duplicates
from filmstrata.operators.nesting import unnest
from filmstrata.schema import DAY, FIELD_TYPES, FIELDS, KEY, NEW, NON_DUPLICATED, RECORD

# Strings up to this many bytes are cheaper to shuffle than to hash.
_MAX_UNHASHED_LENGTH = 64


def stage_counts(lake: Lake) -> DataFrame:
    """Return the row count at each pipeline stage of a refreshed lake, computed from the stored data."""
    bronze = lake.bronze.read()
    has_runtime = is_loadable([RUNTIME])
    bronze_counts = unnest(bronze).agg(
        F.lit(lake.count_raw_files()).cast("bigint").alias("files"),
        F.count("*").alias("bronze"),
        F.count_if(RUNTIME.passes()).alias("runtime_clean"),
        F.count_if(RUNTIME.fails()).alias("runtime_quarantined"),
        F.count_if(has_runtime & BUDGET.passes()).alias("budget_clean"),
        F.count_if(has_runtime & BUDGET.fails()).alias("budget_repaired"),
    )
    other_stages = {
        "silver": lake.silver.read(),
        "duplicate_groups": count_duplicates(
            bronze.where(F.col("status") != NON_DUPLICATED)
        ),
        "genre": lake.genres.read(),
        "junction": lake.junction.read(),
        "language": lake.languages.read(),
    }
    counts = [
        bronze_counts,
        *(df.agg(F.count("*").alias(stage)) for stage, df in other_stages.items()),
    ]
    return reduce(
        DataFrame.unionByName,
        (df.unpivot([], df.columns, "stage", "row_count") for df in counts),
    )


def status_counts(bronze: DataFrame) -> DataFrame:
    """Return the row count, null record count and surrogate key range per ingest day and status."""
    df = bronze.select(DAY, "status", KEY, is_record_not_null().alias("has_record"))
    return df.groupBy(DAY, "status").agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("has_record")).alias("null_records"),
        F.min(KEY).alias("first_key"),
        F.max(KEY).alias("last_key"),
    )


def daily_quality(bronze: DataFrame) -> DataFrame:
    """Count unprocessed rows, rule violations, duplicates and rows resent from earlier days, per ingest day."""
    rule_counts = (
        unnest(bronze)
        .groupBy(DAY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("status") == NEW).alias("new_rows"),
            F.count_if(~is_record_not_null()).alias("null_records"),
            F.count_if(RUNTIME.fails()).alias("negative_runtimes"),
            F.count_if(BUDGET.fails()).alias("low_budgets"),
            F.count_if(~is_loadable()).alias("unloadable_rows"),
            F.count_if(passes_all()).alias("clean_rows"),
        )
    )
    # Pre-aggregate to at most one row per record and day, which keeps the window partitions below small.
    record_counts = (
        bronze.where(F.col(RECORD).isNotNull())
        .groupBy(record_digest().alias("record"), DAY)
        .count()
    )
    window = Window.partitionBy("record").orderBy(DAY)
    flagged = record_counts.withColumns(
        {
            "seen_before": F.lag(DAY).over(window).isNotNull(),
            "seen_after": F.lead(DAY).over(window).isNotNull(),
        }
    )
    count = F.col("count")
    duplicate_counts = flagged.groupBy(DAY).agg(
        F.sum(
            F.when((count > 1) | F.col("seen_before") | F.col("seen_after"), count)
        ).alias("duplicated_rows"),
        F.sum(F.when(F.col("seen_before"), count)).alias("resent_rows"),
    )
    return rule_counts.join(duplicate_counts, DAY, "left").fillna(0)


def profile_fields(bronze: DataFrame) -> DataFrame:
    """Profile each record field: null, empty and exact distinct counts, min and max values, and max length.

    A single scan unpivots each record into one narrow row per field. Distinct values are counted by
    grouping those rows, so no single task has to collect all values of a field.
    """
    record = F.col(RECORD)
    structs = [
        _to_profile_struct(index, record[name], FIELD_TYPES[name])
        for index, name in enumerate(FIELDS)
    ]
    values = bronze.where(record.isNotNull()).select(F.inline(F.array(*structs)))
    value_counts = values.groupBy(*values.columns).count()
    all_fields = bronze.sparkSession.range(0, len(FIELDS), 1, 1).select(
        F.col("id").cast("int").alias("field")
    )
    is_not_null = (
        F.col("content").isNotNull()
        | F.col("whole").isNotNull()
        | F.col("number").isNotNull()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    field_name = F.array(*map(F.lit, FIELDS))[F.col("field")].alias("field_name")
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy(field_name)
        .agg(
            count_rows_where(~is_not_null).alias("null_count"),
            count_rows_where(F.col("length") == 0).alias("empty_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max("length").alias("max_length"),
        )
    )


def repair_impact(bronze: DataFrame) -> DataFrame:
    """Roll up repair counts and pre- and post-repair budgets by language and release decade, with a grand total."""
    year = utc_year(F.col("releasedate"))
    loadable = (
        unnest(bronze)
        .where(is_loadable())
        .withColumn("release_decade", year - F.pmod(year, F.lit(10)))
    )
    counts = {
        "row_count": F.count("*"),
        "runtime_repairs": F.count_if(RUNTIME.fails()),
        "budget_repairs": F.count_if(BUDGET.fails()),
    }
    sums = {"budget_before": F.sum("budget"), "budget_after": F.sum(BUDGET.repaired())}
    measures = {**counts, **sums}
    keys = ["originallanguage", "release_decade"]
    decade_totals = loadable.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    # Add a row of zeros so the grand total appears even when the input is empty.
    zero_row = bronze.sparkSession.range(0, 1, 1, 1).select(
        *(F.lit(0).cast("bigint").alias(name) for name in counts)
    )
    grain = (
        F.when(F.grouping(keys[0]) == 1, "total")
        .when(F.grouping(keys[1]) == 1, "language")
        .otherwise("decade")
    )
    rolled_up = (
        decade_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*keys)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
    )
    return rolled_up.where(
        (F.col("row_count") > 0) | (F.col("grain") == "total")
    ).select("grain", *keys, *measures)


def _to_profile_struct(index: int, value: Column, data_type: DataType) -> Column:
    """Encode a value of any field type in a common struct. Equal values of a field produce equal structs."""
    exprs = {"content": None, "whole": None, "number": None, "length": None}
    if isinstance(data_type, StringType):
        exprs.update(content=_hash_if_long(value), length=F.length(value))
    elif isinstance(data_type, ArrayType):
        exprs.update(
            content=F.unhex(F.sha2(F.to_json(value), 256)), length=F.array_size(value)
        )
    elif isinstance(data_type, TimestampType):
        exprs.update(whole=F.unix_micros(value))
    elif isinstance(data_type, LongType):
        exprs.update(whole=value, number=value)
    elif isinstance(data_type, DoubleType):
        exprs.update(number=value)
    types = {
        "content": "binary",
        "whole": "bigint",
        "number": "double",
        "length": "int",
    }
    return F.struct(
        F.lit(index).alias("field"),
        *(F.lit(expr).cast(types[n]).alias(n) for n, expr in exprs.items())
    )


def _hash_if_long(text: Column) -> Column:
    """Return the raw bytes of a short string, or the SHA-256 digest of the full string if it is long."""
    content = text.cast("binary")
    return F.when(F.octet_length(text) <= _MAX_UNHASHED_LENGTH, content).otherwise(
        F.unhex(F.sha2(content, 256))
    )
