"""Single-pass approximate aggregations over bronze. Tasks shuffle fixed-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.nesting import unnest
from filmstrata.schema import DAY, FIELDS, RECORD

# Sketches are first merged in this many groups, so no single task has to merge the output of every other task.
_NUM_MERGE_GROUPS = 64

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# Tracking this many ids keeps the count error below 0.05% of the total row count.
_MAX_TRACKED_IDS = 6_000

# The reciprocal of a percentile's maximum relative rank error.
_RANK_ACCURACY = 1_000


def distinct_counts_by_day(bronze: DataFrame) -> DataFrame:
    """Count rows and estimate distinct records and ids per ingest day. The grand total has a null day."""
    hashed = bronze.select(
        DAY,
        _merge_group(),
        _record_hash().alias("record"),
        F.col(RECORD)["id"].alias("id"),
    )
    # Add a row of nulls so the grand total appears even when bronze is empty.
    null_row = bronze.sparkSession.range(0, 1, 1, 1).select(
        F.lit(None).cast("date").alias(DAY)
    )
    sketches = (
        hashed.groupBy(DAY, "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("record", _REGISTER_BITS).alias("records"),
            F.hll_sketch_agg("id", _REGISTER_BITS).alias("ids"),
        )
        .unionByName(null_row, allowMissingColumns=True)
    )
    totals = sketches.rollup(DAY).agg(
        F.grouping(DAY).alias("overall"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("records")).alias("distinct_records"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_ids"),
    )
    return totals.where((F.col("overall") == 1) | F.col(DAY).isNotNull()).drop(
        "overall"
    )


def frequent_ids(bronze: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return the heavy hitters: movie ids estimated to make up at least ``min_share`` of rows with a non-null id."""
    ids = (
        bronze.select(F.col(RECORD)["id"].alias("id"))
        .dropna()
        .select("id", _merge_group())
    )
    sketches = ids.groupBy("merge_group").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(id, {_MAX_TRACKED_IDS})").alias("sketch"),
    )
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_IDS})").alias("sketch"),
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_IDS})"))
    estimates = merged.select(top_k.alias("id", "estimated_rows"), "total_rows")
    return estimates.where(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def percentiles_by_language(
    bronze: DataFrame,
    fields: Sequence[str] = ("runtime", "budget"),
    percents: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate percentiles of numeric fields per language, before repairs. NaN sorts above all other values."""
    numeric_df = unnest(bronze).select(
        "originallanguage", *(F.col(name).cast("double") for name in fields)
    )
    value = F.col("value")
    infinity = F.lit(float("inf"))
    values = numeric_df.unpivot(
        "originallanguage", list(fields), "field_name", "value"
    ).where(value.isNotNull())
    # The sketch cannot order NaN, so substitute infinity and distinguish the two by rank afterwards.
    percentiles = F.percentile_approx(
        F.nanvl(value, infinity),
        [percent / 100 for percent in percents],
        _RANK_ACCURACY,
    )
    group_stats = values.groupBy("originallanguage", "field_name").agg(
        F.count("*").alias("value_count"),
        F.count_if(~F.isnan(value)).alias("numbers"),
        F.bool_or(value == infinity).alias("has_infinity"),
        percentiles.alias("estimates"),
    )
    by_percent = F.explode(
        F.map_from_arrays(F.array(*map(F.lit, percents)), "estimates")
    )
    exploded = group_stats.select("*", by_percent.alias("pct", "estimate"))
    rank_in_nan_range = F.col("pct") * F.col("value_count") > 100 * F.col("numbers")
    is_nan = (F.col("estimate") == infinity) & (
        rank_in_nan_range | ~F.col("has_infinity")
    )
    estimate = F.when(is_nan, float("nan")).otherwise(F.col("estimate"))
    return exploded.select(
        "originallanguage",
        "field_name",
        "pct",
        "value_count",
        estimate.alias("estimate"),
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _NUM_MERGE_GROUPS).alias("merge_group")


def _record_hash() -> Column:
    """Return a 64-bit hash of the record. Spark's hash skips nulls, so null positions are hashed as well."""
    record = F.col(RECORD)
    null_flags = [record[name].isNull() for name in FIELDS]
    return F.when(
        record.isNotNull(),
        F.xxhash64(record, record["genres"].cast("string"), *null_flags),
    )
