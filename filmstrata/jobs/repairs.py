"""Repair existing data: low budgets, runtimes in seconds, duplicate rows and blank genre names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.records import is_blank
from filmstrata.functions.rules import BUDGET, RUNTIME, is_loadable
from filmstrata.operators.joins import as_constant_map, measure
from filmstrata.operators.nesting import explode_list, unnest
from filmstrata.operators.quality import (
    get_clean_and_repaired_rows,
    repair_invalid_values,
)
from filmstrata.operators.ranking import most_frequent
from filmstrata.operators.slicing import is_clustered
from filmstrata.schema import DAY, KEY, RECORD
from filmstrata.session import materialize
from filmstrata.sources.edits import rewrite_where, update
from filmstrata.sources.table import StoredTable

MAX_RUNTIME_MINUTES = 600

KEPT = "kept"
CONVERTED = "converted"
IMPLAUSIBLE = "implausible"


def repair_budgets(silver: StoredTable) -> None:
    """Raise low budgets in silver to the minimum. Rows with a null budget cannot be validated and are dropped.

    Only the affected partitions are rewritten.
    """
    rewrite_where(
        silver,
        BUDGET.fails() | ~is_loadable([BUDGET]),
        lambda df: get_clean_and_repaired_rows(df, [BUDGET]),
    )
    silver.register()


def convert_runtimes_to_minutes(
    silver: StoredTable, max_minutes: int = MAX_RUNTIME_MINUTES
) -> None:
    """Convert silver runtimes given in seconds to minutes. Idempotent, since converted values are within range."""
    update(silver, "runtime", runtime_in_minutes(max_minutes))
    silver.register()


def classify_runtime_unit(max_minutes: int) -> Column:
    """Label a runtime ``kept`` if plausible in minutes, ``converted`` if only in seconds, else ``implausible``."""

    def is_within(limit: int) -> Column:
        return F.col("runtime").between(-limit, limit)

    return (
        F.when(is_within(max_minutes), KEPT)
        .when(is_within(60 * max_minutes), CONVERTED)
        .otherwise(IMPLAUSIBLE)
    )


def runtime_in_minutes(max_minutes: int) -> Column:
    """Return the runtime, converting values classified as seconds to minutes (rounded half away from zero)."""
    minutes = F.round(F.col("runtime") / 60).cast("bigint")
    return F.when(classify_runtime_unit(max_minutes) == CONVERTED, minutes).otherwise(
        F.col("runtime")
    )


def remove_repeats(silver: StoredTable) -> DataFrame:
    """Repair the runtimes in silver, then deduplicate on all columns.

    Full rows are compared and rewritten only in partitions with a duplicate key or an invalid
    runtime. Returns all remaining rows, each with its original occurrence count in ``copies``.
    """
    silver_df = silver.read()
    key_flags = silver_df.groupBy(DAY, KEY).agg(
        ((F.count("*") > 1) | F.bool_or(RUNTIME.fails())).alias("suspect")
    )
    affected_partitions = silver.partitions_of(key_flags.where("suspect"))
    repaired_df = repair_invalid_values(
        silver_df.where(silver.within(affected_partitions)), [RUNTIME]
    )
    deduplicated_df = materialize(
        silver.cluster(
            repaired_df.groupBy(*repaired_df.columns).agg(F.count("*").alias("copies"))
        )
    )
    silver.replace(deduplicated_df, affected_partitions, clustered=True)
    silver.register()
    return deduplicated_df.unionByName(
        silver.read()
        .where(~silver.within(affected_partitions))
        .withColumn("copies", F.lit(1))
    )


def repair_genre_names(bronze: DataFrame, target: StoredTable) -> DataFrame:
    """Write bronze to ``target``, filling each blank genre name with the most frequent name for its id.

    Returns the blank entries with a non-null id, including their ``old_name`` and ``new_name``.
    """
    exploded_df = explode_list(
        bronze, f"{RECORD}.genres", "entry", keep=[KEY], position="genre_pos"
    )
    entries = (
        unnest(exploded_df, "entry")
        .withColumnRenamed("id", "genre_id")
        .dropna(subset=["genre_id"])
    )
    name_lookup = measure(get_most_frequent_genre_names(entries))
    blank_entries = name_lookup.join_onto(
        entries.where(is_blank(F.col("name"))), ["genre_id"]
    )
    repairs = blank_entries.select(
        KEY, "genre_pos", "genre_id", F.col("name").alias("old_name"), "new_name"
    )

    name_map = as_constant_map(name_lookup.rows)
    clustered = name_map is not None and is_clustered(bronze, DAY)
    if name_map is None:
        name_map_agg = F.map_from_entries(
            F.collect_set(F.struct("genre_id", "new_name"))
        ).alias("names")
        bronze, name_map = bronze.join(
            repairs.groupBy(KEY).agg(name_map_agg), KEY, "left"
        ), F.col("names")

    def fill_blank_name(entry: Column) -> Column:
        new_name = F.when(
            is_blank(entry["name"]), F.try_element_at(name_map, entry["id"])
        )
        return entry.withField("name", F.coalesce(new_name, entry["name"]))

    record = F.col(RECORD).withField(
        "genres", F.transform(f"{RECORD}.genres", fill_blank_name)
    )
    target.overwrite(bronze.withColumn(RECORD, record), clustered)
    return repairs


def get_most_frequent_genre_names(entries: DataFrame) -> DataFrame:
    """Return the most frequent non-blank name per ``genre_id`` as ``new_name``. Ties go to the first in sort order."""
    counts = entries.where(~is_blank(F.col("name"))).groupBy("genre_id", "name").count()
    return counts.groupBy("genre_id").agg(
        most_frequent("name", "count").alias("new_name")
    )
