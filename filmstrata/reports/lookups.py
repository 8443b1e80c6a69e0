"""Checks for lookup entries that make joins unreliable: ambiguous genre ids or names, and language spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.records import normalize_text
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.lookups import is_named
from filmstrata.operators.nesting import explode_list
from filmstrata.operators.ranking import most_frequent
from filmstrata.session import materialize


def find_ambiguous_genres(movies: DataFrame) -> DataFrame:
    """Return genre lookup rows with a non-unique id or name, along with their usage counts.

    Joining the junction table to the lookup fans out each row once per name of its id, and grouping by
    name merges all ids with that name. Null ids never match each other.
    """
    entries = explode_list(movies, "genres", "entry").where(is_named(F.col("entry")))
    usage = materialize(
        entries.groupBy("entry.id", "entry.name").agg(F.count("*").alias("entry_count"))
    )
    with_counts = usage
    for join_key, count_alias in (("id", "names_of_id"), ("name", "ids_of_name")):
        with_counts = lookup_join(
            with_counts,
            usage.groupBy(join_key).agg(F.count("*").alias(count_alias)),
            [join_key],
        )
    ambiguous = with_counts.fillna({"names_of_id": 1}).where(
        (F.col("names_of_id") > 1) | (F.col("ids_of_name") > 1)
    )
    return ambiguous.select("id", "name", "entry_count", "names_of_id", "ids_of_name")


def find_language_variants(movies: DataFrame) -> DataFrame:
    """Find languages that differ from the most frequent spelling (``usual_name``) only in case or surrounding spaces.

    Each variant has its own id in the language lookup, so aggregates for the canonical spelling exclude its rows.
    """
    spellings = materialize(
        movies.groupBy(F.col("originallanguage").alias("name"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("code", normalize_text(F.col("name")))
    )
    canonical_names = spellings.groupBy("code").agg(
        most_frequent("name", "row_count").alias("usual_name")
    )
    variants = lookup_join(spellings, canonical_names, ["code"], "inner").where(
        F.col("name") != F.col("usual_name")
    )
    return variants.select("name", "row_count", "usual_name")
