"""Normalise flattened rows into lookup and junction tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.joins import JoinSide, as_constant_map, lookup_join, measure
from filmstrata.operators.nesting import explode_list, unnest
from filmstrata.operators.numbering import number_rows


def is_named(entry: Column) -> Column:
    """Check that an array entry has a non-null, non-empty name. Whitespace-only names are valid."""
    return entry["name"] != ""


def build_entry_lookup(df: DataFrame, array_col: str = "genres") -> DataFrame:
    """Return the distinct named entries of an array column, as an ``entry`` struct plus its flattened fields."""
    exploded = explode_list(df, array_col, "entry")
    return unnest(exploded.where(is_named(F.col("entry"))).distinct(), "entry")


def distinct_values(df: DataFrame, column: str = "originallanguage") -> DataFrame:
    """Return the distinct values of a column, including null, as ``name``."""
    return df.select(F.col(column).alias("name")).distinct()


def build_value_lookup(df: DataFrame, column: str = "originallanguage") -> DataFrame:
    """Assign a sequential ``<column>_id`` to each distinct value of a column, in ascending order with null first."""
    return number_rows(distinct_values(df, column), f"{column}_id", ["name"])


def build_links(
    df: DataFrame,
    id_col: str = "id",
    array_col: str = "genres",
    aliases: tuple[str, str] = ("movie_id", "genre_id"),
) -> DataFrame:
    """Return one (row id, entry id) pair per array entry, with ``aliases`` as the column names."""
    exploded = explode_list(
        df, F.col(array_col)["id"], aliases[1], keep=[F.col(id_col).alias(aliases[0])]
    )
    return exploded.select(*aliases)


def junction(
    links: DataFrame, id_col: str = "moviegenre_id", after: int = 0
) -> DataFrame:
    """Number the output of ``build_links`` from ``after + 1``, ordering by both ids for a deterministic result."""
    return number_rows(links, id_col, links.columns, after)


def find_orphan_links(
    links: DataFrame, lookup: DataFrame, foreign_key: str = "genre_id"
) -> DataFrame:
    """Return the links whose foreign key is null or missing from the lookup."""
    lookup_ids = lookup.select(F.col("id").alias(foreign_key)).distinct()
    return lookup_join(links, lookup_ids, [foreign_key], "left_anti").select(
        *links.columns
    )


def prepare_language_lookup(languages: DataFrame) -> JoinSide:
    """The language lookup, measured for ``with_language_key``. Should it hold a name twice, the first id counts."""
    by_name = languages.groupBy(F.col("name").alias("originallanguage"))
    return measure(
        by_name.agg(F.min("originallanguage_id").alias("originallanguage_id"))
    )


def with_language_key(movies: DataFrame, language_lookup: JoinSide) -> DataFrame:
    """Add ``originallanguage_id`` using a null-safe join on language. Unmatched languages get a null id."""
    return language_lookup.join_onto(movies, ["originallanguage"], null_safe=True)


def look_up_elements(
    df: DataFrame, key: str, ids_col: str, lookup: DataFrame
) -> DataFrame:
    """Map each element of the array column ``ids_col`` to its value in a two-column lookup, or null if unmatched.

    A small lookup is inlined as a constant map. A large one is joined to the exploded elements, and
    the matches are aggregated and joined back on ``key``, which must be unique.
    """
    value_map = as_constant_map(lookup)
    if value_map is None:
        elements = df.select(key, F.explode(F.array_distinct(ids_col)).alias("_id"))
        matched = lookup_join(elements, lookup.toDF("_id", "_value"), ["_id"], "inner")
        maps = matched.groupBy(key).agg(
            F.map_from_entries(F.collect_list(F.struct("_id", "_value"))).alias(
                "_values"
            )
        )
        df, value_map = df.join(maps, key, "left"), F.col("_values")
    return df.withColumn(
        ids_col, F.transform(ids_col, lambda x: F.try_element_at(value_map, x))
    ).drop("_values")
