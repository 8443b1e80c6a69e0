"""Building and extending the genre lookup, the movie-genre junction and the language lookup."""

from pyspark.sql import DataFrame

from filmstrata.functions.records import project_array_fields
from filmstrata.lake import Lake
from filmstrata.operators.duplicates import select_unique_record_fields
from filmstrata.operators.joins import equi_join
from filmstrata.operators.lookups import (
    distinct_values,
    build_entry_lookup,
    junction,
    build_links,
    build_value_lookup,
)
from filmstrata.operators.nesting import explode_list, unnest
from filmstrata.operators.numbering import get_max_id, number_rows
from filmstrata.session import materialize, run_concurrently
from filmstrata.sources.table import StoredTable

# The only record fields needed to build the lookup and junction tables.
_REQUIRED_FIELDS = ("id", "originallanguage", "genres")


def rebuild_genres(table: StoredTable, movies: DataFrame) -> None:
    """Overwrite the genre lookup with the named genres in the flattened ``movies``."""
    table.overwrite(build_entry_lookup(movies), clustered=True)
    table.register()


def rebuild_junction(table: StoredTable, movies: DataFrame) -> None:
    """Overwrite the junction table with one numbered row per genre entry in the flattened ``movies``."""
    table.overwrite(junction(build_links(movies)), clustered=True)
    table.register()


def rebuild_languages(table: StoredTable, movies: DataFrame) -> None:
    """Overwrite the language lookup with the numbered languages of the flat ``movies``."""
    table.overwrite(build_value_lookup(movies))
    table.register()


def rebuild_lookups(lake: Lake, movies: DataFrame) -> None:
    """Overwrite both lookups and the junction table. Each rebuild reads only the columns it needs."""
    run_concurrently(
        lake.spark,
        lambda: rebuild_genres(lake.genres, movies),
        lambda: rebuild_junction(lake.junction, movies),
        lambda: rebuild_languages(lake.languages, movies),
    )


def rebuild_lookups_from_non_duplicates(lake: Lake, bronze: DataFrame) -> None:
    """Run ``rebuild_lookups`` on the records that occur exactly once, regardless of their stored status."""
    rebuild_lookups(
        lake, materialize(select_unique_record_fields(bronze, _REQUIRED_FIELDS))
    )


def delivered_movies(deliveries: DataFrame) -> DataFrame:
    """Flatten deliveries to one row per record, selecting only the fields the lookup and junction tables need."""
    return unnest(explode_list(deliveries, project_array_fields(*_REQUIRED_FIELDS)))


def extend_lookups(lake: Lake, deliveries: DataFrame, batch_id: str) -> None:
    """Incrementally update the lookup and junction tables from a batch of deliveries, without reading bronze."""
    add_to_lookups(lake, delivered_movies(deliveries), batch_id)


def add_to_lookups(lake: Lake, movies: DataFrame, batch_id: str) -> None:
    """Incrementally update the lookup and junction tables from flattened ``movies``, preserving existing ids."""
    run_concurrently(
        lake.spark,
        lambda: extend_genres(lake.genres, movies),
        lambda: extend_junction(lake.junction, movies, batch_id),
        lambda: extend_languages(lake.languages, movies),
    )


def extend_genres(table: StoredTable, movies: DataFrame) -> DataFrame:
    """Insert and return the genres in the flattened ``movies`` that are missing from the lookup."""
    existing_df = table.read().select("id", "name")
    missing_df = materialize(
        equi_join(
            build_entry_lookup(movies),
            existing_df,
            ["id", "name"],
            "left_anti",
            null_safe=True,
        )
    )
    table.append(missing_df, clustered=True)
    table.register()
    return missing_df


def extend_junction(table: StoredTable, movies: DataFrame, batch_id: str) -> int:
    """Append junction rows for a batch of flattened ``movies`` and return the previous maximum id.

    Unlike a rebuild, this sorts only the batch and preserves existing ids. Idempotent per
    ``batch_id``: replaying a committed batch appends nothing and returns the same value.
    """
    receipt = table.receipt(batch_id)
    if receipt is None:
        receipt = {"after": get_max_id(table.read(), "moviegenre_id")}
        table.append(
            junction(build_links(movies), after=receipt["after"]),
            batch_id,
            receipt,
            clustered=True,
        )
    table.register()
    return receipt["after"]


def extend_languages(table: StoredTable, movies: DataFrame) -> DataFrame:
    """Insert and return the languages missing from the lookup, with ids starting after the current maximum."""
    existing_df = table.read()
    missing_df = equi_join(
        distinct_values(movies),
        existing_df.select("name"),
        ["name"],
        "left_anti",
        null_safe=True,
    )
    new_languages = number_rows(
        missing_df,
        "originallanguage_id",
        ["name"],
        get_max_id(existing_df, "originallanguage_id"),
    )
    table.append(new_languages)
    table.register()
    return new_languages
