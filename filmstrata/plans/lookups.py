"""The genre lookup, the language lookup and the junction between movies and genres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.jobs.normalize import (
    delivered_movies,
    extend_genres,
    extend_junction,
    extend_languages,
    rebuild_genres,
    rebuild_junction,
    rebuild_languages,
    rebuild_lookups_from_non_duplicates,
)
from filmstrata.jobs.repairs import repair_genre_names
from filmstrata.operators.joins import equi_join, lookup_join
from filmstrata.operators.lookups import (
    build_entry_lookup,
    build_links,
    find_orphan_links,
)
from filmstrata.operators.nesting import unnest
from filmstrata.plans.snapshot import create_empty_lake, read_table
from filmstrata.plans.sql_parts import GENRE_ENTRIES, normalize_text
from filmstrata.reports.lookups import find_ambiguous_genres, find_language_variants


def genre_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the lookup table of all named genres in bronze."""
    table = create_empty_lake(spark).genres
    rebuild_genres(table, _read_bronze_movies(spark, data_dir))
    return table.read().select("id", "name")


GENRE_LOOKUP_SQL = f"WITH {GENRE_ENTRIES} SELECT DISTINCT entry.id, entry.name FROM entries WHERE entry.name <> ''"


def movie_genre_junction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the movie-genre junction table, with sequential surrogate keys."""
    table = create_empty_lake(spark).junction
    rebuild_junction(table, _read_bronze_movies(spark, data_dir))
    return table.read()


MOVIE_GENRE_JUNCTION_SQL = f"""
WITH {GENRE_ENTRIES}
SELECT row_number() OVER (ORDER BY movie_id NULLS FIRST, entry.id NULLS FIRST) AS moviegenre_id,
       movie_id, entry.id AS genre_id
FROM entries
"""


def language_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the lookup table of languages in bronze, with sequential surrogate keys."""
    table = create_empty_lake(spark).languages
    rebuild_languages(table, _read_bronze_movies(spark, data_dir))
    return table.read()


LANGUAGE_LOOKUP_SQL = """
SELECT row_number() OVER (ORDER BY name NULLS FIRST) AS originallanguage_id, name
FROM (SELECT DISTINCT movie.originallanguage AS name FROM bronze_movies)
"""


def genre_lookup_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new genres from the deliveries into the existing lookup and return it with new rows flagged."""
    table = create_empty_lake(spark).genres
    existing_genres = read_table(spark, data_dir, "known_genres")
    table.overwrite(
        existing_genres.withColumn("entry", F.struct("id", "name")), clustered=True
    )
    new_genres = extend_genres(
        table, delivered_movies(read_table(spark, data_dir, "movie_deliveries"))
    )
    return _flag_new_rows(table.read(), new_genres, ["id", "name"]).select(
        "id", "name", "is_new"
    )


GENRE_LOOKUP_EXTEND_SQL = """
WITH entries AS (SELECT unnest(movie.genres) AS entry FROM (SELECT unnest(movie) AS movie FROM movie_deliveries))
SELECT id, name, false AS is_new FROM known_genres
UNION ALL
SELECT *, true
FROM (SELECT entry.id, entry.name FROM entries WHERE entry.name <> '' EXCEPT SELECT id, name FROM known_genres)
"""


def movie_genre_junction_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the junction table from bronze, append the deliveries' links, and return it with new rows flagged."""
    table = create_empty_lake(spark).junction
    rebuild_junction(table, _read_bronze_movies(spark, data_dir))
    previous_max_id = extend_junction(
        table,
        delivered_movies(read_table(spark, data_dir, "movie_deliveries")),
        "deliveries",
    )
    return table.read().withColumn("is_new", F.col("moviegenre_id") > previous_max_id)


MOVIE_GENRE_JUNCTION_EXTEND_SQL = """
WITH records AS (
    SELECT movie, false AS is_new FROM bronze_movies UNION ALL SELECT unnest(movie), true FROM movie_deliveries
)
SELECT row_number() OVER (ORDER BY is_new, movie_id NULLS FIRST, entry.id NULLS FIRST) AS moviegenre_id,
       movie_id, entry.id AS genre_id, is_new
FROM (SELECT movie.id AS movie_id, unnest(movie.genres) AS entry, is_new FROM records)
"""


def language_lookup_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new bronze languages to the lookup, continuing its key sequence, and return it with new rows flagged."""
    table = create_empty_lake(spark).languages
    table.overwrite(read_table(spark, data_dir, "known_languages"), clustered=True)
    new_languages = extend_languages(table, _read_bronze_movies(spark, data_dir))
    return _flag_new_rows(table.read(), new_languages, ["originallanguage_id"])


LANGUAGE_LOOKUP_EXTEND_SQL = """
SELECT originallanguage_id, name, false AS is_new FROM known_languages
UNION ALL
SELECT (SELECT coalesce(max(originallanguage_id), 0) FROM known_languages)
           + row_number() OVER (ORDER BY name NULLS FIRST),
       name, true
FROM (SELECT movie.originallanguage AS name FROM bronze_movies EXCEPT SELECT name FROM known_languages)
"""


def junction_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the junction rows whose genre is missing from the lookup, per movie and genre."""
    movies = _read_bronze_movies(spark, data_dir)
    orphans = find_orphan_links(build_links(movies), build_entry_lookup(movies))
    return orphans.groupBy("movie_id", "genre_id").agg(F.count("*").alias("link_count"))


JUNCTION_ORPHANS_SQL = f"""
WITH {GENRE_ENTRIES}
SELECT movie_id, entry.id AS genre_id, count(*) AS link_count
FROM entries ANTI JOIN (SELECT entry.id AS named_id FROM entries WHERE entry.name <> '') ON entry.id = named_id
GROUP BY ALL
"""


def normalize_non_duplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the junction table and both lookups from records that occur once, and flag links with a matching genre."""
    lake = create_empty_lake(spark)
    rebuild_lookups_from_non_duplicates(
        lake, read_table(spark, data_dir, "bronze_movies")
    )
    genre_ids = (
        lake.genres.read()
        .select(F.col("id").alias("genre_id"), F.lit(True).alias("in_lookup"))
        .distinct()
    )
    flagged_links = lookup_join(lake.junction.read(), genre_ids, ["genre_id"]).fillna(
        {"in_lookup": False}
    )
    return flagged_links.select("moviegenre_id", "movie_id", "genre_id", "in_lookup")


NORMALIZE_NON_DUPLICATED_SQL = """
WITH kept AS (SELECT movie FROM bronze_movies WHERE movie IS NOT NULL GROUP BY movie HAVING count(*) = 1),
entries AS (SELECT movie.id AS movie_id, unnest(movie.genres) AS entry FROM kept)
SELECT row_number() OVER (ORDER BY movie_id NULLS FIRST, entry.id NULLS FIRST) AS moviegenre_id,
       movie_id, entry.id AS genre_id,
       coalesce(entry.id IN (SELECT entry.id FROM entries WHERE entry.name <> ''), false) AS in_lookup
FROM entries
"""


def genre_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze with blank genre names set to the most frequent name per id, and report every blank entry."""
    return repair_genre_names(
        read_table(spark, data_dir, "bronze_movies"), create_empty_lake(spark).bronze
    )


GENRE_NAME_REPAIR_SQL = f"""
WITH {GENRE_ENTRIES},
judged AS (
    SELECT surrogatekey, genre_pos, entry.id AS genre_id, entry.name, coalesce(trim(entry.name, ' '), '') = '' AS blank
    FROM entries WHERE entry.id IS NOT NULL
),
usual AS (
    SELECT genre_id, name AS new_name FROM judged WHERE NOT blank GROUP BY genre_id, name
    QUALIFY row_number() OVER (PARTITION BY genre_id ORDER BY count(*) DESC, name) = 1
)
SELECT surrogatekey, genre_pos, genre_id, name AS old_name, new_name
FROM judged LEFT JOIN usual USING (genre_id)
WHERE blank
"""


def genre_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genres that share an id or a name, which would cause join fan-out or merge unrelated rows."""
    return find_ambiguous_genres(_read_bronze_movies(spark, data_dir))


GENRE_LOOKUP_CONFLICTS_SQL = f"""
WITH {GENRE_ENTRIES}
SELECT *, greatest(count(id) OVER (PARTITION BY id), 1) AS names_of_id, count(*) OVER (PARTITION BY name) AS ids_of_name
FROM (SELECT entry.id, entry.name, count(*) AS entry_count FROM entries WHERE entry.name <> '' GROUP BY ALL)
QUALIFY names_of_id > 1 OR ids_of_name > 1
"""


def language_lookup_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return languages that get a separate id only due to case or whitespace, with their most frequent spelling."""
    return find_language_variants(_read_bronze_movies(spark, data_dir))


LANGUAGE_LOOKUP_VARIANTS_SQL = f"""
SELECT name, row_count, first_value(name) OVER (PARTITION BY code ORDER BY row_count DESC, name) AS usual_name
FROM (
    SELECT movie.originallanguage AS name, {normalize_text("movie.originallanguage")} AS code, count(*) AS row_count
    FROM bronze_movies GROUP BY ALL
)
WHERE code IS NOT NULL
QUALIFY name <> usual_name
"""


def _read_bronze_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return unnest(read_table(spark, data_dir, "bronze_movies"))


def _flag_new_rows(
    df: DataFrame, new_rows: DataFrame, join_keys: list[str]
) -> DataFrame:
    flags = new_rows.select(*join_keys, F.lit(True).alias("is_new"))
    return equi_join(df, flags, join_keys, null_safe=True).fillna({"is_new": False})
