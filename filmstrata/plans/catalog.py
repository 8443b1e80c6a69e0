"""Movie-level plans: current versions, version history, entity resolution and genre metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType

from filmstrata.functions.records import flat_fields
from filmstrata.jobs.current import rebuild_current, upsert_deliveries
from filmstrata.jobs.masters import FILM_IDS_SCHEMA, MASTERS_SCHEMA, rebuild_masters
from filmstrata.operators.lookups import build_links
from filmstrata.operators.nesting import unnest
from filmstrata.plans.snapshot import create_empty_lake, read_table
from filmstrata.plans.sql_parts import (
    CURRENT_MOVIE_GENRES,
    CURRENT_MOVIES,
    DELIVERED_RECORDS,
    GENRE_ENTRIES,
    LOADABLE,
    flat_columns,
    floored_budget,
    utc_timestamp,
)
from filmstrata.reports.catalog import (
    delivered_genre_entries,
    finance_by_genre_and_year,
    genre_affinity,
    most_profitable_by_genre,
    build_movie_catalog,
)
from filmstrata.reports.identity import identity_clusters, version_history
from filmstrata.schema import FIELD_TYPES, MOVIE


def current_movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current movies table from bronze, upsert the deliveries, and return each row with its merge action."""
    table = create_empty_lake(spark).table("current_movies", MOVIE)
    rebuild_current(table, read_table(spark, data_dir, "bronze_movies"))
    actions = upsert_deliveries(table, read_table(spark, data_dir, "movie_deliveries"))
    df = table.read().join(actions, "id", "left").fillna({"action": "kept"})
    return df.select(
        "id", "action", "title", "price", "budget", "revenue", "runtime", "updateddate"
    )


CURRENT_MOVIES_UPSERT_SQL = f"""
WITH {CURRENT_MOVIES}, {DELIVERED_RECORDS},
source AS (
    SELECT movie AS sent FROM delivered WHERE movie.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY movie.id ORDER BY movie.updateddate DESC NULLS LAST, delivery_id DESC, record_pos DESC
    ) = 1
),
merged AS (
    SELECT CASE WHEN movie IS NULL THEN 'inserted'
                WHEN sent.updateddate > coalesce(movie.updateddate, '-infinity') THEN 'updated'
                ELSE 'kept' END AS action,
           CASE WHEN action = 'kept' THEN movie ELSE sent END AS stored
    FROM movies FULL JOIN source ON movie.id = sent.id
)
SELECT stored.id, action, stored.title, stored.price, stored.budget, stored.revenue, stored.runtime,
       {utc_timestamp("stored.updateddate")} AS updateddate
FROM merged
"""


def movie_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's version history (SCD Type 2) from bronze, collapsing consecutive duplicates."""
    return version_history(read_table(spark, data_dir, "bronze_movies"))


MOVIE_VERSION_HISTORY_SQL = f"""
WITH edits AS (
    SELECT surrogatekey, movie.*, struct_update(movie, updatedby := '', updateddate := 0) AS content
    FROM bronze_movies WHERE movie.id IS NOT NULL
),
starts AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY id) AS id_rows,
           {utc_timestamp("coalesce(updateddate, createddate)")} AS valid_from
    FROM edits
    WINDOW in_order AS (PARTITION BY id ORDER BY updateddate NULLS FIRST, surrogatekey)
    QUALIFY content IS DISTINCT FROM lag(content) OVER in_order
)
SELECT id, row_number() OVER in_order AS version_no, surrogatekey AS first_key, title, price,
       coalesce(lead(place) OVER in_order, id_rows + 1) - place AS row_count,
       valid_from, lead(valid_from) OVER in_order AS valid_to, lead(place) OVER in_order IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY id ORDER BY place)
"""


def movie_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movie ids that refer to the same film, using connected components over shared external URLs."""
    return identity_clusters(read_table(spark, data_dir, "bronze_movies"))


MOVIE_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT id, field, url
    FROM (SELECT movie.id, movie.imdburl, movie.tmdburl FROM bronze_movies)
    UNPIVOT (url FOR field IN (imdburl, tmdburl))
    WHERE id IS NOT NULL AND trim(url, ' ') <> ''
),
neighbours AS (SELECT DISTINCT a.id, b.id AS other FROM links a JOIN links b USING (field, url)),
reached(id, other) AS (
    SELECT DISTINCT movie.id, movie.id FROM bronze_movies WHERE movie.id IS NOT NULL
    UNION
    SELECT reached.id, neighbours.other FROM reached JOIN neighbours ON reached.other = neighbours.id
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
"""


def film_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each film's ids and versions into one stored master record and return the flattened records."""
    lake = create_empty_lake(spark)
    masters = lake.table("film_masters", MASTERS_SCHEMA)
    rebuild_masters(
        read_table(spark, data_dir, "bronze_movies"),
        masters,
        lake.table("film_ids", FILM_IDS_SCHEMA),
    )
    return masters.read().select("id_count", "row_count", *flat_fields())


_IS_KNOWN = {StringType: "trim({}, ' ') <> ''", ArrayType: "len({}) > 0"}

_NEWEST_KNOWN = ", ".join(
    f"arg_max({name}, recency) FILTER ({_IS_KNOWN.get(type(data_type), '{} IS NOT NULL').format(name)}) AS {name}"
    for name, data_type in FIELD_TYPES.items()
    if name != "id"
)

FILM_MASTER_MERGE_SQL = f"""
WITH clusters AS ({MOVIE_IDENTITY_CLUSTERS_SQL}),
versions AS (
    SELECT movie.*, row_number() OVER (ORDER BY movie.updateddate NULLS FIRST, surrogatekey) AS recency
    FROM bronze_movies
),
films AS (
    SELECT cluster_id AS id, count(DISTINCT id) AS id_count, count(*) AS row_count, {_NEWEST_KNOWN}
    FROM versions JOIN clusters USING (id) GROUP BY cluster_id
)
SELECT id_count, row_count, {flat_columns("")} FROM films
"""


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per movie, enriched with the language key and genre names from the lookup tables."""
    bronze, genres, languages = (
        read_table(spark, data_dir, name)
        for name in ("bronze_movies", "known_genres", "known_languages")
    )
    return build_movie_catalog(bronze, genres, languages)


MOVIE_CATALOG_SQL = f"""
WITH {CURRENT_MOVIE_GENRES},
named AS (
    SELECT movie.id AS movie_id, string_agg(DISTINCT name, '|' ORDER BY name) AS names,
           count(*) - count(name) AS unknown
    FROM movie_genres LEFT JOIN known_genres ON genre_id = known_genres.id
    GROUP BY ALL
)
SELECT movie.id, movie.title, year({utc_timestamp("movie.releasedate")})::INT AS release_year, abs(movie.runtime) AS runtime,
       {floored_budget()} AS budget, originallanguage_id,
       coalesce(names, '') AS genre_names, coalesce(unknown, 0)::INT AS unknown_genres
FROM movies
LEFT JOIN known_languages ON movie.originallanguage IS NOT DISTINCT FROM name
LEFT JOIN named ON movie.id = movie_id
"""


def genre_year_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate budget, revenue and runtime of the cleaned current movies by genre and release year."""
    return finance_by_genre_and_year(read_table(spark, data_dir, "bronze_movies"))


GENRE_YEAR_FINANCE_SQL = f"""
WITH {CURRENT_MOVIE_GENRES}
SELECT genre_id, year({utc_timestamp("movie.releasedate")})::INT AS release_year, count(*) AS movie_count,
       sum({floored_budget()}) AS budget_total, sum(movie.revenue) AS revenue_total, avg(abs(movie.runtime)) AS mean_runtime
FROM movie_genres
WHERE {LOADABLE}
GROUP BY ALL
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable current movies in each genre."""
    return most_profitable_by_genre(read_table(spark, data_dir, "bronze_movies"))


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {CURRENT_MOVIE_GENRES}
SELECT genre_id, row_number() OVER (PARTITION BY genre_id ORDER BY profit DESC, movie_id)::INT AS place,
       movie_id, title, profit
FROM (SELECT genre_id, movie.id AS movie_id, movie.title, movie.revenue - {floored_budget()} AS profit FROM movie_genres)
WHERE profit IS NOT NULL
QUALIFY place <= 10
"""


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence count and lift for each genre pair."""
    return genre_affinity(
        build_links(unnest(read_table(spark, data_dir, "bronze_movies")))
    )


GENRE_PAIRS_SQL = f"""
WITH {GENRE_ENTRIES},
pairs AS (SELECT DISTINCT movie_id, entry.id AS genre FROM entries WHERE movie_id IS NOT NULL AND entry.id IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY genre) AS movies FROM pairs)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count,
       count(*) * (SELECT count(DISTINCT movie_id) FROM pairs) / any_value(a.movies * b.movies) AS lift
FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""


def delivery_genre_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the deliveries' movie and genre arrays into one row per genre entry, with lineage columns."""
    return delivered_genre_entries(read_table(spark, data_dir, "movie_deliveries"))


DELIVERY_GENRE_ENTRIES_SQL = f"""
WITH {DELIVERED_RECORDS}
SELECT delivery_id, record_pos, genre_pos, {utc_timestamp("sent_at")} AS sent_at, movie.id AS movie_id, movie.title,
       entry.id AS genre_id, entry.name AS genre_name
FROM (SELECT *, unnest(movie.genres) AS entry, generate_subscripts(movie.genres, 1)::INT AS genre_pos FROM delivered)
"""
