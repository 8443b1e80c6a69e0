"""Catalog reports: a denormalized view with one row per movie, and per-genre metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.dates import utc_year
from filmstrata.functions.records import genre_ids, project_array_fields
from filmstrata.functions.rules import BUDGET
from filmstrata.operators.joins import measure
from filmstrata.operators.lookups import (
    prepare_language_lookup,
    look_up_elements,
    with_language_key,
)
from filmstrata.operators.nesting import explode_list, unnest
from filmstrata.operators.quality import (
    get_clean_and_repaired_rows,
    repair_invalid_values,
)
from filmstrata.operators.ranking import current_movies, get_top_n_per_group
from filmstrata.schema import RECORD
from filmstrata.session import materialize


def build_movie_catalog(
    bronze: DataFrame, genres: DataFrame, languages: DataFrame
) -> DataFrame:
    """Return the latest version of each movie, repaired and enriched with its language key and genre names."""
    movies = repair_invalid_values(
        current_movies(
            bronze,
            ["title", "releasedate", "runtime", "budget", "originallanguage", "genres"],
        )
    )
    names_by_id = (
        genres.dropna(subset=["id"])
        .groupBy("id")
        .agg(F.collect_set("name").alias("names"))
    )
    enriched = look_up_elements(
        movies.withColumn("genres", genre_ids(F.col("genres"))),
        "id",
        "genres",
        names_by_id,
    )
    matched_genres = F.array_compact("genres")
    return with_language_key(enriched, prepare_language_lookup(languages)).select(
        "id",
        "title",
        utc_year(F.col("releasedate")).alias("release_year"),
        "runtime",
        "budget",
        "originallanguage_id",
        F.concat_ws(
            "|", F.sort_array(F.array_distinct(F.flatten(matched_genres)))
        ).alias("genre_names"),
        F.coalesce(
            F.array_size("genres") - F.array_size(matched_genres), F.lit(0)
        ).alias("unknown_genres"),
    )


def finance_by_genre_and_year(bronze: DataFrame) -> DataFrame:
    """Aggregate budget, revenue and mean runtime by genre and release year, using each movie's latest repaired version."""
    movies = get_clean_and_repaired_rows(
        current_movies(
            bronze, ["releasedate", "runtime", "budget", "revenue", "genres"]
        )
    )
    movie_genres = movies.withColumn("genre_id", F.explode(genre_ids(F.col("genres"))))
    return movie_genres.groupBy(
        "genre_id", utc_year(F.col("releasedate")).alias("release_year")
    ).agg(
        F.count("*").alias("movie_count"),
        F.sum("budget").alias("budget_total"),
        F.sum("revenue").alias("revenue_total"),
        F.avg("runtime").alias("mean_runtime"),
    )


def most_profitable_by_genre(bronze: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` movies per genre by profit (revenue minus repaired budget)."""
    movies = current_movies(bronze, ["title", "budget", "revenue", "genres"])
    profit = F.col("revenue") - BUDGET.repaired()
    movie_genres = movies.where(profit.isNotNull()).select(
        F.explode(genre_ids(F.col("genres"))).alias("genre_id"),
        F.col("id").alias("movie_id"),
        "title",
        profit.alias("profit"),
    )
    top_movies = get_top_n_per_group(
        movie_genres, "genre_id", [F.desc("profit"), "movie_id"], count
    )
    return top_movies.select("genre_id", "place", "movie_id", "title", "profit")


def genre_affinity(movie_genres: DataFrame) -> DataFrame:
    """Compute the movie count and lift for each pair of co-occurring genres in (``movie_id``, ``genre_id``) rows.

    To avoid generating pairs per movie, movies are first counted per genre combination, of which
    there are far fewer, and each combination adds its count to the pairs it contains. A combination's
    size is bounded by the number of distinct genres, regardless of how many rows a movie has.
    """
    genre_sets = (
        movie_genres.dropna()
        .groupBy("movie_id")
        .agg(F.sort_array(F.collect_set("genre_id")).alias("genres"))
    )
    combinations = materialize(
        genre_sets.groupBy("genres").agg(F.count("*").alias("movies"))
    )
    exploded = combinations.select(
        "genres", "movies", F.posexplode("genres").alias("place", "genre_a")
    )
    remaining_genres = F.slice("genres", F.col("place") + 2, F.array_size("genres"))
    pair_counts = (
        exploded.withColumn("genre_b", F.explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("movies").alias("movie_count"))
    )
    genre_counts = measure(
        exploded.groupBy("genre_a").agg(F.sum("movies").cast("double"))
    )
    for side in ("a", "b"):
        pair_counts = genre_counts.renamed(f"genre_{side}", f"movies_{side}").join_onto(
            pair_counts, [f"genre_{side}"]
        )
    total_movies = combinations.agg(F.sum("movies").cast("double")).scalar()
    lift = F.col("movie_count") * total_movies / (F.col("movies_a") * F.col("movies_b"))
    return pair_counts.select("genre_a", "genre_b", "movie_count", lift.alias("lift"))


def delivered_genre_entries(deliveries: DataFrame) -> DataFrame:
    """Flatten deliveries to one row per genre entry of each record, with the record and genre array positions."""
    projected = project_array_fields("id", "title", "genres")
    deduplicated = deliveries.select(
        "delivery_id", "sent_at", projected.alias(RECORD)
    ).dropDuplicates(["delivery_id"])
    records = unnest(
        explode_list(
            deduplicated, keep=["delivery_id", "sent_at"], position="record_pos"
        )
    )
    parent_columns = ["delivery_id", "record_pos", "sent_at", "id", "title"]
    return explode_list(
        records, "genres", "entry", keep=parent_columns, position="genre_pos"
    ).select(
        "delivery_id",
        "record_pos",
        "genre_pos",
        "sent_at",
        F.col("id").alias("movie_id"),
        "title",
        F.col("entry.id").alias("genre_id"),
        F.col("entry.name").alias("genre_name"),
    )
