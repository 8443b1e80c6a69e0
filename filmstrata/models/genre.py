"""Predict a movie's main genre from its text fields using naive Bayes over hashed words.

The model is a sparse table with one weight per co-occurring genre and word bucket, so it supports
any number of genres. Per-genre word frequencies are interpolated with corpus frequencies (Jelinek-Mercer
smoothing). With additive smoothing, as used by Spark ML, the pseudocounts of unused buckets would
dominate rare genres.

Common words make the movie-by-genre score matrix nearly dense, so it is never expanded into rows. Each
task scores one tile (a batch of movies by a block of genres) and keeps only the top score per movie.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from filmstrata.functions.records import main_genre
from filmstrata.models.holdout import TRAIN, split_by_id
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.ranking import current_movies
from filmstrata.operators.slicing import choose_partition_count
from filmstrata.schema import struct_of
from filmstrata.session import materialize

TEXT_FIELDS = ("title", "tagline", "overview")

WORD_BUCKETS = 2**15

# Interpolation weight of the genre's word distribution; the corpus distribution gets the remainder.
_TYPICAL_SHARE = 0.3

# Approximate tile size. More movies or genres increase the number of tiles, not their size.
_TILE_WORDS = 2**21
_TILE_GENRES = 64


def predict_genres(bronze: DataFrame) -> DataFrame:
    """Return each movie's ``split``, ``main_genre_id`` (if any) and ``predicted_genre_id``.

    The prediction is always a label from the training set, and is null only if that set is empty.
    """
    label = main_genre(F.col("genres"))
    current = current_movies(bronze, [*TEXT_FIELDS, "genres"]).repartition(
        choose_partition_count(bronze), "id"
    )
    movies = materialize(
        current.select(
            "id",
            split_by_id(label.isNotNull()).alias("split"),
            label.alias("main_genre_id"),
            hash_words_to_buckets(F.concat_ws(" ", *TEXT_FIELDS)).alias("words"),
        )
    )
    train = movies.where(F.col("split") == TRAIN).select(
        F.col("main_genre_id").alias("genre"), "words"
    )
    priors = materialize(train.groupBy("genre").agg(F.log(F.count("*")).alias("prior")))

    scores = _compute_top_genre_scores(
        movies, fit_word_weights(train).join(priors, "genre"), priors.count()
    )
    top_by_words = scores.groupBy("id").agg(
        _argmax_genre(F.col("score")).alias("by_words")
    )
    # Genres that share no words with a movie score only their prior, so only the most frequent one can win.
    best = F.least("by_words", priors.agg(_argmax_genre(F.col("prior"))).scalar())
    scored = movies.join(top_by_words, "id", "left")
    return scored.select(
        "id", "split", "main_genre_id", best["genre"].alias("predicted_genre_id")
    )


def hash_words_to_buckets(text: Column) -> Column:
    """Return the distinct hash buckets of the words in ``text``, ignoring case."""
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_distinct(
        F.transform(
            words, lambda word: F.pmod(F.hash(F.lower(word)), F.lit(WORD_BUCKETS))
        )
    )


def fit_word_weights(train: DataFrame) -> DataFrame:
    """Fit a ``weight`` per (``genre``, ``bucket``) pair from training rows with ``genre`` and ``words`` columns."""
    freqs = (
        train.select("genre", F.explode("words").alias("bucket"))
        .groupBy("genre", "bucket")
        .count()
    )
    # The window is bounded: a genre has at most one row per bucket, regardless of its movie count.
    freqs = materialize(
        freqs.withColumn(
            "in_genre",
            F.col("count") / F.sum("count").over(Window.partitionBy("genre")),
        )
    )
    total = freqs.agg(F.sum("count")).first()[0]
    corpus_freqs = freqs.groupBy("bucket").agg((F.sum("count") / total).alias("in_all"))
    weight = F.log1p(
        _TYPICAL_SHARE * F.col("in_genre") / ((1 - _TYPICAL_SHARE) * F.col("in_all"))
    )
    return freqs.join(corpus_freqs, "bucket").select(
        "genre", "bucket", weight.alias("weight")
    )


def _compute_top_genre_scores(
    movies: DataFrame, model: DataFrame, genre_count: int
) -> DataFrame:
    """Return the top ``genre`` and its ``score`` per movie ``id`` and genre block. Ties go to the smaller genre id.

    A genre is skipped for a batch if it shares no words with any movie in that batch.
    """

    def score_tile(texts: pa.Table, params: pa.Table) -> pa.Table:
        words = pc.list_flatten(texts["words"]).to_numpy().astype(np.intp)
        movie_indices = (
            pc.list_parent_indices(texts["words"]).to_numpy().astype(np.intp)
        )
        genres, priors, buckets, weights = (
            params[name].to_numpy() for name in ("genre", "prior", "bucket", "weight")
        )
        best_genre = np.zeros(len(texts), genres.dtype)
        best_score = np.full(len(texts), -np.inf)
        for genre in np.unique(genres):
            genre_indices = np.flatnonzero(genres == genre)
            bucket_weights = np.bincount(
                buckets[genre_indices], weights[genre_indices], WORD_BUCKETS
            )
            score = priors[genre_indices[0]] + np.bincount(
                movie_indices, bucket_weights[words], len(texts)
            )
            best_genre[score > best_score] = genre
            best_score = np.maximum(best_score, score)
        return pa.table(
            {"id": texts["id"], "genre": best_genre, "score": best_score}
        ).filter(best_score > -np.inf)

    # Add one per movie, since a movie with no words still uses memory.
    word_count = movies.agg(F.sum(F.size("words") + 1)).first()[0]
    num_batches = math.ceil((word_count or 1) / _TILE_WORDS)
    num_blocks = math.ceil((genre_count or 1) / _TILE_GENRES)

    def group_by_tile(rows: DataFrame, block: Column) -> GroupedData:
        tiled = rows.withColumn("tile", F.col("batch") * num_blocks + block).drop(
            "batch", "block"
        )
        return tiled.repartitionById(num_batches * num_blocks, F.col("tile")).groupBy(
            "tile"
        )

    batched = movies.select(
        "id", "words", _hash_bucket("id", num_batches).alias("batch")
    )
    terms = batched.repartitionById(num_batches, F.col("batch")).select(
        "batch", F.explode("words").alias("bucket")
    )
    params = lookup_join(materialize(terms.distinct()), model, ["bucket"], "inner")
    texts = batched.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    tiles = group_by_tile(texts, F.col("block")).cogroup(
        group_by_tile(params, _hash_bucket("genre", num_blocks))
    )
    id_type = movies.schema["id"].dataType
    genre_type = model.schema["genre"].dataType
    return tiles.applyInArrow(
        score_tile, struct_of(id=id_type, genre=genre_type, score=DoubleType())
    )


def _hash_bucket(key: str, num_buckets: int) -> Column:
    """Hash a key into one of ``num_buckets`` roughly equal buckets."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def _argmax_genre(score: Column) -> Column:
    """Aggregate to the top-scoring genre as the minimum (``loss``, ``genre``) struct. Ties go to the smaller id."""
    return F.min(F.struct((-score).alias("loss"), "genre"))
