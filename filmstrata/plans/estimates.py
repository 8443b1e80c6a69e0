"""Plans for approximate aggregations and ML models.

Results are approximate, with error bounds. The SQL in this module defines the baselines they are evaluated against.
"""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.models.budget import estimate_budgets
from filmstrata.models.genre import predict_genres
from filmstrata.plans.snapshot import read_table
from filmstrata.plans.sql_parts import CURRENT_MOVIES
from filmstrata.reports.sketches import (
    distinct_counts_by_day,
    frequent_ids,
    percentiles_by_language,
)


def approx_distinct_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of bronze records and movies, per ingest date and overall."""
    return distinct_counts_by_day(read_table(spark, data_dir, "bronze_movies"))


EXACT_DISTINCT_COUNTS_SQL = """
SELECT p_ingestdate, count(*) AS row_count, count(DISTINCT movie) AS records, count(DISTINCT movie.id) AS ids
FROM bronze_movies
GROUP BY ROLLUP (p_ingestdate)
"""


def approx_frequent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie ids that an exporter frequently resends (heavy hitters), with estimated row counts."""
    return frequent_ids(read_table(spark, data_dir, "bronze_movies"))


MOVIE_IDS_SQL = "SELECT movie.id FROM bronze_movies WHERE movie.id IS NOT NULL"


def approx_rule_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate runtime and budget percentiles per language, for evaluating the data quality thresholds."""
    return percentiles_by_language(read_table(spark, data_dir, "bronze_movies"))


RULE_VALUES_SQL = (
    "SELECT movie.originallanguage, movie.runtime, movie.budget FROM bronze_movies"
)


def budget_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a budget for every movie, to improve on imputing the constant minimum."""
    return estimate_budgets(read_table(spark, data_dir, "bronze_movies"))


BUDGET_SPLITS_SQL = f"""
WITH {CURRENT_MOVIES}
SELECT movie.id,
       CASE WHEN movie.budget IS NULL OR movie.budget < 1e6 THEN 'fill'
            WHEN movie.id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
       movie.budget
FROM movies
"""


def genre_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each movie's main genre from its text, so movies without one can be added to the junction table."""
    return predict_genres(read_table(spark, data_dir, "bronze_movies"))


MAIN_GENRE_SPLITS_SQL = f"""
WITH {CURRENT_MOVIES}
SELECT id, CASE WHEN main_genre_id IS NULL THEN 'fill' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
       main_genre_id
FROM (SELECT movie.id, list_filter(movie.genres, lambda g: g.id IS NOT NULL)[1].id AS main_genre_id FROM movies)
"""
