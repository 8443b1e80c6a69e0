"""Estimate a movie's budget from its other fields using ridge regression on the log budget."""

import math

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.dates import utc_year
from filmstrata.functions.records import main_genre
from filmstrata.functions.rules import BUDGET, RUNTIME
from filmstrata.models.holdout import TRAIN, split_by_id
from filmstrata.operators.ranking import current_movies
from filmstrata.session import materialize

# Feature hashing keeps the model size fixed regardless of the number of genres and languages.
_HASH_BUCKETS = {"main_genre": 256, "originallanguage": 128}

_RIDGE_PENALTY = 0.01


def estimate_budgets(bronze: DataFrame) -> DataFrame:
    """Return each movie's ``split``, raw ``budget`` and an ``estimated_budget`` that passes the budget rule.

    The model is fitted in one pass over the training set. Estimates are capped at the maximum training budget.
    """
    movies = current_movies(
        bronze,
        ["budget", "revenue", "runtime", "releasedate", "originallanguage", "genres"],
    )
    numeric_features = _build_numeric_features()
    dataset = materialize(
        movies.select(
            "id",
            split_by_id(BUDGET.passes()).alias("split"),
            "budget",
            "originallanguage",
            main_genre(F.col("genres")).cast("string").alias("main_genre"),
            *(value.alias(name) for name, value in numeric_features.items()),
        )
    )
    is_train = (F.col("split") == TRAIN) & (F.col("budget") < math.inf)
    max_budget = dataset.where(is_train).agg(F.max("budget")).first()[0]
    if max_budget is None:
        return dataset.select(
            "id", "split", "budget", F.lit(BUDGET.minimum).alias("estimated_budget")
        )

    features = _with_features(dataset, list(numeric_features))
    regression = GeneralizedLinearRegression(family="gaussian", regParam=_RIDGE_PENALTY)
    model = regression.fit(
        features.where(is_train).select("features", F.log("budget").alias("label"))
    )
    estimate = _clamp(F.exp("prediction"), BUDGET.minimum, max_budget)
    return model.transform(features).select(
        "id", "split", "budget", estimate.alias("estimated_budget")
    )


def _build_numeric_features() -> dict[str, Column]:
    """Build the numeric features, each limited to a plausible range and paired with a presence indicator."""
    revenue = F.col("revenue")
    runtime = RUNTIME.repaired()
    year = utc_year(F.col("releasedate"))
    feature_specs = {
        "revenue": (
            (revenue > 0) & (revenue < math.inf),
            F.log(_clamp(revenue, 1e3, 1e11)),
        ),
        "runtime": (runtime.between(1, 400), runtime / 100),
        "year": (year.isNotNull(), (_clamp(year, 1880, 2100) - 2000) / 25),
    }
    features = {}
    for name, (is_known, value) in feature_specs.items():
        features[f"{name}_value"] = F.when(is_known, value).otherwise(0.0)
        features[f"{name}_known"] = F.when(is_known, 1.0).otherwise(0.0)
    return features


def _with_features(dataset: DataFrame, numeric_cols: list[str]) -> DataFrame:
    for name, num_buckets in _HASH_BUCKETS.items():
        hasher = FeatureHasher(
            numFeatures=num_buckets, inputCols=[name], outputCol=f"{name}_bucket"
        )
        dataset = hasher.transform(dataset)
    input_cols = [*numeric_cols, *(f"{name}_bucket" for name in _HASH_BUCKETS)]
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        dataset
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
