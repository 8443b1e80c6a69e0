"""Validate sketches against exact counts and evaluate models on held-out movies."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from filmstrata.models.budget import estimate_budgets
from filmstrata.models.genre import predict_genres, hash_words_to_buckets
from filmstrata.plans import estimates
from filmstrata.plans.snapshot import read_table
from filmstrata.reports.sketches import frequent_ids
from filmstrata.schema import BRONZE
from tests.compare import assert_same_rows, max_operator_output_rows, rows_of, run_sql
from tests.rows import bronze_row, make_df, genres, movie


@pytest.fixture(
    params=["large_snapshot", "small_snapshot", "odd_snapshot", "empty_snapshot"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = rows_of(run_sql(estimates.EXACT_DISTINCT_COUNTS_SQL, data_dir))

    approx_rows = rows_of(estimates.approx_distinct_by_day(spark, data_dir))

    for approx, exact in zip(approx_rows, exact_rows, strict=True):
        assert approx[:2] == exact[:2]
        assert approx[2:] == pytest.approx(exact[2:], rel=0.05)


def assert_frequent_ids(reported, ids):
    counts, total = Counter(ids), len(ids)
    assert {row[0] for row in reported} >= {
        movie_id for movie_id, count in counts.items() if count >= 0.005 * total
    }
    for movie_id, estimate, total_rows in reported:
        assert counts[movie_id] >= 0.003 * total
        assert abs(estimate - counts[movie_id]) <= math.ceil(0.001 * total)
        assert total_rows == total


def test_frequent_ids_are_found(spark, data_dir):
    ids = run_sql(estimates.MOVIE_IDS_SQL, data_dir)["id"].to_pylist()

    assert_frequent_ids(rows_of(estimates.approx_frequent_movies(spark, data_dir)), ids)


def test_frequent_ids_near_threshold_with_long_tail(spark):
    bucket = F.col("id") % 1_000
    ids = (
        F.when(bucket < 5, -1)
        .when(bucket < 7, -2)
        .when(bucket < 340, -3)
        .otherwise(F.col("id"))
    )
    bronze = spark.range(0, 400_000, 1, 20).select(
        F.struct(ids.alias("id")).alias("movie")
    )

    assert_frequent_ids(
        rows_of(frequent_ids(bronze)),
        bronze.select("movie.id").toArrow()["id"].to_pylist(),
    )


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    def nan_last_key(value):
        return (True, 0.0) if math.isnan(value) else (False, value)

    groups = defaultdict(list)
    for language, *values in rows_of(run_sql(estimates.RULE_VALUES_SQL, data_dir)):
        for name, value in zip(("runtime", "budget"), values):
            if value is not None:
                groups[language, name].append(nan_last_key(value))

    approx_rows = rows_of(estimates.approx_rule_quantiles(spark, data_dir))

    assert len(approx_rows) == 5 * len(groups)
    for language, name, percentile, count, estimate in approx_rows:
        values = sorted(groups[language, name])
        low_rank = bisect_left(values, nan_last_key(estimate))
        high_rank = bisect_right(values, nan_last_key(estimate))
        assert count == len(values)
        assert low_rank < high_rank
        assert 100 * low_rank <= (percentile + 1) * count
        assert 100 * high_rank >= (percentile - 1) * count


def test_every_movie_gets_a_valid_budget_estimate(spark, data_dir):
    result = estimates.budget_estimate_model(spark, data_dir).toArrow()

    assert_same_rows(
        result.drop_columns("estimated_budget"),
        run_sql(estimates.BUDGET_SPLITS_SQL, data_dir),
    )
    assert all(
        1e6 <= estimate < math.inf
        for estimate in result["estimated_budget"].to_pylist()
    )


def test_every_movie_gets_a_genre_from_the_training_set(spark, data_dir):
    result = estimates.genre_fill_model(spark, data_dir).toArrow()

    rows = rows_of(result)
    assert_same_rows(
        result.drop_columns("predicted_genre_id"),
        run_sql(estimates.MAIN_GENRE_SPLITS_SQL, data_dir),
    )
    assert {predicted for *_, predicted in rows} <= {
        label for _, split, label, _ in rows if split == "train"
    }


def alter_held_out_field(bronze, name, value):
    altered = F.expr(f"if(movie.id % 5 = 0, {value}, movie.{name})")
    return bronze.withColumn("movie", F.col("movie").withField(name, altered))


def test_budget_model_beats_median_baseline_without_label_leakage(
    spark, medium_snapshot
):
    bronze = read_table(spark, medium_snapshot, "bronze_movies")

    rows = rows_of(estimate_budgets(bronze))
    altered = rows_of(estimate_budgets(alter_held_out_field(bronze, "budget", "1e12")))

    median = statistics.median(
        budget for _, split, budget, _ in rows if split == "train"
    )
    test_pairs = [
        (budget, estimate) for _, split, budget, estimate in rows if split == "test"
    ]
    error = sum(abs(math.log(estimate / budget)) for budget, estimate in test_pairs)
    assert error < 0.75 * sum(
        abs(math.log(median / budget)) for budget, _ in test_pairs
    )
    assert [row[3] for row in altered] == pytest.approx([row[3] for row in rows])


def test_genre_model_beats_majority_baseline_without_label_leakage(
    spark, medium_snapshot
):
    bronze = read_table(spark, medium_snapshot, "bronze_movies")

    rows = rows_of(predict_genres(bronze))
    altered = rows_of(
        predict_genres(
            alter_held_out_field(
                bronze, "genres", "array(struct(-1L AS id, 'x' AS name))"
            )
        )
    )

    majority_label = statistics.mode(
        label for _, split, label, _ in rows if split == "train"
    )
    test_pairs = [
        (label, predicted) for _, split, label, predicted in rows if split == "test"
    ]
    assert (
        statistics.mean(
            (label == predicted) - (label == majority_label)
            for label, predicted in test_pairs
        )
        > 0.2
    )
    assert [row[3] for row in altered] == [row[3] for row in rows]


def test_models_learn_synthetic_signal_despite_edge_case_records(spark):
    # The only predictive word is at the end of a long overview, and its case is swapped in the held-out movies.
    classes = [("dragon", 1, 2e6), ("sheriff", 2, 2e7), ("ΔΡΆΜΑ", 3, 2e8)]
    records = [
        None,
        movie(None),
        movie(-1, title=None, budget=math.nan),
        movie(-2, budget=math.inf, runtime=-(2**63)),
    ]
    for movie_id in range(90):
        word, genre_id, budget = classes[movie_id % 3]
        overview = "and so on " * 500 + (word.swapcase() if movie_id % 5 == 0 else word)
        records.append(
            movie(
                movie_id,
                overview=overview,
                genres=genres(None, (genre_id, "")),
                budget=budget,
            )
        )
    bronze = make_df(
        spark, [bronze_row(key, record) for key, record in enumerate(records)], BRONZE
    )

    genre_rows = rows_of(predict_genres(bronze).where("split = 'test'"))
    budget_rows = rows_of(estimate_budgets(bronze).where("split = 'test'"))

    assert len(genre_rows) == len(budget_rows) == 18
    assert all(predicted == label for *_, label, predicted in genre_rows)
    assert all(
        estimate == pytest.approx(budget, rel=0.05)
        for *_, budget, estimate in budget_rows
    )


@pytest.mark.parametrize("genre_count", [3, 600])
def test_genre_model_is_accurate_with_few_or_many_classes(
    spark, either_join, genre_count
):
    def make_row(genre, version):
        title = " ".join(f"word{genre}{letter}" for letter in "abc")
        return bronze_row(
            5 * genre + version,
            movie(5 * genre + version, title=title, genres=genres((genre, "x"))),
        )

    rows = [
        make_row(genre, version) for genre in range(genre_count) for version in range(3)
    ]

    test_df = predict_genres(make_df(spark, rows, BRONZE)).where("split = 'test'")

    assert rows_of(test_df.select("id", "predicted_genre_id")) == [
        (5 * genre, genre) for genre in range(genre_count)
    ]


def test_words_shared_by_all_genres_do_not_cause_join_fanout(spark, either_join):
    records = [
        movie(n, title=f"the tale of word{n % 41}", genres=genres((n % 41, "x")))
        for n in range(1_000)
    ]
    predicted = predict_genres(
        make_df(
            spark,
            [bronze_row(key, record) for key, record in enumerate(records)],
            BRONZE,
        )
    )

    assert max_operator_output_rows(predicted) == len(records)
    assert [row[3] for row in rows_of(predicted)] == [n % 41 for n in range(1_000)]


@pytest.mark.parametrize(("tile_words", "tile_genres"), [(10**6, 100), (150, 2)])
def test_genre_model_matches_naive_bayes_for_any_tile_size(
    spark, either_join, monkeypatch, tile_words, tile_genres
):
    monkeypatch.setattr("filmstrata.models.genre._TILE_WORDS", tile_words)
    monkeypatch.setattr("filmstrata.models.genre._TILE_GENRES", tile_genres)
    rng = random.Random(0)
    samples = [
        (
            " ".join(rng.sample("abcdefghijklmnop", n % 7)),
            rng.choice([-3, 0, 7, 2**62 + 1]),
        )
        for n in range(150)
    ]
    # Edge cases: two tied genres, an out-of-vocabulary word, and a movie with no text.
    samples += [
        ("twin", None),
        ("twin", 21),
        ("twin", 20),
        ("unheard", None),
        (None, None),
    ]
    rows = [
        bronze_row(n, movie(n, title=title, genres=genres((label, "x"))))
        for n, (title, label) in enumerate(samples)
    ]
    bronze = make_df(spark, rows, BRONZE)
    features = rows_of(
        bronze.select(
            "movie.id", hash_words_to_buckets(F.concat_ws(" ", "movie.title"))
        )
    )
    class_sizes = Counter()
    counts = defaultdict(Counter)
    for (movie_id, words), (_, label) in zip(features, samples, strict=True):
        if label is not None and movie_id % 5:
            class_sizes[label] += 1
            counts[label].update(words)
    totals = sum(counts.values(), Counter())

    def score(genre, words):
        odds = (
            0.3
            * counts[genre][w]
            / counts[genre].total()
            / (0.7 * totals[w] / totals.total())
            for w in words
        )
        return math.log(class_sizes[genre]) + sum(map(math.log1p, odds))

    predicted = [row[3] for row in rows_of(predict_genres(bronze))]

    assert predicted == [
        max(sorted(class_sizes), key=lambda g: score(g, totals.keys() & words))
        for _, words in features
    ]
    assert predicted[150:153] == [20, 20, 20]


@pytest.mark.parametrize("train_movies", [0, 1, 2])
def test_models_handle_empty_or_tiny_training_sets(spark, train_movies):
    records = [
        movie(5, budget=None),
        *(movie(1 + n, genres=genres((7, "Drama"))) for n in range(train_movies)),
    ]
    bronze = make_df(
        spark, [bronze_row(key, record) for key, record in enumerate(records)], BRONZE
    )

    assert rows_of(estimate_budgets(bronze))[-1] == (
        5,
        "fill",
        None,
        pytest.approx(2e6 if train_movies else 1e6),
    )
    assert rows_of(predict_genres(bronze))[-1] == (
        5,
        "fill",
        None,
        7 if train_movies else None,
    )
