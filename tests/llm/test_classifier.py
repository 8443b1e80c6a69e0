import numpy as np
import pytest
from pyspark.sql import functions as F

from filmstrata.llm.classifier import (
    DEFAULT_METADATA,
    CoTrainingConfig,
    co_train,
    score_quality,
)
from filmstrata.llm.corpus import read_table
from filmstrata.llm.linear import SparseRows, fit_logistic, probability
from filmstrata.llm.views import build_feature_views
from filmstrata.session import materialize
from tests.compare import rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.rows import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_fit_logistic_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = SparseRows.of_columns(*rng.normal(size=(2, 20_000)))
    weights = np.array([2.0, -1.0, 0.5])
    targets = rng.random(20_000) < probability(features.log_odds(weights))

    assert fit_logistic(features, targets, penalty=0.1) == pytest.approx(
        weights, abs=0.1
    )


def test_holdout_scores_are_accurate_and_calibrated(spark, medium_snapshot):
    docs, labels = (
        read_table(spark, medium_snapshot, name) for name in ("documents", "labels")
    )

    scores = score_quality(docs, labels.where("doc_id % 3 > 0"))

    holdout = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert scores.count() == docs.count()
    assert (holdout.kept == holdout.quality).mean() > 0.97 > holdout.quality.mean()
    for score_col in ("text_score", "metadata_score", "score"):
        assert ((holdout[score_col] - holdout.quality) ** 2).mean() < 0.03


def test_text_model_learns_unlabeled_spam_from_metadata_pseudo_labels(spark):
    def make_spam(seed, slogan):
        return f"{prose(seed, 24)} {slogan * 3}".strip()

    clean_rows = [(doc_id, prose(doc_id, 36), "library") for doc_id in range(200)]
    known_spam = [
        (doc_id, make_spam(doc_id, "cheap pills today ! "), "spam farm")
        for doc_id in range(200, 300)
    ]
    novel_spam = [
        (doc_id, make_spam(doc_id, "lucky casino bonus ? "), "spam farm")
        for doc_id in range(300, 400)
    ]
    views = materialize(
        build_feature_views(
            documents(spark, clean_rows + known_spam + novel_spam), DEFAULT_METADATA
        )
    )
    labels = make_df(
        spark,
        [(doc_id, int(doc_id < 200)) for doc_id in range(160, 240)],
        LABELS_SCHEMA,
    )

    def score_novel_spam(model):
        return (
            model.score(views.where("doc_id >= 300"))
            .agg(F.avg("text_score"))
            .first()[0]
        )

    baseline, co_trained = (
        co_train(views, labels, CoTrainingConfig(exchanges=count)) for count in (0, 2)
    )

    assert score_novel_spam(co_trained) < 0.2 < 0.5 < score_novel_spam(baseline)
    assert (
        min(co_trained.pseudo_labels.values())
        > 0
        == max(baseline.pseudo_labels.values())
    )


def test_edge_case_scores_are_independent_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id", None),
        (3, "one"),
        (20, prose(1, 50_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    label_rows = [(0, 0), (3, 1), (3, 0), (4, None), (None, 1), (5, 1), (20, 1)]
    labels = with_clashing_columns(make_df(spark, label_rows, LABELS_SCHEMA))

    baseline, repartitioned = (
        rows_of(score_quality(df, labels)) for df in (docs, docs.repartition(3))
    )

    assert baseline == repartitioned
    assert [row[0] for row in baseline] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 20]
    assert all(0 <= score <= 1 for row in baseline for score in row[1:4])


def test_empty_labels_keep_all_documents_and_empty_corpus_returns_no_scores(spark):
    assert rows_of(
        score_quality(documents(spark, ["a"]), make_df(spark, [], LABELS_SCHEMA))
    ) == [(0, 0.5, 0.5, 0.5, True)]
    assert score_quality(
        documents(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize("quality", [0, 1])
def test_single_class_labels_predict_that_class_for_all_documents(spark, quality):
    labels = make_df(spark, [(doc_id, quality) for doc_id in range(12)], LABELS_SCHEMA)

    scores = score_quality(
        documents(spark, list(map(prose, range(20)))),
        labels,
        training=CoTrainingConfig(exchanges=1),
    )

    assert rows_of(scores.select("kept")) == [(bool(quality),)] * 20
