"""A quality classifier trained by co-training (Blum and Mitchell, 1998).

One model uses text features and the other uses page metadata. In each round, both score the whole corpus,
and each adds its most confident predictions to the other's training set as pseudo-labels.
Finally, each view is calibrated on held-out labels, and the two are combined with learned weights.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.linear import SparseRows, fit_logistic, probability
from filmstrata.llm.views import VIEWS, build_feature_views
from filmstrata.session import materialize

DEFAULT_METADATA = ("source", "lang")

_VIEW_PENALTY = 0.05
_CALIBRATION_PENALTY = 0.5

# Hold out every Nth labelled document of each class for calibration.
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. The driver fits on at most ``max_labelled + 2 * exchanges * per_exchange`` rows."""

    max_labelled: int = 4000
    """Maximum number of labelled documents to use, sampled by id hash."""

    exchanges: int = 3
    per_exchange: int = 400
    """Maximum pseudo-labels per view per round, stratified by the class distribution of the labelled data."""

    confidence: float = 0.9
    """Minimum predicted class probability for a prediction to become a pseudo-label."""


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights for each view, each view's calibration, and the combined model."""

    views: Mapping[str, np.ndarray]
    calibrations: Mapping[str, np.ndarray]
    combination: np.ndarray
    pseudo_labels: Mapping[str, int]
    """Number of pseudo-labelled examples each view received from the other."""

    def score(self, features: DataFrame) -> DataFrame:
        """Score ``build_feature_views`` rows: ``doc_id``, ``text_score``, ``metadata_score`` and combined ``score``."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                logits = _compute_calibrated_logits(
                    batch, self.views, self.calibrations
                )
                scores = map(
                    probability,
                    [
                        *logits,
                        SparseRows.of_columns(*logits).log_odds(self.combination),
                    ],
                )
                yield pa.record_batch(
                    [batch["doc_id"], *scores],
                    ["doc_id", "text_score", "metadata_score", "score"],
                )

        return features.mapInArrow(
            score_batches,
            "doc_id bigint, text_score double, metadata_score double, score double",
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = DEFAULT_METADATA,
    training: CoTrainingConfig = CoTrainingConfig(),
    min_score: float = 0.5,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and return ``QualityModel.score`` output plus ``kept``.

    Scores are probabilities of good quality. Every row is scored on its full text, even if its id is null
    or duplicated; empty input gives empty output. Null text is treated as empty, and null metadata as its own category.
    Label rows with nulls are ignored, and conflicting labels resolve to the lowest. With no labels, all scores are 0.5.
    """
    features = materialize(build_feature_views(docs, metadata_cols))
    return (
        co_train(features, labels, training)
        .score(features)
        .withColumn("kept", F.col("score") >= min_score)
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    training: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on ``build_feature_views`` output, which should be materialized as it is scanned twice per round."""
    # Duplicate documents share a key, so they form one example and cannot leak across the train/holdout split.
    keyed_features = features.withColumn("key", F.xxhash64("text"))
    labelled = _sample_labelled_examples(
        keyed_features, labels, training.max_labelled
    ).sort_by([("label", "ascending")])
    is_holdout = np.arange(len(labelled)) % _HOLDOUT_MODULUS == _HOLDOUT_MODULUS - 1
    seed_set = labelled.filter(~is_holdout)
    positive_rate = (labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)

    examples = dict.fromkeys(VIEWS, seed_set)
    weights = _fit_views(examples)
    for _ in range(training.exchanges):
        used_keys = pa.concat_tables([labelled, *examples.values()]).select(["key"])
        unlabelled = keyed_features.join(
            F.broadcast(features.sparkSession.createDataFrame(used_keys)),
            "key",
            "left_anti",
        )
        pseudo_labelled = _collect_examples(
            keyed_features,
            _select_confident_pseudo_labels(
                unlabelled, weights, positive_rate, training
            ),
        )
        if not len(pseudo_labelled):
            break
        for view in VIEWS:
            new_examples = (
                pseudo_labelled.filter(pc.field("teacher") != view)
                .select(seed_set.column_names)
                .cast(seed_set.schema)
            )
            examples[view] = pa.concat_tables([examples[view], new_examples])
        weights = _fit_views(examples)

    calibrations, combination = _calibrate(labelled.filter(is_holdout), weights)
    return QualityModel(
        weights,
        calibrations,
        combination,
        {view: len(examples[view]) - len(seed_set) for view in VIEWS},
    )


def _sample_labelled_examples(
    keyed_features: DataFrame, labels: DataFrame, sample_size: int
) -> pa.Table:
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    label = (F.min("quality").cast("double") > 0).cast("double").alias("label")
    return _collect_examples(
        keyed_features,
        keyed_features.join(F.broadcast(sampled), "doc_id").groupBy("key").agg(label),
    )


def _select_confident_pseudo_labels(
    unlabelled: DataFrame,
    weights: Mapping[str, np.ndarray],
    positive_rate: float,
    training: CoTrainingConfig,
) -> DataFrame:
    """Return the ``key`` and pseudo-``label`` of each ``teacher`` view's most confident predictions.

    Documents are hashed into one bucket per requested label, and the most confident in each bucket is selected.
    Unlike a global top-k, this is partially aggregated in each task and cannot fill up with duplicates of one document.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = {
                view: probability(
                    SparseRows.unpack(batch[view]).log_odds(weights[view])
                )
                for view in VIEWS
            }
            yield pa.record_batch({"key": batch["key"], **scores})

    def adjust_for_predicted_class(value: Column) -> Column:
        return F.when(F.col("good") > 0.5, value).otherwise(1 - value)

    predictions = unlabelled.mapInArrow(
        predict_batches, "key bigint, text double, metadata double"
    ).melt("key", VIEWS, "teacher", "good")
    confidence = adjust_for_predicted_class(F.col("good"))
    num_buckets = F.floor(
        adjust_for_predicted_class(F.lit(positive_rate)) * training.per_exchange
    )
    candidates = predictions.where(
        (confidence >= training.confidence) & (num_buckets > 0)
    )
    top_per_bucket = candidates.groupBy(
        "teacher",
        adjust_for_predicted_class(F.lit(1.0)).alias("label"),
        F.pmod("key", num_buckets),
    ).agg(F.max(F.struct(confidence, "key"))["key"].alias("key"))
    return top_per_bucket.select("key", "label", "teacher")


def _collect_examples(keyed_features: DataFrame, selected: DataFrame) -> pa.Table:
    """Collect the features for a bounded set of keys to the driver, in deterministic order."""
    grouped = keyed_features.join(F.broadcast(selected), "key").groupBy(
        *selected.columns
    )
    table = grouped.agg(*(F.min(view).alias(view) for view in VIEWS)).toArrow()
    return table.sort_by([(name, "ascending") for name in selected.columns])


def _fit_views(examples: Mapping[str, pa.Table]) -> dict[str, np.ndarray]:
    return {
        view: fit_logistic(
            SparseRows.unpack(table[view]), table["label"].to_numpy(), _VIEW_PENALTY
        )
        for view, table in examples.items()
    }


def _calibrate(
    holdout: pa.Table, weights: Mapping[str, np.ndarray]
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Fit Platt scaling for each view, then the weights that combine the calibrated views."""

    def fit(*columns: np.ndarray) -> np.ndarray:
        return fit_logistic(
            SparseRows.of_columns(*columns),
            holdout["label"].to_numpy(),
            _CALIBRATION_PENALTY,
        )

    calibrations = {
        view: fit(SparseRows.unpack(holdout[view]).log_odds(weights[view]))
        for view in VIEWS
    }
    return calibrations, fit(
        *_compute_calibrated_logits(holdout, weights, calibrations)
    )


def _compute_calibrated_logits(
    features: pa.Table | pa.RecordBatch,
    weights: Mapping[str, np.ndarray],
    calibrations: Mapping[str, np.ndarray],
) -> list[np.ndarray]:
    """Return the calibrated log odds for each view."""
    raw_logits = {
        view: SparseRows.unpack(features[view]).log_odds(weights[view])
        for view in VIEWS
    }
    return [
        SparseRows.of_columns(raw_logits[view]).log_odds(calibrations[view])
        for view in VIEWS
    ]
