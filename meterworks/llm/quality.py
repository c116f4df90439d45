"""Semi-supervised document quality classification using co-training.

Implements Blum and Mitchell (COLT 1998). One logistic regression uses text features, the other page metadata. In
each round both score every unlabelled document, and each passes a bounded number of high-confidence predictions to
the other as pseudo-labels. Both are calibrated on a holdout set, so an uninformative view is rarely confident and
has little effect on the final score, which sums the log-odds of the two.

Texts are read once. Each round scans a materialized feature table and collects only bounded samples to the driver.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
    zip_with,
)

from meterworks.errors import InvalidArgument
from meterworks.llm import quality_features
from meterworks.llm.expressions import nested_literal, let, array_sum
from meterworks.llm.frames import bounded_sample, select_doc_texts, stored

CONTENT, METADATA = "content", "metadata"
_OTHER_VIEW = {CONTENT: METADATA, METADATA: CONTENT}
_RIDGE = {CONTENT: 0.01, METADATA: 10.0}
# Smoothed targets already keep the slope finite; stronger regularization would make an accurate view underconfident.
_CALIBRATION_RIDGE = 1e-3
_HOLDOUT_INTERVAL = 4
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    `max_labelled` caps the labelled rows used for fitting. Each round raises the pseudo-label limit per view by
    `taught_per_round`.
    """

    rounds: int = 3
    confidence: float = 0.95
    max_labelled: int = 10_000
    taught_per_round: int = 1_000

    def __post_init__(self):
        if (
            not 0.5 < self.confidence < 1
            or self.rounds < 0
            or min(self.max_labelled, self.taught_per_round) < 1
        ):
            raise InvalidArgument(
                "the confidence must lie between 0.5 and 1, and the counts must be positive"
            )


class ViewModel(NamedTuple):
    """The calibrated classifier for one view, and the number of pseudo-labels it was trained on."""

    view: str
    weights: np.ndarray
    intercept: float
    pseudo_labels: int

    def log_odds(self) -> Column:
        weights = nested_literal(self.weights.tolist(), "array<double>")
        if self.view == CONTENT:
            return (
                array_sum(
                    zip_with(CONTENT, weights, lambda value, weight: value * weight)
                )
                + self.intercept
            )
        return (
            array_sum(transform(METADATA, lambda index: weights[index]))
            + self.intercept
        )


class QualityModel(NamedTuple):
    content: ViewModel
    metadata: ViewModel
    prior_log_odds: float


def _design_matrix(table: pa.Table, view: str) -> np.ndarray:
    values = pc.list_flatten(table[view]).to_numpy()
    if view == CONTENT:
        return values.reshape(-1, quality_features.CONTENT_SIZE).astype(float)
    matrix = np.zeros((len(table), quality_features.METADATA_SIZE))
    np.add.at(matrix, (pc.list_parent_indices(table[view]).to_numpy(), values), 1)
    return matrix


def _fit_logistic(
    design: np.ndarray, targets: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression weights and intercept using Newton's method. Targets may be probabilities."""
    design = np.column_stack([design, np.ones(len(design))])
    penalty = np.append(np.full(design.shape[1] - 1, ridge), 1e-6)
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (predicted * (1 - predicted))) @ design + np.diag(penalty)
        step = np.linalg.solve(
            hessian, design.T @ (predicted - targets) + penalty * weights
        )
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table | None
) -> ViewModel:
    """Fit on the training split and all pseudo-labels, then calibrate on the holdout split with Platt scaling."""
    labels = labelled["label"].to_numpy()
    design = _design_matrix(labelled, view)
    if len(set(labels)) < 2:
        return ViewModel(view, np.zeros(design.shape[1]), _prior_log_odds(labels), 0)
    is_holdout = (
        np.where(labels, np.cumsum(labels), np.cumsum(1 - labels)) % _HOLDOUT_INTERVAL
        == 0
    )
    pseudo_labelled = (
        labelled.slice(0, 0) if pseudo_labelled is None else pseudo_labelled
    )
    x_train = np.vstack([design[~is_holdout], _design_matrix(pseudo_labelled, view)])
    weights, intercept = _fit_logistic(
        x_train, np.append(labels[~is_holdout], pseudo_labelled["label"]), _RIDGE[view]
    )

    n_positive = labels[is_holdout].sum()
    n_negative = (1 - labels[is_holdout]).sum()
    if n_positive and n_negative:
        smoothed_targets = np.where(
            labels[is_holdout],
            (n_positive + 1) / (n_positive + 2),
            1 / (n_negative + 2),
        )
        (slope,), bias = _fit_logistic(
            design[is_holdout] @ weights, smoothed_targets, _CALIBRATION_RIDGE
        )
        weights, intercept = (
            (slope * weights, bias)
            if slope > 0
            else (0 * weights, _prior_log_odds(labels))
        )
    return ViewModel(view, weights, intercept, len(pseudo_labelled))


def _select_pseudo_labels(
    teacher: ViewModel,
    student: ViewModel,
    unlabelled: DataFrame,
    confidence: float,
    max_rows: int,
) -> pa.Table:
    """Return up to `max_rows` documents confidently labelled by `teacher`, with the features used by `student`.

    Documents where the student confidently predicts the opposite label are excluded: one model must be wrong, and
    exchanging those labels would degrade the correct one.
    """

    def predict_confident_label(model: ViewModel) -> Column:
        threshold = float(np.log(confidence / (1 - confidence)))
        return let(
            model.log_odds(),
            lambda log_odds: when(
                F.abs(log_odds) >= threshold, (log_odds > 0).cast("int")
            ),
        )

    predictions = unlabelled.withColumn("label", predict_confident_label(teacher))
    non_conflicting = predictions.filter(
        col("label") != coalesce(1 - predict_confident_label(student), lit(-1))
    )
    return bounded_sample(
        non_conflicting.select("doc_id", student.view, "label"), "doc_id", max_rows
    ).toArrow()


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the features for both views. The `source`, `lang` and `url` columns are optional."""
    metadata = quality_features.metadata_features(docs.columns).alias(METADATA)
    content = quality_features.content_features(col("text")).alias(CONTENT)
    has_text = col("text").rlike(r"\S").alias("has_text")
    return select_doc_texts(docs, metadata).select(
        "doc_id", has_text, content, METADATA
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on the materialized output of `extract_document_features` and `labels` (`doc_id`, `quality` 0 or 1).

    Null labels are ignored, and conflicting labels resolve to the lowest. If the labels have fewer than two classes,
    both views predict the smoothed positive rate for every document.
    """
    labels_by_doc = labels.filter(isnotnull("quality")).groupBy("doc_id")
    resolved_labels = labels_by_doc.agg(
        F.min((col("quality").cast("int") > 0).cast("int")).alias("label")
    )
    examples = stored(
        features.filter("has_text").join(resolved_labels, "doc_id", "left")
    )
    labelled = bounded_sample(
        examples.filter(isnotnull("label")), "doc_id", config.max_labelled
    ).toArrow()
    unlabelled = examples.filter(isnull("label"))

    models = {view: _fit_view(view, labelled, None) for view in _OTHER_VIEW}
    for round_index in range(config.rounds):
        max_pseudo_labels = (round_index + 1) * config.taught_per_round
        pseudo_labelled = {
            view: _select_pseudo_labels(
                models[teacher],
                models[view],
                unlabelled,
                config.confidence,
                max_pseudo_labels,
            )
            for view, teacher in _OTHER_VIEW.items()
        }
        models = {
            view: _fit_view(view, labelled, pseudo_labelled[view])
            for view in pseudo_labelled
        }
    return QualityModel(
        models[CONTENT], models[METADATA], _prior_log_odds(labelled["label"].to_numpy())
    )


def score_documents(
    features: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the per-view and combined (`score`) probabilities of good quality, and a `keep` flag."""

    def to_probability(log_odds: Column) -> Column:
        return when(col("has_text"), 1 / (1 + exp(-log_odds))).otherwise(0.0)

    view_log_odds = features.withColumns(
        {CONTENT: model.content.log_odds(), METADATA: model.metadata.log_odds()}
    )
    scores = view_log_odds.select(
        "doc_id",
        to_probability(col(CONTENT)).alias("content_score"),
        to_probability(col(METADATA)).alias("metadata_score"),
        to_probability(col(CONTENT) + col(METADATA) - model.prior_log_odds).alias(
            "score"
        ),
    )
    return scores.withColumn("keep", col("score") >= threshold)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Co-train on `docs` and score every row, including duplicates; see `co_train` and `score_documents`.

    Null, empty and blank texts score 0. If there are no labels, all other texts score 0.5 and are kept.
    """
    features = stored(extract_document_features(docs))
    return score_documents(features, co_train(features, labels, config), threshold)
