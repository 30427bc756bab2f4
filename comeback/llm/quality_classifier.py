"""A document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic model uses content features, and another uses page metadata and layout. In each round, both score
every unlabelled document, and each model's most confident predictions become pseudo-labels for the other. The
final score is a weighted sum of their calibrated log-odds. The views overlap, so the weights are calibrated too.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, struct, when, xxhash64

from comeback.llm.document_views import VIEWS, features, extract_feature_views
from comeback.llm.frames import bounded_sample, checkpoint_and_cleanup
from comeback.operators.quantiles import compute_distributions
from comeback.operators.relational import broadcast_if_small
from comeback.session import create_small_dataframe

logger = logging.getLogger(__name__)

# Every third labelled document of each class is held out from training for calibration.
CALIBRATION_STEP = 3

MAX_LABELLED = 6000

# Maximum hash-based jitter added to a prediction's log-odds to break ties in confidence.
TIE_BREAK = 1e-4

L2_PENALTY = 0.1
MAX_NEWTON_STEPS = 25


class Scorer(NamedTuple):
    """A linear model of the log-odds that a document is good."""

    weights: np.ndarray
    bias: float

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        # Avoid matmul: its rounding depends on a row's position in the batch, so identical rows can score differently.
        return np.multiply(matrix, self.weights, order="C").sum(axis=1) + self.bias


class QualityModel(NamedTuple):
    """A calibrated scorer per view, a scorer that combines them, and the number of pseudo-labels each view received."""

    scorers: dict[str, Scorer]
    combination: Scorer
    n_pseudo_labels: dict[str, int]


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = ("source", "lang"),
    min_score: float = 0.5,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Co-train on ``documents`` and at most ``max_labelled`` of their ``labels``, then score every document.

    Text is never truncated, null text is treated as empty, and null is a valid metadata value.
    Returns one row per input row, including duplicates and rows with null ids: ``doc_id``, ``content_score``,
    ``page_score``, their combined ``score`` (each the probability of being good), and ``kept`` (whether the score
    is at least ``min_score``). Other columns are ignored, and empty input gives an empty result.
    """
    views = checkpoint_and_cleanup(extract_feature_views(documents, metadata_cols))
    model = co_train(views, labels, max_labelled)
    return score_views(views, model).withColumn("kept", col("score") >= min_score)


def co_train(
    views: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    rounds: int = 3,
    labels_per_round: int = 500,
    min_confidence: float = 0.9,
) -> QualityModel:
    """Fit both views on at most ``max_labelled`` documents with a ``quality`` label (1 is good), then co-train them.

    In each round, each view pseudo-labels at most ``labels_per_round`` unlabelled documents, stratified by class
    and selected by confidence, with ties broken by a hash of the id. Duplicates count once towards the quota.
    Null labels and ids are ignored, and the lowest label is used if a document has several. With no labels, every
    document scores 0.5.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("is_good")).dropna()
    )
    doc_labels = checkpoint_and_cleanup(
        doc_labels.join(views.select("doc_id"), "doc_id", "left_semi")
    )
    labelled = _collect_views(
        bounded_sample(doc_labels, max_labelled), views, max_labelled
    ).sort_by("is_good")
    is_holdout = np.arange(labelled.num_rows) % CALIBRATION_STEP == CALIBRATION_STEP - 1
    calibration = labelled.filter(is_holdout)
    training = dict.fromkeys(VIEWS, labelled.filter(~is_holdout))
    good_prior = (np.count_nonzero(calibration["is_good"]) + 1) / (
        calibration.num_rows + 2
    )
    quotas = {
        True: math.ceil(labels_per_round * good_prior),
        False: math.ceil(labels_per_round * (1 - good_prior)),
    }

    scorers = {view: _fit_view(view, training[view], calibration) for view in VIEWS}
    pseudo_labelled_ids = set()
    for round_index in range(rounds):
        labelled_ids = doc_labels.select("doc_id").union(
            create_small_dataframe(
                views.sparkSession, zip(pseudo_labelled_ids), "doc_id LONG"
            )
        )
        unlabelled = (
            _predict_log_odds(views, scorers)
            .dropna()
            .join(labelled_ids, "doc_id", "left_anti")
        )
        pseudo_labels = _collect_views(
            _select_pseudo_labels(unlabelled, quotas, min_confidence),
            views,
            len(VIEWS) * sum(quotas.values()),
        )
        logger.info(
            "Co-training round %d hands over %d labels",
            round_index + 1,
            pseudo_labels.num_rows,
        )
        if not pseudo_labels.num_rows:
            break
        pseudo_labelled_ids.update(pseudo_labels["doc_id"].to_pylist())
        for view in VIEWS:
            new_examples = pseudo_labels.filter(
                pc.not_equal(pseudo_labels["teacher"], view)
            ).drop_columns("teacher")
            training[view] = pa.concat_tables(
                [training[view], new_examples], promote_options="default"
            )
            scorers[view] = _fit_view(view, training[view], calibration)
    n_pseudo_labels = {
        view: training[view].num_rows - np.count_nonzero(~is_holdout) for view in VIEWS
    }
    view_scores = np.column_stack(
        [scorers[view](features(calibration, view)) for view in VIEWS]
    )
    return QualityModel(scorers, _calibrate(view_scores, calibration), n_pseudo_labels)


def score_views(views: DataFrame, model: QualityModel) -> DataFrame:
    """Compute the per-view and combined probabilities that each document is good, without a shuffle."""
    view_scores = [_sigmoid(col(view)).alias(f"{view}_score") for view in VIEWS]
    weights = zip(VIEWS, model.combination.weights.tolist(), strict=True)
    combined = _sigmoid(
        sum(weight * col(view) for view, weight in weights)
        + float(model.combination.bias)
    )
    return _predict_log_odds(views, model.scorers).select(
        "doc_id", *view_scores, combined.alias("score")
    )


def _select_pseudo_labels(
    log_odds: DataFrame, quotas: dict[bool, int], min_confidence: float
) -> DataFrame:
    """Return the ``doc_id``, label and ``teacher`` of each view's most confident predictions, up to each class quota.

    The confidence thresholds are computed from histograms, which avoids sorting the predictions.
    """
    deduplicated = checkpoint_and_cleanup(
        log_odds.groupBy(*VIEWS).agg(F.min("doc_id").alias("doc_id"))
    )
    preds = deduplicated.unpivot("doc_id", list(VIEWS), "teacher", "odds").withColumn(
        "is_good", col("odds") > 0
    )
    preds = preds.filter(_sigmoid(F.abs("odds")) >= min_confidence)
    preds = preds.withColumn(
        "confidence", F.abs("odds") + TIE_BREAK * xxhash64("doc_id") / 2.0**63
    )
    groups = {f"{view}_{label}": (view, label) for view in VIEWS for label in quotas}
    for name, (view, label) in groups.items():
        in_group = (col("teacher") == view) & (col("is_good") == label)
        preds = preds.withColumn(name, when(in_group, col("confidence")))
    is_selected = lit(False)
    for name, distribution in compute_distributions(preds, list(groups)).items():
        if top_k := min(distribution.n_values, quotas[groups[name][1]]):
            is_selected |= col(name) >= distribution.value_at(
                distribution.n_values - top_k
            )
    return preds.filter(is_selected).select("doc_id", "is_good", "teacher")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _predict_log_odds(views: DataFrame, scorers: dict[str, Scorer]) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = {view: scorers[view](features(batch, view)) for view in VIEWS}
            yield pa.record_batch({"doc_id": batch["doc_id"], **log_odds})

    return views.mapInArrow(score_batches, "doc_id LONG, content DOUBLE, page DOUBLE")


def _collect_views(selected: DataFrame, views: DataFrame, max_rows: int) -> pa.Table:
    """Collect the feature views of the selected rows (at most ``max_rows``) to the driver, sorted by id."""
    joined = views.join(
        broadcast_if_small(checkpoint_and_cleanup(selected), max_rows), "doc_id"
    )
    deduplicated = joined.groupBy(selected.columns).agg(
        F.min(struct(*VIEWS)).alias("views")
    )
    return (
        deduplicated.select(*selected.columns, "views.*")
        .toArrow()
        .sort_by([(name, "ascending") for name in selected.columns])
    )


def _fit_view(view: str, training: pa.Table, calibration: pa.Table) -> Scorer:
    """Fit a logistic model for one view and calibrate it with Platt scaling on held-out documents."""
    uncalibrated = _fit_logistic(
        features(training, view), np.asarray(training["is_good"], float)
    )
    (slope,), intercept = _calibrate(
        uncalibrated(features(calibration, view))[:, None], calibration
    )
    return Scorer(slope * uncalibrated.weights, slope * uncalibrated.bias + intercept)


def _calibrate(scores: np.ndarray, calibration: pa.Table) -> Scorer:
    """Fit a mapping from document scores to calibrated log-odds. Labels are smoothed, as there may be few."""
    is_good = np.asarray(calibration["is_good"], bool)
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    return _fit_logistic(
        scores, np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    )


def _fit_logistic(matrix: np.ndarray, targets: np.ndarray) -> Scorer:
    """Fit an L2-regularized logistic regression using Newton's method."""
    matrix = np.column_stack([matrix, np.ones(len(matrix))])
    weights = np.zeros(matrix.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        predicted = (1 + np.tanh(matrix @ weights / 2)) / 2
        scaled = matrix * np.sqrt(predicted * (1 - predicted))[:, None]
        hessian = scaled.T @ scaled + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, matrix.T @ (targets - predicted) - L2_PENALTY * weights
        )
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return Scorer(weights[:-1], weights[-1])
