"""Compare distributed co-training with an in-memory reference that ranks every pseudo-label candidate."""

import math
import random

import numpy as np

from comeback.llm.document_views import VIEWS, features, extract_feature_views
from comeback.llm.frames import checkpoint_and_cleanup
from comeback.llm.quality_classifier import L2_PENALTY, TIE_BREAK, co_train, score_views
from comeback.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import rows


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_predict_log_odds(matrix, targets: dict):
    """Fit L2-regularized logistic regression on the labeled rows and return log-odds for all rows."""
    matrix = np.column_stack([matrix, np.ones(len(matrix))])
    x_train = matrix[list(targets)]
    y_train = np.array(list(targets.values()), float)
    weights = np.zeros(matrix.shape[1])
    while (
        np.abs(
            gradient := x_train.T @ (y_train - sigmoid(x_train @ weights))
            - L2_PENALTY * weights
        ).max()
        > 1e-8
    ):
        variances = sigmoid(x_train @ weights) * sigmoid(-x_train @ weights)
        weights += np.linalg.solve(
            x_train.T * variances @ x_train + L2_PENALTY * np.eye(len(weights)),
            gradient,
        )
    return matrix @ weights


def reference_co_training(
    matrices: dict, labels: dict, tie_breakers, rounds: int, labels_per_round: int
):
    """Return each row's per-view and combined probabilities, and the number of pseudo-labels each view received."""
    sorted_rows = sorted(labels, key=lambda row: (labels[row], row))
    held_out = sorted_rows[2::3]
    n_good = sum(labels[row] for row in held_out)
    n_bad = len(held_out) - n_good
    smoothed_targets = {
        row: (n_good + 1) / (n_good + 2) if labels[row] else 1 / (n_bad + 2)
        for row in held_out
    }
    good_prior = (n_good + 1) / (len(held_out) + 2)
    train_labels = {row: labels[row] for row in sorted_rows if row not in held_out}
    pseudo_labels = {view: {} for view in VIEWS}

    def fit_predict_calibrated(view: str):
        return fit_predict_log_odds(
            fit_predict_log_odds(matrices[view], train_labels | pseudo_labels[view]),
            smoothed_targets,
        )

    for _ in range(rounds):
        log_odds, labeled_rows, unique_candidates = (
            {view: fit_predict_calibrated(view) for view in VIEWS},
            set(labels).union(*pseudo_labels.values()),
            {},
        )
        for row in sorted(set(range(len(tie_breakers))) - labeled_rows):
            unique_candidates.setdefault(
                tuple(matrices[view][row].tobytes() for view in VIEWS), row
            )
        for teacher, student in (VIEWS, VIEWS[::-1]):
            confidence = np.abs(log_odds[teacher]) + tie_breakers
            confident_rows = [
                row
                for row in unique_candidates.values()
                if sigmoid(abs(log_odds[teacher][row])) >= 0.9
            ]
            for is_good, prior in ((True, good_prior), (False, 1 - good_prior)):
                ranked_candidates = sorted(
                    (-confidence[row], row)
                    for row in confident_rows
                    if (log_odds[teacher][row] > 0) == is_good
                )
                pseudo_labels[student] |= {
                    row: is_good
                    for _, row in ranked_candidates[
                        : math.ceil(labels_per_round * prior)
                    ]
                }
    view_log_odds = np.column_stack([fit_predict_calibrated(view) for view in VIEWS])
    scores = sigmoid(
        np.column_stack(
            [view_log_odds, fit_predict_log_odds(view_log_odds, smoothed_targets)]
        )
    )
    return scores, {
        view: len(view_labels) for view, view_labels in pseudo_labels.items()
    }


def test_scores_and_pseudo_label_counts_match_reference(spark):
    rng = random.Random(3)
    doc_types = [
        ("ta ne mu", "library"),
        ("ri so ke", "farm"),
        ("ne mu la", "library"),
        ("so ke di", "farm"),
    ] * 60
    pages = [
        (generate_text(n, rng.randint(20, 120), syllables), "en", source)
        for n, (syllables, source) in enumerate(doc_types)
    ]
    pages += [*[pages[-1]] * 30, *((text, None, None) for text in EDGE_CASE_TEXTS)]
    labels = {doc_id: 1 - doc_id % 2 for doc_id in range(120)}
    views_df = checkpoint_and_cleanup(
        extract_feature_views(
            documents(spark, [(n, *page) for n, page in enumerate(pages)]), ["source"]
        )
    )
    labels_df = create_small_dataframe(
        spark, labels.items(), "doc_id LONG, quality INT"
    )
    model = co_train(views_df, labels_df, rounds=2, labels_per_round=20)

    table = (
        views_df.selectExpr("*", "xxhash64(doc_id) AS draw").toArrow().sort_by("doc_id")
    )
    matrices = {view: features(table, view) for view in VIEWS}
    tie_breakers = TIE_BREAK * table["draw"].to_numpy() / 2.0**63
    expected, n_pseudo_labels = reference_co_training(
        matrices, labels, tie_breakers, rounds=2, labels_per_round=20
    )
    assert model.n_pseudo_labels == n_pseudo_labels == dict.fromkeys(VIEWS, 40)
    actual = rows(
        score_views(views_df, model), "doc_id", "content_score", "page_score", "score"
    )
    np.testing.assert_allclose([scores for _, *scores in actual], expected, atol=1e-5)
