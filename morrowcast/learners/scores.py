"""Metrics computed in the same task as the fit, so that predictions made only for tuning never leave the task."""

from __future__ import annotations

import numpy as np


def auc(label: np.ndarray, score: np.ndarray) -> float:
    """Return the ROC AUC, counting ties as half, or NaN unless both labels are present."""
    pos_scores = score[label == 1]
    neg_scores = np.sort(score[label == 0])
    if not len(pos_scores) or not len(neg_scores):
        return np.nan
    twice_u_statistic = (
        np.searchsorted(neg_scores, pos_scores, "left").sum()
        + np.searchsorted(neg_scores, pos_scores, "right").sum()
    )
    return float(twice_u_statistic / (2 * len(pos_scores) * len(neg_scores)))


def accuracy(label: np.ndarray, proba: np.ndarray) -> float:
    return float(np.mean((proba >= 0.5) == (label == 1)))


def negative_brier(label: np.ndarray, proba: np.ndarray) -> float:
    return -float(np.mean((proba - label) ** 2))


def negative_log_loss(label: np.ndarray, proba: np.ndarray) -> float:
    return float(
        np.mean(np.log(np.clip(np.where(label == 1, proba, 1 - proba), 1e-15, None)))
    )


# Valid values for ``Validation.scoring``. Higher is better for all of them.
SCORERS = {
    "auc": auc,
    "accuracy": accuracy,
    "neg_brier": negative_brier,
    "neg_log_loss": negative_log_loss,
}
