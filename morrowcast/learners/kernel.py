"""A calibrated RBF support vector machine whose training cost is linear in the number of rows.

The kernel uses a Nystroem approximation on a fixed number of landmark rows (Williams and Seeger 2001), which is exact if
there are no more rows than landmarks. The hinge loss is smoothed so that Newton's method applies (Chapelle 2007).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np

from morrowcast.learners.linear import (
    Estimator,
    logistic_sums,
    minimise_newton,
    newton_sums,
    platt_targets,
    ridge_penalty,
    sigmoid,
    add_intercept_column,
)
from morrowcast.learners.sample import Block, LocalSample, Sample

_NO_FOLD = -1
_TOLERANCE = 1e-2
_MIN_CALIBRATION_SLOPE = 1e-3


def rbf(z: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the RBF kernel between every row and every landmark."""
    squared_distance = (
        (z * z).sum(axis=1)[:, None]
        - 2 * z @ landmarks.T
        + (landmarks * landmarks).sum(axis=1)
    )
    return np.exp(-gamma * squared_distance)


@dataclass(frozen=True)
class KernelMachine(Estimator):
    """A fitted SVM: a weighted sum of kernel values, with a sigmoid that maps it to a probability."""

    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, z: np.ndarray) -> np.ndarray:
        return self.intercept + rbf(z, self.landmarks, self.gamma) @ self.weights

    def link(self, margin: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margin + self.offset)


def _whitening_matrix(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Return the matrix that maps kernel values to features in which the model's RKHS norm is the L2 norm of its weights."""
    eigenvalues, eigenvectors = np.linalg.eigh(rbf(landmarks, landmarks, gamma))
    return eigenvectors / np.sqrt(np.where(eigenvalues > 1e-10, eigenvalues, np.inf))


def _hinge_sums(
    design: np.ndarray, label: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    sign = 2 * label - 1
    slack = 1 - sign * (design @ weights)
    clipped_slack = np.clip(slack, 0, 1)
    return newton_sums(
        design,
        clipped_slack @ (slack - clipped_slack / 2),
        -sign * clipped_slack,
        (clipped_slack == slack).astype(float),
    )


def _fit_kernel_machines(
    sample: Sample,
    landmarks: np.ndarray,
    problems: Sequence[tuple[float, float, int, int]],
) -> list[KernelMachine]:
    """Fit one SVM per ``(c, gamma, number of folds, held-out fold)``."""
    whitening = {
        gamma: _whitening_matrix(landmarks, gamma)
        for gamma in {problem[1] for problem in problems}
    }
    fold_assigners = {
        n_folds: sample.stratified_folds(n_folds)
        for n_folds in {problem[2] for problem in problems}
    }

    def build_designs(block: Block, gammas: Iterable[float]) -> dict[float, np.ndarray]:
        return {
            gamma: add_intercept_column(
                rbf(block.x, landmarks, gamma) @ whitening[gamma]
            )
            for gamma in gammas
        }

    # A local sample uses the same rows in every iteration, so cache its design matrices.
    cached_designs = (
        build_designs(sample.block, whitening)
        if isinstance(sample, LocalSample)
        else None
    )

    def compute_sums(unconverged: np.ndarray, trial_weights: np.ndarray) -> np.ndarray:
        def compute_block_sums(block: Block) -> np.ndarray:
            designs = cached_designs or build_designs(
                block, {problems[index][1] for index in unconverged}
            )
            terms = []
            for index, weights in zip(unconverged, trial_weights):
                _, gamma, n_folds, held_out_fold = problems[index]
                train_mask = fold_assigners[n_folds](block) != held_out_fold
                terms.append(
                    _hinge_sums(
                        designs[gamma][train_mask], block.label[train_mask], weights
                    )
                )
            return np.stack(terms)

        return sample.total(compute_block_sums)

    solutions = minimise_newton(
        compute_sums,
        ridge_penalty([problem[0] for problem in problems], len(landmarks)),
        _TOLERANCE,
    )
    return [
        KernelMachine(landmarks, gamma, whitening[gamma] @ weights[:-1], weights[-1])
        for (_, gamma, _, _), weights in zip(problems, solutions)
    ]


def _calibrate(
    sample: Sample, final_model: KernelMachine, fold_models: Sequence[KernelMachine]
) -> KernelMachine:
    """Calibrate ``final_model`` by Platt scaling on out-of-fold margins.

    On noisy data the fitted slope may be negative, which would invert the model's ranking. The slope is then clamped
    to a small positive value, and the offset is set to match the base rate of up days.
    """
    n_up = sample.n_up
    n_rows = sample.n_rows
    assign_folds = sample.stratified_folds(len(fold_models))

    def compute_sums(_: np.ndarray, trial_weights: np.ndarray) -> np.ndarray:
        def compute_block_sums(block: Block) -> np.ndarray:
            fold_ids = assign_folds(block)
            margin = np.empty(len(block))
            for fold, model in enumerate(fold_models):
                margin[fold_ids == fold] = model.margin(block.x[fold_ids == fold])
            return logistic_sums(
                add_intercept_column(margin),
                platt_targets(block.label, n_up, n_rows),
                trial_weights[0],
            )[None]

        return sample.total(compute_block_sums)

    slope, offset = minimise_newton(compute_sums, np.array([[1e-6, 0.0]]), _TOLERANCE)[
        0
    ]
    if slope < _MIN_CALIBRATION_SLOPE:
        slope = _MIN_CALIBRATION_SLOPE
        offset = np.log((n_up + 1) / (n_rows - n_up + 1))
    return replace(final_model, slope=slope, offset=offset)


def fit_svm(
    sample: Sample, settings: Sequence[Mapping], seed: int
) -> list[KernelMachine]:
    """Fit one SVM per setting, all on the same landmarks. Calibration is skipped if ``calibration_folds`` is 0."""
    landmarks = sample.draw(max(params["landmarks"] for params in settings), seed)
    totals = sample.total(lambda block: np.array([block.x.sum(), (block.x**2).sum()]))
    mean, mean_square = totals / (sample.n_rows * sample.n_inputs)
    scale_gamma = 1 / (sample.n_inputs * ((mean_square - mean**2) or 1.0))

    problems = [
        (
            params["c"],
            scale_gamma if params["gamma"] == "scale" else params["gamma"],
            params["calibration_folds"],
            held_out_fold,
        )
        for params in settings
        for held_out_fold in range(_NO_FOLD, params["calibration_folds"])
    ]
    models = iter(_fit_kernel_machines(sample, landmarks, problems))
    fitted = []
    for params in settings:
        final_model, *fold_models = (
            next(models) for _ in range(1 + params["calibration_folds"])
        )
        fitted.append(
            _calibrate(sample, final_model, fold_models) if fold_models else final_model
        )
    return fitted
