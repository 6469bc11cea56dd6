"""Models fitted by Newton's method. Loss, gradient and Hessian are sums over rows, so each iteration takes one pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from morrowcast.learners.sample import Block, Sample

_MAX_STEPS = 100
_MAX_STEP_SIZE = 50.0
_RIDGE = 1e-12


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


def log_loss_sum(label: np.ndarray, log_odds: np.ndarray) -> float:
    return float((np.logaddexp(0, log_odds) - label * log_odds).sum())


class Estimator:
    """Base class for fitted models on preprocessed features. P(up) is ``link(margin(z))``."""

    def margin(self, z: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def link(self, margin: np.ndarray) -> np.ndarray:
        return sigmoid(margin)

    def proba(self, z: np.ndarray) -> np.ndarray:
        return self.link(self.margin(z))

    def margins_replacing(
        self, z: np.ndarray, columns: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each feature j, yield the margins with that feature replaced by each row of ``columns[j]``."""
        for feature, replacements in enumerate(columns):
            perturbed = np.tile(z, (len(replacements), 1))
            perturbed[:, feature] = replacements.ravel()
            yield self.margin(perturbed).reshape(replacements.shape)


@dataclass(frozen=True)
class LinearModel(Estimator):
    """A model whose log-odds are a linear function of the features."""

    intercept: float
    weights: np.ndarray

    def margin(self, z: np.ndarray) -> np.ndarray:
        # Avoid matmul: its summation order may vary by row, and identical rows must get exactly equal margins.
        return self.intercept + np.einsum("ij,j->i", z, self.weights)


def add_intercept_column(z: np.ndarray) -> np.ndarray:
    """Append a column of ones for the intercept."""
    return np.column_stack([z, np.ones(len(z))])


def newton_sums(
    design: np.ndarray,
    loss: float,
    first_derivative: np.ndarray,
    second_derivative: np.ndarray,
) -> np.ndarray:
    """Return loss, gradient and Hessian as one flat array, given each row's loss derivatives with respect to its margin."""
    scaled = design * np.sqrt(second_derivative)[:, None]
    return np.concatenate(
        [[loss], first_derivative @ design, (scaled.T @ scaled).ravel()]
    )


def logistic_sums(
    design: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute :func:`newton_sums` for the log loss."""
    log_odds = design @ weights
    proba = sigmoid(log_odds)
    return newton_sums(
        design, log_loss_sum(target, log_odds), proba - target, proba * (1 - proba)
    )


def ridge_penalty(c_values: Sequence[float], n_weights: int) -> np.ndarray:
    """Return each problem's L2 penalties: ``1 / C`` for every weight and 0 for the intercept, which comes last."""
    return np.append(np.ones(n_weights), 0.0) / np.array(c_values, float)[:, None]


def minimise_newton(
    compute_sums: Callable[[np.ndarray, np.ndarray], np.ndarray],
    penalty: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a batch of convex problems by Newton's method, each with ``penalty * weight ** 2 / 2`` added to its loss.

    ``compute_sums(problems, weights)`` stacks the :func:`newton_sums` of the unconverged problems, so they share every
    pass over the rows. A step that increases the loss is halved.
    """
    n_problems, n_weights = penalty.shape
    weights = np.zeros_like(penalty)
    step = np.zeros_like(penalty)
    best_loss = np.full(n_problems, np.inf)
    unconverged = np.arange(n_problems)
    for _ in range(_MAX_STEPS):
        if not len(unconverged):
            break
        trial_weights = weights[unconverged] + step[unconverged]
        for problem, trial, terms in zip(
            unconverged, trial_weights, compute_sums(unconverged, trial_weights)
        ):
            loss = terms[0] + penalty[problem] @ trial**2 / 2
            if loss > best_loss[problem] * (1 + 1e-12):
                step[problem] /= 2
                continue
            hessian = terms[1 + n_weights :].reshape(n_weights, n_weights) + np.diag(
                penalty[problem] + _RIDGE
            )
            newton_step = -np.linalg.solve(
                hessian, terms[1 : 1 + n_weights] + penalty[problem] * trial
            )
            weights[problem], best_loss[problem] = trial, loss
            step[problem] = newton_step / max(
                1.0, np.abs(newton_step).max() / _MAX_STEP_SIZE
            )
        unconverged = unconverged[np.abs(step[unconverged]).max(axis=1) > tolerance]
    return weights + step


def fit_logistic(
    sample: Sample, settings: Sequence[Mapping], seed: int
) -> list[LinearModel]:
    """Fit one L2 logistic regression per setting, minimising half the squared weights plus ``c`` times the summed log loss."""

    def compute_sums(unconverged: np.ndarray, trial_weights: np.ndarray) -> np.ndarray:
        def compute_block_sums(block: Block) -> np.ndarray:
            design = add_intercept_column(block.x)
            return np.stack(
                [
                    logistic_sums(design, block.label, weights)
                    for weights in trial_weights
                ]
            )

        return sample.total(compute_block_sums)

    solutions = minimise_newton(
        compute_sums,
        ridge_penalty([params["c"] for params in settings], sample.n_inputs),
        1e-6,
    )
    return [LinearModel(weights[-1], weights[:-1]) for weights in solutions]


def platt_targets(label: np.ndarray, n_up: int, n_rows: int) -> np.ndarray:
    """Smooth the 0/1 labels as in Platt (1999), so that perfectly separable scores still give a finite slope."""
    return np.where(label == 1, (n_up + 1) / (n_up + 2), 1 / (n_rows - n_up + 2))


def fit_sigmoid(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling and return the sigmoid's slope and intercept. The scores must not all be equal."""
    center, scale = score.mean(), score.std()
    design = add_intercept_column((score - center) / scale)
    target = platt_targets(label, label.sum(), len(label))
    slope, offset = minimise_newton(
        lambda _, trial_weights: [logistic_sums(design, target, trial_weights[0])],
        np.zeros((1, 2)),
        1e-8,
    )[0]
    return slope / scale, offset - slope * center / scale
