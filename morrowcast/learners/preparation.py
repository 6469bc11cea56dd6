"""Feature preprocessing: drop collinear features, clip the returns, then standardise."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from morrowcast.settings import PreprocessingConfig

INFINITE_VIF = 1e8
_TIE_TOLERANCE = 1e-9
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Preprocessor:
    """Maps features to model inputs. Input j is ``(clip(x[kept[j]], low[j], high[j]) - center[j]) / divisor[j]``."""

    kept: np.ndarray
    low: np.ndarray
    high: np.ndarray
    center: np.ndarray
    divisor: np.ndarray

    @classmethod
    def selecting(cls, selected: Sequence[int] | np.ndarray) -> Preprocessor:
        """Return a preprocessor that passes the ``selected`` features through unchanged."""
        size = len(selected)
        return cls(
            np.asarray(selected, int),
            np.full(size, -np.inf),
            np.full(size, np.inf),
            np.zeros(size),
            np.ones(size),
        )

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (
            np.clip(x.take(self.kept, axis=1), self.low, self.high) - self.center
        ) / self.divisor

    def clipping(self, bounds: dict[int, Sequence[float]]) -> Preprocessor:
        """Return a copy that clips the selected features that have ``bounds``, keyed by feature index."""
        low, high = np.array(
            [bounds.get(feature, (-np.inf, np.inf)) for feature in self.kept]
        ).T
        return replace(self, low=low, high=high)

    def described(self, features: Sequence[str]) -> dict[str, np.ndarray]:
        """Serialize the preprocessor to its storage columns. Infinite clip bounds become NaN."""
        low, high = (
            np.where(np.isfinite(bound), bound, np.nan)
            for bound in (self.low, self.high)
        )
        names = np.array(features, object)[self.kept]
        return {
            "feature": names,
            "clip_low": low,
            "clip_high": high,
            "center": self.center,
            "divisor": self.divisor,
        }


def variance_inflation(unit_columns: np.ndarray) -> np.ndarray:
    """Return the VIF of each column, which must have norm 1 or 0. It is infinite for a linearly dependent column."""
    _, singular_values, vt = np.linalg.svd(unit_columns)
    singular_values = np.pad(singular_values, (0, len(vt) - len(singular_values)))
    vif = ((vt / np.maximum(singular_values, _RANK_TOLERANCE)[:, None]) ** 2).sum(
        axis=0
    )
    return np.where(vif > INFINITE_VIF, np.inf, vif)


def eliminate_collinear(
    gram_factor: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the feature with the highest VIF, the first on ties, until none exceeds ``threshold`` or one remains.

    ``gram_factor`` is any matrix with the same Gram matrix as the features, such as their R factor, so the rows are
    read only once. Returns each feature's drop step (0 if kept) and its VIF when dropped, or its final VIF if kept.
    """
    norms = np.linalg.norm(gram_factor, axis=0)
    unit_columns = gram_factor / np.where(norms > 0, norms, 1)
    drop_step = np.zeros(len(norms), int)
    vif = np.ones(len(norms))
    while len(remaining := np.flatnonzero(drop_step == 0)) > 1:
        vif[remaining] = variance_inflation(unit_columns[:, remaining])
        max_vif = vif[remaining].max()
        if max_vif <= threshold:
            return drop_step, vif
        drop_step[
            remaining[np.argmax(vif[remaining] >= max_vif * (1 - _TIE_TOLERANCE))]
        ] = (drop_step.max() + 1)
    vif[remaining] = 1.0
    return drop_step, vif


def select_features(
    x: np.ndarray, config: PreprocessingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`eliminate_collinear` on the rows of one block."""
    if config.vif_centered:
        x = x - x[0]
        x -= x.mean(axis=0)
    return eliminate_collinear(np.linalg.qr(x, mode="r"), config.vif_threshold)


def fit_preprocessor(
    x: np.ndarray, features: Sequence[str], config: PreprocessingConfig
) -> Preprocessor:
    """Fit feature selection, clipping and scaling on the rows of one block. A constant input gets divisor 1."""
    selected = np.flatnonzero(select_features(x, config)[0] == 0)
    clipped = [feature for feature in selected if config.clips(features[feature])]
    bounds = np.quantile(
        x[:, clipped], [config.clip_lower, config.clip_upper], axis=0
    ).T
    unscaled = Preprocessor.selecting(selected).clipping(dict(zip(clipped, bounds)))
    values = unscaled.apply(x)
    is_constant = (values == values[0]).all(axis=0)
    return replace(
        unscaled,
        center=np.where(is_constant, values[0], values.mean(axis=0)),
        divisor=np.where(is_constant, 1.0, values.std(axis=0)),
    )
