"""Configuration dataclasses for all tunable settings, grouped by pipeline stage."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, is_dataclass, replace
from datetime import date
from typing import Any

from morrowcast.columns import CALENDAR_FEATURES
from morrowcast.learners.scores import SCORERS
from morrowcast.provenance import code_version


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class CoverageConfig:
    """Date range a complete price history must cover, used to detect truncated or incorrect input files."""

    earliest_start: date = date(2009, 1, 1)
    latest_start: date = date(2011, 12, 31)
    earliest_end: date = date(2025, 1, 1)


@dataclass(frozen=True)
class ValidationConfig:
    """Walk-forward validation settings. Sizes are row counts per series, not calendar days.

    If ``fold_rows`` is not set, the development period is split into ``tuning_folds + 1`` equal blocks.
    """

    test_start: date = date(2024, 1, 1)
    purge: int = 1
    embargo: int = 5
    tuning_folds: int = 5
    fold_rows: int | None = None
    test_window: int = 63
    min_train_rows: int = 1
    train_mode: str = "expanding"
    rolling_rows: int = 1260
    scoring: str = "auc"

    def __post_init__(self) -> None:
        _require(
            self.purge >= 0 and self.embargo >= 0,
            "purge and embargo must not be negative",
        )
        sizes = (
            self.tuning_folds,
            self.fold_rows,
            self.test_window,
            self.min_train_rows,
            self.rolling_rows,
        )
        _require(
            all(size is None or size > 0 for size in sizes),
            "fold sizes must be positive",
        )
        _require(
            self.scoring in SCORERS, f"scoring must be one of {', '.join(SCORERS)}"
        )
        _require(
            self.train_mode in ("expanding", "rolling"),
            "train_mode must be 'expanding' or 'rolling'",
        )

    @property
    def gap(self) -> int:
        """Number of rows excluded between the training and test sets."""
        return self.purge + self.embargo

    @property
    def max_train_rows(self) -> int | None:
        return self.rolling_rows if self.train_mode == "rolling" else None


@dataclass(frozen=True)
class PreprocessingConfig:
    """Settings for feature selection and clipping, which are fitted on training rows only."""

    vif_threshold: float = 10.0
    vif_centered: bool = False
    clip_lower: float = 0.01
    clip_upper: float = 0.99
    clip_names_with: str = "ret"

    def __post_init__(self) -> None:
        _require(self.vif_threshold >= 1, "vif_threshold must be at least 1")
        _require(
            0 <= self.clip_lower < self.clip_upper <= 1,
            "clipping needs 0 <= clip_lower < clip_upper <= 1",
        )

    def clips(self, feature: str) -> bool:
        return self.clip_names_with in feature


@dataclass(frozen=True)
class EvaluationConfig:
    """Settings for resampling, significance tests and diagnostic curves."""

    resamples: int = 2000
    block_length: int = 21
    confidence: float = 0.95
    alpha: float = 0.05
    reliability_bins: int = 10
    curve_percents: tuple[int, ...] = (10, 25, 50, 75, 100)

    def __post_init__(self) -> None:
        _require(
            min(self.resamples, self.block_length, self.reliability_bins) > 0,
            "counts must be positive",
        )
        _require(
            0 < self.confidence < 1 and 0 < self.alpha < 1,
            "confidence and alpha must lie in (0, 1)",
        )


@dataclass(frozen=True)
class BacktestConfig:
    """Go long at or above ``threshold``, otherwise flat or short. Each unit of turnover costs ``cost_bps``."""

    cost_bps: float = 5.0
    threshold: float = 0.5
    allow_short: bool = False
    periods_per_year: int = 252

    def __post_init__(self) -> None:
        _require(self.cost_bps >= 0, "cost_bps must not be negative")
        _require(0 < self.threshold < 1, "threshold must lie in (0, 1)")


@dataclass(frozen=True)
class MonitoringConfig:
    """Drift detection compares the last ``current_rows`` with up to ``reference_rows`` preceding rows (all if None).

    Calendar features always differ between a short and a long window, so they are excluded.
    """

    current_rows: int = 60
    reference_rows: int | None = 756
    exclude: tuple[str, ...] = CALENDAR_FEATURES
    method: str = "test"
    few_values: int = 5
    p_threshold: float = 0.05
    distance_threshold: float = 0.1
    alert_share: float = 0.5
    alert_on_prediction: bool = True

    def __post_init__(self) -> None:
        _require(
            self.method in ("test", "distance", "auto"),
            "method must be 'test', 'distance' or 'auto'",
        )
        _require(self.current_rows > 0, "current_rows must be positive")

    @property
    def min_rows(self) -> int:
        """Minimum series length required for a drift test."""
        return 3 * self.current_rows


@dataclass(frozen=True)
class ExplanationConfig:
    """Models to explain and the sampling budget for their explanations."""

    models: tuple[str, ...] = ("logistic", "forest", "boosted")
    shuffles: int = 10
    background_rows: int = 100


@dataclass(frozen=True)
class TuningConfig:
    """Sampled searches run ``startup_trials`` to completion, then the remaining trials in batches with pruning."""

    trials: int = 50
    startup_trials: int = 10
    wave_trials: int = 20
    pruning: bool = True

    def __post_init__(self) -> None:
        _require(
            min(self.trials, self.startup_trials, self.wave_trials) > 0,
            "trial counts must be positive",
        )


@dataclass(frozen=True)
class ModelSearchSpace:
    """A model's fixed ``params`` and its search space: an exhaustive ``grid`` or, if given, a sampled ``space``.

    Each entry of ``space`` is a list of choices or ``{"low": ..., "high": ..., "log": ...}``. A range with two
    integer bounds yields integers.
    """

    params: Mapping[str, Any]
    grid: Mapping[str, Any] = field(default_factory=dict)
    space: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class ModelsConfig:
    """Default hyperparameters and search space for each model."""

    logistic: ModelSearchSpace = ModelSearchSpace(
        {"c": 1.0}, grid={"c": (0.01, 0.1, 1.0, 10.0)}
    )
    svm: ModelSearchSpace = ModelSearchSpace(
        {"c": 1.0, "gamma": "scale", "landmarks": 128, "calibration_folds": 5},
        grid={"c": (0.1, 1.0, 10.0), "gamma": ("scale", 0.01, 0.1)},
    )
    forest: ModelSearchSpace = ModelSearchSpace(
        {"trees": 200, "depth": 10, "leaf_size": 20},
        grid={"trees": (100, 200), "depth": (5, 10, 20), "leaf_size": (10, 20, 50)},
    )
    network: ModelSearchSpace = ModelSearchSpace(
        {
            "layers": (64, 32),
            "rate": 0.01,
            "dropout": 0.2,
            "batch_size": 64,
            "replicas": 16,
            "max_epochs": 100,
            "patience": 10,
            "holdout_share": 0.1,
            "stop_on": "loss",
        },
        grid={"layers": ((32, 16), (64, 32), (128, 64)), "rate": (0.005, 0.01, 0.05)},
    )
    boosted: ModelSearchSpace = ModelSearchSpace(
        {
            "trees": 200,
            "rate": 0.05,
            "leaves": 15,
            "depth": 8,
            "leaf_size": 20,
            "row_share": 1.0,
            "column_share": 1.0,
            "l2": 0.0,
        },
        space={
            "trees": {"low": 50, "high": 500, "log": True},
            "rate": {"low": 0.005, "high": 0.1, "log": True},
            "leaves": {"low": 4, "high": 64, "log": True},
            "depth": {"low": 2, "high": 8},
            "leaf_size": {"low": 20, "high": 200, "log": True},
            "row_share": {"low": 0.5, "high": 1.0},
            "column_share": {"low": 0.5, "high": 1.0},
            "l2": {"low": 0.001, "high": 10.0, "log": True},
        },
    )

    def __getitem__(self, candidate: str) -> ModelSearchSpace:
        return getattr(self, candidate)


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a run."""

    seed: int = 42
    coverage: CoverageConfig = CoverageConfig()
    validation: ValidationConfig = ValidationConfig()
    preprocessing: PreprocessingConfig = PreprocessingConfig()
    models: ModelsConfig = ModelsConfig()
    tuning: TuningConfig = TuningConfig()
    evaluation: EvaluationConfig = EvaluationConfig()
    backtest: BacktestConfig = BacktestConfig()
    explanation: ExplanationConfig = ExplanationConfig()
    monitoring: MonitoringConfig = MonitoringConfig()

    def changed(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with nested overrides applied, such as ``{"backtest": {"cost_bps": 2}}``.

        A model's ``params`` are merged key by key; its ``grid`` and ``space`` are replaced entirely.
        """
        return _apply_override("", self, overrides)

    def as_json(self) -> str:
        return json.dumps(asdict(self), default=str)

    def digest(self, *sections: str) -> str:
        """Return a hash of the given sections and the code version, used to detect stale stored results."""
        values = asdict(self)
        serialized = json.dumps(
            [code_version(), {name: values[name] for name in sections}],
            sort_keys=True,
            default=str,
        )
        return hashlib.sha256(serialized.encode()).hexdigest()


def _apply_override(name: str, current: Any, change: Any) -> Any:
    if is_dataclass(current):
        unknown_keys = sorted(set(change) - set(vars(current)))
        _require(
            not unknown_keys,
            f"unknown settings in {type(current).__name__}: {unknown_keys}",
        )
        return replace(
            current,
            **{
                key: _apply_override(key, getattr(current, key), value)
                for key, value in change.items()
            },
        )
    if name == "params":
        return {**current, **change}
    if isinstance(current, date) and isinstance(change, str):
        return date.fromisoformat(change)
    return tuple(change) if isinstance(current, tuple) else change


DEFAULT_SETTINGS = Settings()

# Changing any of these sections invalidates trained models and their evaluation results.
TRAINING_SECTIONS = (
    "seed",
    "validation",
    "preprocessing",
    "models",
    "tuning",
    "evaluation",
    "backtest",
)

# The default settings with a smaller search space, for routine runs that tune every series of a large panel.
COMPACT_SEARCH_SETTINGS = DEFAULT_SETTINGS.changed(
    {
        "models": {
            "svm": {"grid": {"c": (0.1, 1.0), "gamma": ("scale",)}},
            "forest": {
                "grid": {"trees": (100,), "depth": (5, 10), "leaf_size": (20, 50)}
            },
            "network": {"grid": {"layers": ((32, 16),), "rate": (0.01, 0.05)}},
            "boosted": {"grid": {"trees": (50, 100), "leaves": (4, 15)}, "space": {}},
        }
    }
)
