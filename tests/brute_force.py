"""Brute-force reference implementations of the numeric routines. They share no code with the library."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from morrowcast.columns import FEATURES
from tests.made_up import TEST_START


def filter_valid_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    is_valid = pdf.label.isin([0, 1]) & np.isfinite(
        pdf[["next_return", *FEATURES]]
    ).all(axis=1)
    return (
        pdf[is_valid]
        .drop_duplicates(["series_id", "trade_date"])
        .sort_values(["series_id", "trade_date"])
    )


def auc(label, score) -> float:
    label = np.asarray(label)
    score = np.asarray(score)
    pair_signs = np.sign(score[label == 1][:, None] - score[label == 0])
    return (pair_signs.mean() + 1) / 2 if pair_signs.size else np.nan


def _iter_splits(
    pdf: pd.DataFrame, starts: range, test_days: int, max_train_days: int
) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    dates = sorted(set(pdf.trade_date))
    for start in starts if len(starts) and starts[0] > 6 else ():
        yield pdf[pdf.trade_date.isin(dates[: start - 6][-max_train_days:])], pdf[
            pdf.trade_date.isin(dates[start : start + test_days])
        ]


def walk_forward_windows(
    pdf: pd.DataFrame, max_train_days: int = 10**9
) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    """Return the (train, test) split for each out-of-sample window."""
    n_days_before_test = pdf.trade_date[pdf.trade_date < TEST_START].nunique()
    return list(
        _iter_splits(
            pdf,
            range(n_days_before_test, pdf.trade_date.nunique(), 63),
            63,
            max_train_days,
        )
    )


def tuning_folds(pdf: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    n = pdf.trade_date[pdf.trade_date < TEST_START].nunique()
    return (
        list(_iter_splits(pdf, range(n - 5 * (n // 6), n, n // 6), n // 6, 10**9))
        if n >= 6
        else []
    )


def compute_vif_steps(pdf: pd.DataFrame) -> dict[str, tuple[int | None, float]]:
    """Return each feature's elimination step and VIF, using one least-squares fit per feature and step."""

    def compute_vif(x: np.ndarray, column: int) -> float:
        target = x[:, column]
        predictors = np.delete(x, column, axis=1)
        rss = (
            (target - predictors @ np.linalg.lstsq(predictors, target)[0]) ** 2
        ).sum()
        return np.inf if rss * 1e8 <= (target**2).sum() else (target**2).sum() / rss

    remaining, result = list(FEATURES), {}
    while len(remaining) > 1:
        x = pdf[remaining].to_numpy()
        x = x / np.maximum(np.linalg.norm(x, axis=0), 1e-300)
        vifs = [compute_vif(x, column) for column in range(len(remaining))]
        if max(vifs) <= 10:
            return result | {name: (None, vif) for name, vif in zip(remaining, vifs)}
        drop_index = next(
            column for column, vif in enumerate(vifs) if vif >= max(vifs) * (1 - 1e-9)
        )
        result[remaining.pop(drop_index)] = (len(result) + 1, vifs[drop_index])
    return result | {remaining[0]: (None, 1.0)}


def preparation(pdf: pd.DataFrame) -> list[dict]:
    return _fit_preprocessing(pdf[list(FEATURES)].to_numpy().tobytes())


@functools.cache
def _fit_preprocessing(values: bytes) -> list[dict]:
    pdf = pd.DataFrame(
        np.frombuffer(values).reshape(-1, len(FEATURES)), columns=FEATURES
    )
    inputs = []
    for name in [
        name for name, (step, _) in compute_vif_steps(pdf).items() if step is None
    ]:
        low, high = pdf[name].quantile([0.01, 0.99]) if "ret" in name else (None, None)
        values = pdf[name].clip(low, high)
        divisor = values.std(ddof=0) if values.nunique() > 1 else 1.0
        inputs.append(
            {
                "feature": name,
                "clip_low": low,
                "clip_high": high,
                "center": values.mean(),
                "divisor": divisor,
            }
        )
    return inputs


def apply_preprocessing(inputs: list[dict], pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        {
            spec["feature"]: (
                pdf[spec["feature"]].clip(spec["clip_low"], spec["clip_high"])
                - spec["center"]
            )
            / spec["divisor"]
            for spec in inputs
        }
    )


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def fit_penalised_irls(
    design: np.ndarray, target: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Run damped iteratively reweighted least squares (IRLS) until the gradient converges to zero."""
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        proba = sigmoid(design @ weights)
        gradient = design.T @ (proba - target) + penalty * weights
        if np.abs(gradient).max() < 1e-11:
            return weights
        weights -= 0.7 * np.linalg.solve(
            design.T * (proba * (1 - proba)) @ design + np.diag(penalty), gradient
        )
    raise AssertionError("no optimum found")


def fit_logistic(pdf: pd.DataFrame, c: float = 1.0) -> dict:
    """Fit a logistic regression and return it in the model registry's schema."""
    inputs = preparation(pdf)
    design = apply_preprocessing(inputs, pdf).assign(ones=1.0).to_numpy()
    *weights, intercept = fit_penalised_irls(
        design, pdf.label.to_numpy(), np.array([1 / c] * len(inputs) + [0])
    )
    return {
        "candidate": "logistic",
        "intercept": intercept,
        "inputs": [spec | {"weight": w} for spec, w in zip(inputs, weights)],
    }


def expected_margin(model: dict, known_features: dict[str, float]) -> float:
    """Return a tree model's expected output given ``known_features``. Other splits weight both children by cover."""
    nodes = {(node["tree_no"], node["node_no"]): node for node in model["nodes"]}

    def evaluate_node(node: dict) -> float:
        if node["feature"] is None:
            return node["leaf_value"]
        left, right = (
            nodes[node["tree_no"], node[side]] for side in ("left_no", "right_no")
        )
        if node["feature"] in known_features:
            return evaluate_node(
                left if known_features[node["feature"]] <= node["threshold"] else right
            )
        return (
            left["cover"] * evaluate_node(left) + right["cover"] * evaluate_node(right)
        ) / node["cover"]

    tree_outputs = [
        evaluate_node(node) for node in model["nodes"] if node["node_no"] == 0
    ]
    return (
        float(np.mean(tree_outputs))
        if model["candidate"] == "forest"
        else model["intercept"] + sum(tree_outputs)
    )


def proba(model: dict, pdf: pd.DataFrame) -> np.ndarray:
    z = apply_preprocessing(model["inputs"], pdf)
    if model["candidate"] == "logistic":
        return sigmoid(
            model["intercept"]
            + z.to_numpy() @ [spec["weight"] for spec in model["inputs"]]
        )
    margins = np.array([expected_margin(model, row) for row in z.to_dict("records")])
    return margins if model["candidate"] == "forest" else sigmoid(margins)


def exact_shapley_values(
    players: list[str], value_fn: Callable[[frozenset], float]
) -> dict[str, float]:
    """Compute exact Shapley values by enumerating all coalitions."""
    n = len(players)
    coalition_values = {
        frozenset(coalition): value_fn(frozenset(coalition))
        for size in range(n + 1)
        for coalition in itertools.combinations(players, size)
    }
    return {
        player: sum(
            (coalition_values[coalition | {player}] - value)
            / (n * math.comb(n - 1, len(coalition)))
            for coalition, value in coalition_values.items()
            if player not in coalition
        )
        for player in players
    }


def iter_block_bootstrap_indices(
    n: int, n_resamples: int, block_length: int = 21
) -> Iterator[np.ndarray]:
    rng, block_length = np.random.default_rng(7), min(block_length, n)
    for _ in range(n_resamples):
        yield np.concatenate(
            [
                np.arange(start, start + block_length) % n
                for start in rng.integers(n, size=math.ceil(n / block_length))
            ]
        )[:n]
