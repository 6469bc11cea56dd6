"""Unit tests for the numerical learners, run without Spark."""

from __future__ import annotations

import numpy as np
import pytest

from morrowcast.columns import MODELS
from morrowcast.learners import network
from morrowcast.learners.kernel import rbf
from morrowcast.learners.linear import Estimator, log_loss_sum
from morrowcast.learners.model import LEARNERS
from morrowcast.learners.preparation import select_features
from morrowcast.learners.sample import Block, LocalSample
from morrowcast.learners.trees import Trees
from morrowcast.settings import DEFAULT_SETTINGS, PreprocessingConfig
from tests import brute_force


def rows(n, seed=0, signal=lambda x: 2 * x[:, 0]):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 5))
    return Block(
        np.arange(n), (rng.random(n) < brute_force.sigmoid(signal(x))).astype(float), x
    )


def fit(candidate, block, *overrides):
    param_sets = [
        DEFAULT_SETTINGS.models[candidate].params | override
        for override in overrides or [{}]
    ]
    return LEARNERS[candidate](LocalSample(block), param_sets, 42)


@pytest.mark.parametrize("candidate", MODELS)
def test_learns_synthetic_signal_deterministically(candidate):
    holdout = rows(2000, 1)
    (model,), (refitted,) = fit(candidate, rows(500)), fit(candidate, rows(500))
    assert brute_force.auc(holdout.label, model.proba(holdout.x)) > 0.8
    assert (model.proba(holdout.x) == refitted.proba(holdout.x)).all()


@pytest.mark.parametrize("candidate", MODELS[1:])
def test_nonlinear_models_learn_feature_interaction(candidate):
    train, holdout = (
        rows(1500, seed, lambda x: 4 * x[:, 0] * x[:, 1]) for seed in (0, 1)
    )
    assert (
        brute_force.auc(holdout.label, fit(candidate, train)[0].proba(holdout.x)) > 0.8
    )


@pytest.mark.parametrize("candidate", MODELS)
@pytest.mark.parametrize(
    "block",
    [
        rows(1),
        rows(3),
        rows(40, signal=lambda x: 0 * x[:, 0] + 50),
        rows(50).with_x(np.zeros((50, 5))),
    ],
)
def test_degenerate_training_sets_produce_valid_probabilities(candidate, block):
    proba = fit(candidate, block)[0].proba(rows(10, 1).x)
    assert proba.shape == (10,) and ((proba >= 0) & (proba <= 1)).all()


def test_svm_meets_optimality_conditions_when_all_rows_are_landmarks():
    block = rows(60)
    (svm,) = fit("svm", block, {"c": 2.0})
    landmark_indices = [
        np.flatnonzero((block.x == landmark).all(axis=1))[0]
        for landmark in svm.landmarks
    ]
    sign = 2 * block.label[landmark_indices] - 1
    margin = (
        rbf(svm.landmarks, svm.landmarks, 1 / (5 * block.x.var())) @ svm.weights
        + svm.intercept
    )
    assert svm.weights == pytest.approx(
        2.0 * sign * np.clip(1 - sign * margin, 0, 1), abs=1e-3
    )
    assert svm.weights.sum() == pytest.approx(0, abs=1e-3)


@pytest.mark.parametrize("seed", range(6))
def test_calibration_is_strictly_increasing(seed):
    (svm,) = fit("svm", rows(80, seed, lambda x: 0 * x[:, 0]))
    assert (np.diff(svm.link(np.linspace(-2, 2, 9))) > 0).all()


def test_network_update_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    widths = (5, 4, 3, 1)
    block = rows(8)
    flat_weights = rng.normal(size=6 * 4 + 5 * 3 + 4)
    dropout_masks = [(rng.random((8, width)) < 0.8) / 0.8 for width in widths[1:-1]]

    def compute_loss(weights):
        log_odds = network.descend(
            network.unflatten_layers(weights, widths),
            block.x,
            block.label,
            dropout_masks,
            0.0,
        )
        return log_loss_sum(block.label, log_odds) / 8

    numerical_grad = [
        (compute_loss(flat_weights + delta) - compute_loss(flat_weights - delta)) / 2e-6
        for delta in np.eye(len(flat_weights)) * 1e-6
    ]
    updated_weights = flat_weights.copy()
    network.descend(
        network.unflatten_layers(updated_weights, widths),
        block.x,
        block.label,
        dropout_masks,
        1.0,
    )
    assert flat_weights - updated_weights == pytest.approx(numerical_grad, abs=1e-7)


def test_early_stopping_restores_best_epoch():
    block = rows(345)
    (loss_model,) = fit("network", block, {"rate": 0.2})
    losses = [loss for _, loss, _ in loss_model.history]
    assert (
        loss_model.n_holdout == 34
        and len(losses) == loss_model.best_epoch + 10 == np.argmin(losses) + 11
    )
    assert log_loss_sum(
        block.label[-34:], loss_model.margin(block.x[-34:])
    ) / 34 == pytest.approx(min(losses))
    (auc_model,) = fit("network", block, {"rate": 0.2, "stop_on": "auc"})
    assert (
        auc_model.best_epoch == np.argmax([auc for _, _, auc in auc_model.history]) + 1
    )


def test_trees_respect_size_limits():
    block = rows(800)
    small, large = fit(
        "forest", block, {"trees": 7, "depth": 2}, {"trees": 60, "leaf_size": 20}
    )
    assert (len(small.trees.roots), small.trees.depth, len(large.trees.roots)) == (
        7,
        2,
        60,
    )
    assert (
        min(large.trees.cover[nodes].min() for nodes, _ in large.trees.levels()) >= 20
    )
    (boosted,) = fit("boosted", block, {"trees": 30, "leaves": 5, "leaf_size": 50})
    leaf_sizes = [
        np.unique(leaves, return_counts=True)[1]
        for leaves in boosted.trees.leaves(block.x)
    ]
    assert (
        len(leaf_sizes) == 30
        and max(map(len, leaf_sizes)) == 5
        and min(map(min, leaf_sizes)) >= 50
    )


def test_boosted_model_is_independent_of_other_param_sets_in_batch():
    block = rows(300)
    params = {"trees": 12, "row_share": 0.7, "column_share": 0.6}
    (standalone,) = fit("boosted", block, params)
    batched = fit(
        "boosted", block, {"trees": 5, "depth": 2}, params, params | {"trees": 20}
    )[1]
    assert (standalone.margin(block.x) == batched.margin(block.x)).all()


@pytest.mark.parametrize("candidate", ["forest", "boosted"])
def test_incremental_margins_match_full_recomputation(candidate):
    (model,), z = fit(candidate, rows(400), {"trees": 10}), rows(30, 1).x
    replacements = np.random.default_rng(0).normal(size=(5, 3, 30))
    expected = list(Estimator.margins_replacing(model, z, replacements))
    np.testing.assert_allclose(
        list(model.margins_replacing(z, replacements)), expected, atol=1e-12
    )


def test_centered_vif_keeps_independent_features_with_large_means():
    x = 100 + np.random.default_rng(0).normal(size=(200, 2))
    assert list(select_features(x, PreprocessingConfig())[0]) == [1, 0]
    assert list(select_features(x, PreprocessingConfig(vif_centered=True))[0]) == [0, 0]


def test_boosted_tree_uses_best_splits_and_newton_leaf_values():
    block = rows(400)
    (model,) = fit("boosted", block, {"trees": 1, "depth": 3, "rate": 0.5, "l2": 2.0})
    trees = model.trees
    base_proba = brute_force.sigmoid(model.intercept)
    residual = block.label - base_proba
    bin_edges = np.quantile(block.x, np.arange(1, 32) / 32, axis=0, method="lower")

    def check_subtree(node, in_node):
        assert trees.cover[node] == in_node.sum()
        if trees.children[node, 0] == node:
            newton_step = (
                0.5
                * residual[in_node].sum()
                / (in_node.sum() * base_proba * (1 - base_proba) + 2.0)
            )
            assert trees.value[node] == pytest.approx(newton_step, abs=1e-3)
            return
        splits = [block.x[:, j] <= edge for j in range(5) for edge in bin_edges[:, j]]
        child_masks = [
            (in_node & split, in_node & ~split)
            for split in splits
            if 20 <= (in_node & split).sum() <= in_node.sum() - 20
        ]
        squared_errors = [
            sum(residual[mask].var() * mask.sum() for mask in pair)
            for pair in child_masks
        ]
        assert trees.gain[node] == pytest.approx(
            residual[in_node].var() * in_node.sum() - min(squared_errors)
        )
        left = block.x[:, trees.feature[node]] <= trees.threshold[node]
        check_subtree(trees.children[node, 0], in_node & left)
        check_subtree(trees.children[node, 1], in_node & ~left)

    check_subtree(0, np.ones(400, bool))


@pytest.mark.parametrize("candidate", ["forest", "boosted"])
def test_small_trees_are_traversed_once_per_row_for_all_replacements(
    monkeypatch, candidate
):
    train, rng = rows(400), np.random.default_rng(0)
    (model,) = fit(candidate, train.with_x(train.x * [1, 1, 1, 1, 0]))
    z = np.vstack([train.x, rows(400, 1).x])
    replacements = rng.permuted(np.repeat(z.T[:, None], 10, axis=1), axis=2)
    expected = list(Estimator.margins_replacing(model, z, replacements))
    visit_counts, original_step = [], Trees.step
    monkeypatch.setattr(
        Trees,
        "step",
        lambda *args: visit_counts.append((next_nodes := original_step(*args)).size)
        or next_nodes,
    )
    np.testing.assert_allclose(
        list(model.margins_replacing(z, replacements)), expected, rtol=0, atol=1e-14
    )
    assert sum(visit_counts) <= len(z) * len(model.trees.roots) * model.trees.depth


@pytest.mark.parametrize(
    "leaf_size, odd_value", [(1, 0.0), (20, np.nan), (20, -np.inf)]
)
def test_incremental_margins_handle_large_trees_and_non_finite_inputs(
    leaf_size, odd_value
):
    (model,), z = (
        fit("forest", rows(600), {"trees": 5, "depth": 20, "leaf_size": leaf_size}),
        rows(50, 1).x,
    )
    z[::7, 0] = odd_value
    replacements = np.random.default_rng(0).permuted(
        np.repeat(z.T[:, None], 4, axis=1), axis=2
    )
    expected = list(Estimator.margins_replacing(model, z, replacements))
    np.testing.assert_allclose(
        list(model.margins_replacing(z, replacements)), expected, rtol=0, atol=1e-14
    )


def test_networks_with_different_learning_rates_train_in_one_batch(monkeypatch):
    calls, original_descend = [], network.descend
    monkeypatch.setattr(
        network, "descend", lambda *args: calls.append(1) or original_descend(*args)
    )
    block = rows(200)
    overrides = [
        {"rate": rate, "max_epochs": epochs}
        for rate, epochs in [(0.01, 4), (0.2, 2), (1, 3)]
    ]
    batched_models = fit("network", block, *overrides)
    assert len(calls) == 4 * 3
    for override, batched in zip(overrides, batched_models):
        (standalone,) = fit("network", block, override)
        assert (
            batched.history == standalone.history
            and (batched.margin(block.x) == standalone.margin(block.x)).all()
        )
