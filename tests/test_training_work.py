"""Tests that training avoids redundant computation and that fitted models do not depend on how work is batched."""

from __future__ import annotations

import numpy as np
import pytest

from morrowcast.learners import ensembles, kernel
from morrowcast.learners.histograms import (
    BinnedRows,
    log_loss_derivatives,
    uniform_draws,
    unpack_gradient_sums,
)
from morrowcast.learners.model import LEARNERS
from morrowcast.learners.sample import Block, LocalSample
from morrowcast.learners.trees import Trees
from morrowcast.operators import groups
from morrowcast.settings import DEFAULT_SETTINGS


def sample(n_rows, n_features=5):
    rng = np.random.default_rng(n_rows)
    x = rng.normal(size=(n_rows, n_features)).round(1)
    return LocalSample(
        Block(
            np.arange(n_rows), (x[:, 0] + rng.normal(size=n_rows) > 0).astype(float), x
        )
    )


def fit(candidate, train_data, *param_overrides):
    return LEARNERS[candidate](
        train_data,
        [
            DEFAULT_SETTINGS.models[candidate].params | override
            for override in param_overrides
        ],
        42,
    )


def record_calls(monkeypatch, target, name):
    """Spy on `target.<name>` and return a list that collects the positional arguments of each call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


@pytest.mark.parametrize("n_rows", [63, 64, 65, 700, 50_000])
def test_boosting_tracks_leaf_assignments_without_tree_traversal(monkeypatch, n_rows):
    train_data = sample(n_rows)
    step_calls = record_calls(monkeypatch, Trees, "step")
    params = {
        "trees": 4,
        "leaves": 200,
        "leaf_size": 2,
        "row_share": 0.7,
        "column_share": 0.6,
        "l2": 1.0,
        "rate": 0.5,
    }
    (model,) = fit("boosted", train_data, params)
    assert not step_calls
    spec = ensembles.EnsembleSpec.of("boosted", train_data, [], 42)
    trees = model.trees
    log_odds = model.intercept
    sample_masks = (
        uniform_draws(BinnedRows.of(train_data.block, spec.edges).key, spec.salts(4))
        < 0.7
    )
    for leaf_ids, sample_mask in zip(
        trees.leaves(train_data.block.x), sample_masks, strict=True
    ):
        derivatives = log_loss_derivatives(train_data.block.label, log_odds)
        packed_sums, hessian = (
            np.bincount(leaf_ids, derivative * sample_mask)[leaf_ids]
            for derivative in derivatives
        )
        count, gradient = unpack_gradient_sums(packed_sums)
        np.testing.assert_array_equal(trees.cover[leaf_ids], count)
        np.testing.assert_allclose(
            trees.value[leaf_ids], 0.5 * gradient / (hessian + 1), rtol=0, atol=1e-10
        )
        log_odds = log_odds + trees.value[leaf_ids]


def test_boosted_trees_do_not_depend_on_chunk_size(monkeypatch):
    param_overrides = [
        {"trees": 3 + i, "leaf_size": 5, "row_share": 0.8, "column_share": 1 - i / 5}
        for i in range(4)
    ]
    expected_models = fit("boosted", sample(300), *param_overrides)
    monkeypatch.setattr(ensembles, "_ENTRIES_IN_STEP", 600)
    monkeypatch.setattr("morrowcast.learners.row_sets._NODES_COUNTED", 3)
    monkeypatch.setattr("morrowcast.learners.row_sets._NODES_SEARCHED", 2)
    monkeypatch.setattr("morrowcast.learners.row_sets._LEAVES_SETTLED", 5)
    for actual, expected in zip(
        fit("boosted", sample(300), *param_overrides), expected_models, strict=True
    ):
        np.testing.assert_equal(vars(actual.trees), vars(expected.trees))


def test_forest_aggregates_duplicate_bootstrap_rows_once(monkeypatch):
    bincount_calls = record_calls(monkeypatch, np, "bincount")
    (model,) = fit("forest", sample(1000, 1), {"trees": 10, "depth": 1})
    assert (
        max(len(bin_indices) for bin_indices, *_ in bincount_calls)
        < 0.7 * model.trees.cover[model.trees.roots].sum()
    )


def test_svm_computes_kernel_values_once_for_all_iterations(monkeypatch):
    rbf_calls = record_calls(monkeypatch, kernel, "rbf")
    fit("svm", sample(300), *({"c": c, "calibration_folds": 0} for c in (1.0, 10.0)))
    assert sum(len(z) == 300 for z, *_ in rbf_calls) == 1


def test_networks_of_different_widths_share_random_draws_per_epoch(monkeypatch):
    param_overrides = [
        {"layers": layers, "max_epochs": 3} for layers in [(4, 3), (16, 8), (5,)]
    ]
    param_overrides.append(param_overrides[0] | {"dropout": 0.5})
    rng_calls = record_calls(monkeypatch, np.random, "default_rng")
    batched_models = fit("network", sample(200), *param_overrides)
    assert sum(isinstance(seed, list) for (seed,) in rng_calls) == 3 * 2
    for override, batched_model in zip(param_overrides, batched_models, strict=True):
        (standalone_model,) = fit("network", sample(200), override)
        np.testing.assert_equal(vars(batched_model), vars(standalone_model))


def test_left_weight_reduces_groups_per_batch(spark):
    df = spark.range(400).toDF("series_id")

    def emit_batch_size(batch):
        return ([{"company": len(batch)}] for _ in batch)

    result_df = groups.apply_per_cogroup_batch(
        df,
        df,
        ["series_id"],
        emit_batch_size,
        "company int",
        load_rows=30,
        left_weight=9,
    )
    batch_sizes = [row.company for row in result_df.collect()]
    assert (len(batch_sizes), max(batch_sizes)) == (400, 3)
