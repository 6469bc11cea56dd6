"""Random forests and gradient-boosted trees, with every split chosen from histograms over all training rows.

This module defines the random sampling and the leaf values, and trains trees on rows that fit in a single task.
``operators.panel_forests`` and ``operators.panel_boosting`` train identical trees on any number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from morrowcast.learners.growth import (
    NodeSplits,
    TreeBuilder,
    TreeLimits,
    find_best_splits,
)
from morrowcast.learners.histograms import (
    BinnedRows,
    bin_edges,
    murmur_mix64,
    sum_log_loss_derivatives,
    uniform_draws,
)
from morrowcast.learners.row_sets import BoostingRows
from morrowcast.learners.sample import Block, LocalSample, Sample
from morrowcast.learners.trees import Ensemble, Trees

# Bin edges are quantiles of a random sample of this many rows; the histograms still cover all rows.
BIN_EDGE_SAMPLE_ROWS = 16_384

_NODES_PER_BATCH = 8192
_CACHE_BLOCK_ENTRIES = 1 << 15
_ENTRIES_IN_STEP = 1 << 18
_MIN_HESSIAN = 1e-3

# Leaf values are quantized to multiples of this, so that their sum over trees is exact in any order.
_VALUE_RESOLUTION = 2.0**-36

# An ensemble with fewer trees is a prefix of a larger one, and a shallower forest is a truncation of a deeper one.
_NESTED_PARAMS = {"forest": ("trees", "depth"), "boosted": ("trees",)}


def _find_random_subspace_splits(rows: BinnedRows, builder: TreeBuilder) -> NodeSplits:
    """Find random forest splits, searching only each node's sampled features."""
    level, batch_splits = builder.level, []
    for start in range(0, len(level.place), _NODES_PER_BATCH):
        batch = slice(start, start + _NODES_PER_BATCH)
        histograms = rows.histograms(
            len(level.cover), level.place[batch], level.columns[batch]
        )
        batch_splits.append(find_best_splits(histograms, *builder.rules(batch)))
    return NodeSplits.joined(batch_splits)


class HistogramSubtractionSearch:
    """Split search for boosting: build the smaller child's histogram and subtract it from the parent's for its sibling."""

    def __call__(self, rows: BinnedRows, builder: TreeBuilder) -> NodeSplits:
        level = builder.level
        if level.parent is None:
            histograms = rows.histograms(len(level.cover), level.place)
        else:
            smaller, slot = level.smaller_siblings()
            histograms = rows.histograms(len(level.cover), smaller).take(slot, axis=1)
            larger = np.flatnonzero(smaller[slot] != level.place)
            histograms[:, larger] = self._above.take(
                level.parent[larger], axis=1
            ) - histograms.take(larger, axis=1)
        self._above = histograms
        return find_best_splits(histograms, *builder.rules())


def _grow_to_completion(rows: BinnedRows, builder: TreeBuilder) -> TreeBuilder:
    builder.split(_find_random_subspace_splits(rows, builder))
    while builder.level:
        rows.descend(*builder.moves[-1])
        builder.split(_find_random_subspace_splits(rows, builder))
    return builder


def _quantize_values(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _VALUE_RESOLUTION) * _VALUE_RESOLUTION


def create_forest_builder(
    params: Mapping,
    n_features: int,
    names: np.ndarray,
    depths: np.ndarray,
    max_deferred_rows: int = 0,
) -> TreeBuilder:
    """Create a builder for subtrees rooted at ``depths``, sampling sqrt(n_features) features per split (Breiman 2001)."""
    other_limits = (
        np.full(len(names), limit)
        for limit in (2**62, params["leaf_size"], math.isqrt(n_features))
    )
    return TreeBuilder(
        TreeLimits(params["depth"] - depths, *other_limits),
        names,
        n_features,
        max_deferred_rows,
    )


def finalize_forest_trees(builder: TreeBuilder) -> Trees:
    """Return a finished builder's trees, with each node's value set to its fraction of up days."""
    trees, *_ = builder.result()
    return replace(
        trees, value=_quantize_values(trees.value / np.maximum(trees.cover, 1))
    )


def grow_subtrees(
    rows: BinnedRows, params: Mapping, names: np.ndarray, depths: np.ndarray
) -> Trees:
    """Grow the forest trees or subtrees initialised in ``rows``, given their root hashes (``names``) and depths."""
    return finalize_forest_trees(
        _grow_to_completion(
            rows, create_forest_builder(params, rows.bins.shape[1], names, depths)
        )
    )


def _feature_permutations(seed: int, n_features: int, n_trees: int) -> np.ndarray:
    """Return a random feature permutation per boosted tree. Each tree uses a prefix of its permutation."""
    return np.random.default_rng(seed).permuted(
        np.tile(np.arange(n_features), (n_trees, 1)), axis=1
    )


class BoostingRound(NamedTuple):
    """One boosting iteration, which adds a tree per setting in ``params`` using subsampled rows and ``columns``."""

    salt: np.ndarray
    columns: np.ndarray
    params: Mapping[str, np.ndarray]

    def growth(self) -> TreeBuilder:
        return TreeBuilder(
            TreeLimits(*(self.params[name] for name in TreeLimits._fields))
        )

    def on_all_inputs(self, trees: Trees) -> Trees:
        return replace(trees, feature=self.columns[trees.feature])

    def newton_steps(
        self,
        trees: Trees,
        tree_ids: np.ndarray,
        nodes: np.ndarray | slice,
        hessian: np.ndarray,
    ) -> np.ndarray:
        """Compute leaf values as one damped Newton step on the log loss (Friedman 2001)."""
        hessian = np.maximum(hessian + self.params["l2"][tree_ids[nodes]], _MIN_HESSIAN)
        return _quantize_values(
            self.params["rate"][tree_ids[nodes]] * trees.value[nodes] / hessian
        )

    def with_newton_steps(
        self, trees: Trees, tree_ids: np.ndarray, hessian: np.ndarray
    ) -> Trees:
        return replace(
            trees, value=self.newton_steps(trees, tree_ids, slice(None), hessian)
        )


def _iter_boosting_rounds(
    settings: Sequence[Mapping],
    feature_counts: list[int],
    salts: np.ndarray,
    permutations: np.ndarray,
) -> Iterator[BoostingRound]:
    """Yield the rounds for a batch of settings. All share the same random draws, so batching does not affect results."""
    param_arrays = {
        name: np.array([params[name] for params in settings]) for name in settings[0]
    }
    param_arrays["inputs"] = np.ceil(
        param_arrays["column_share"] * np.array(feature_counts)
    ).astype(int)
    for round_index, (salt, permutation) in enumerate(
        zip(salts[:, None], permutations)
    ):
        is_active = param_arrays["trees"] > round_index
        params = {name: values[is_active] for name, values in param_arrays.items()}
        yield BoostingRound(salt, permutation[..., : params["inputs"].max()], params)


def get_family_key(candidate: str, params: Mapping) -> tuple:
    """Return the hyperparameters that settings must share for their ensembles to be nested."""
    return tuple(
        item
        for item in sorted(params.items())
        if item[0] not in _NESTED_PARAMS[candidate]
    )


@dataclass(frozen=True)
class EnsembleSpec:
    """Everything except the rows that determines the 'forest' or 'boosted' ensembles trained on one sample."""

    candidate: str
    settings: Sequence[Mapping]
    seed: int
    edges: np.ndarray
    n_rows: int
    n_up: int

    @classmethod
    def of(
        cls, candidate: str, sample: Sample, settings: Sequence[Mapping], seed: int
    ) -> EnsembleSpec:
        return cls(
            candidate,
            settings,
            seed,
            bin_edges(sample.draw(BIN_EDGE_SAMPLE_ROWS, seed)),
            sample.n_rows,
            sample.n_up,
        )

    @property
    def largest(self) -> dict[tuple, Mapping]:
        """The setting per family whose ensemble contains all the others. Only these are trained."""
        largest = {}
        for params in self.settings:
            current = largest.get(
                family := get_family_key(self.candidate, params), params
            )
            largest[family] = {
                **params,
                **{
                    name: max(params[name], current[name])
                    for name in _NESTED_PARAMS[self.candidate]
                },
            }
        return largest

    @property
    def start(self) -> float:
        """The base margin, before any tree is added."""
        odds = (self.n_up + 0.5) / (self.n_rows - self.n_up + 0.5)
        return (
            0.0 if self.candidate == "forest" else float(_quantize_values(np.log(odds)))
        )

    def salts(self, n_trees: int) -> np.ndarray:
        return murmur_mix64(
            murmur_mix64(np.array([self.seed + 1]))
            + np.arange(n_trees, dtype=np.uint64)
        )

    def rounds(self, params: Mapping) -> Iterator[BoostingRound]:
        n_features = self.edges.shape[1]
        n_trees = params["trees"]
        return _iter_boosting_rounds(
            [params],
            [n_features],
            self.salts(n_trees),
            _feature_permutations(self.seed, n_features, n_trees),
        )

    def unbinned(self, parts: Sequence[Trees]) -> Trees:
        """Concatenate the trees and convert their thresholds from bin indices to feature values."""
        trees = Trees.joined(parts)
        return replace(trees, threshold=self.edges[trees.threshold, trees.feature])

    def ensembles(self, fitted_trees: Sequence[Trees]) -> list[Ensemble]:
        """Return one ensemble per setting, as a view of the ``fitted_trees`` for its family's :attr:`largest` setting."""
        trees_by_family = dict(zip(self.largest, fitted_trees))

        def make_view(trees: Trees, params: Mapping) -> Ensemble:
            truncated = trees.limited(trees.roots[: params["trees"]], params["depth"])
            return Ensemble(truncated, self.start, averaged=self.candidate == "forest")

        return [
            make_view(trees_by_family[get_family_key(self.candidate, params)], params)
            for params in self.settings
        ]

    def _forest(self, rows: BinnedRows, params: Mapping) -> Trees:
        batches = []
        batch_size = 1 + _CACHE_BLOCK_ENTRIES // len(rows.label)
        for salts in np.split(
            self.salts(params["trees"]), range(batch_size, params["trees"], batch_size)
        ):
            rows.plant_bagged(salts)
            batches.append(
                grow_subtrees(rows, params, salts, np.zeros(len(salts), int))
            )
        return self.unbinned(batches)

    def grown_on(self, block: Block) -> list[Ensemble]:
        """Fit the ensembles on ``block``, which must hold all of the sample's rows."""
        rows = BinnedRows.of(block, self.edges)
        if self.candidate == "forest":
            return self.ensembles(
                [self._forest(rows, params) for params in self.largest.values()]
            )
        return _fit_boosted_ensembles([(self, rows)])[0]


@dataclass(frozen=True, eq=False)
class _BoostingState:
    """A boosting fit of one setting on all ``rows`` of one sample."""

    recipe: EnsembleSpec
    rows: BinnedRows
    params: Mapping

    def __len__(self) -> int:
        return len(self.rows.label)

    def without_splits(self) -> Trees | None:
        """Return root-only trees, or None if any tree samples enough rows for two leaves.

        Without splits all rows have the same log-odds, so class counts are sufficient.
        """
        params = self.params
        salts = self.recipe.salts(self.params["trees"])
        counts = []
        for salt_batch in np.split(
            salts, range(1, len(salts), 1 + _CACHE_BLOCK_ENTRIES // len(self))
        ):
            is_sampled = uniform_draws(self.rows.key, salt_batch) < params["row_share"]
            counts.append(
                [
                    is_sampled.sum(axis=1),
                    is_sampled[:, self.rows.label == 1].sum(axis=1),
                ]
            )
            if counts[-1][0].max() >= 2 * params["leaf_size"]:
                return None
        (cover, up_counts), log_odds, values = np.hstack(counts), self.recipe.start, []
        for n_rows, n_up in zip(cover.tolist(), up_counts.tolist()):
            gradient, hessian = sum_log_loss_derivatives(n_rows - n_up, n_up, log_odds)
            step = params["rate"] * gradient / max(hessian + params["l2"], _MIN_HESSIAN)
            values.append(round(step / _VALUE_RESOLUTION) * _VALUE_RESOLUTION)
            log_odds += values[-1]
        roots = replace(
            Trees.bare(len(salts), 0), cover=cover.astype(float), value=np.array(values)
        )
        return self.recipe.unbinned([roots])


def _feature_permutations_by_width(
    rows: BoostingRows, seed: int, n_trees: int
) -> np.ndarray:
    """Return a permutation per tree and feature count. Shorter ones are zero-padded, and splits must not use the padding."""
    permutations = np.zeros((n_trees, len(rows.by_width), rows.n_inputs), int)
    for index, width in enumerate(rows.by_width):
        permutations[:, index, :width] = _feature_permutations(seed, width, n_trees)
    return permutations


def _boost_in_lockstep(fits: Sequence[_BoostingState]) -> Iterator[Trees]:
    """Train a batch of fits that share a seed. Each round adds one tree to every unfinished fit."""
    rows = BoostingRows([fit.rows for fit in fits], [fit.recipe.start for fit in fits])
    spec = fits[0].recipe
    n_trees = np.array([fit.params["trees"] for fit in fits])
    round_trees = []
    fit_ids = []
    draws = spec.salts(n_trees.max()), _feature_permutations_by_width(
        rows, spec.seed, n_trees.max()
    )
    for round_index, boosting_round in enumerate(
        _iter_boosting_rounds(
            [fit.params for fit in fits], [fit.rows.n_inputs for fit in fits], *draws
        )
    ):
        active_fits = np.flatnonzero(n_trees > round_index)
        builder = boosting_round.growth()
        rows.plant(
            active_fits,
            boosting_round.salt,
            boosting_round.params["row_share"],
            boosting_round.columns,
        )
        while builder.level and (splits := builder.split(rows.cuts(builder))):
            rows.descend(*splits)
        trees, tree_ids, _ = builder.result()
        trees = replace(trees, feature=rows.columns[tree_ids, trees.feature])
        leaves = np.flatnonzero(trees.children[:, 0] == np.arange(len(tree_ids)))
        hessian = rows.settle(
            leaves,
            tree_ids[leaves],
            partial(boosting_round.newton_steps, trees, tree_ids),
        )
        round_trees.append(boosting_round.with_newton_steps(trees, tree_ids, hessian))
        fit_ids.append(active_fits[tree_ids])
    trees_per_fit = Trees.joined(round_trees).parted(np.concatenate(fit_ids))
    return (fit.recipe.unbinned([trees]) for fit, trees in zip(fits, trees_per_fit))


def _fit_boosted_ensembles(
    samples: Sequence[tuple[EnsembleSpec, BinnedRows]],
) -> list[list[Ensemble]]:
    """Fit each sample's ensembles. Fits are batched because the fixed overhead per round dominates on short series."""
    fits = [
        [_BoostingState(spec, rows, params) for params in spec.largest.values()]
        for spec, rows in samples
    ]
    trees = {fit: fit.without_splits() for sample_fits in fits for fit in sample_fits}
    pending = sorted(
        (fit for fit in trees if trees[fit] is None), key=len, reverse=True
    )
    while pending:
        batch_size = 1 + _ENTRIES_IN_STEP // len(pending[0])
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        # Sort by sampled feature count: adjacent fits build histograms together, on as many features as the widest needs.
        batch.sort(key=lambda fit: fit.params["column_share"] * fit.rows.n_inputs)
        trees.update(zip(batch, _boost_in_lockstep(batch)))
    return [
        spec.ensembles([trees[fit] for fit in sample_fits])
        for (spec, _), sample_fits in zip(samples, fits)
    ]


def fit_forest(
    sample: LocalSample, settings: Sequence[Mapping], seed: int
) -> list[Ensemble]:
    """Fit one random forest per setting."""
    return EnsembleSpec.of("forest", sample, settings, seed).grown_on(sample.block)


def fit_boosted(
    sample: LocalSample, settings: Sequence[Mapping], seed: int
) -> list[Ensemble]:
    """Fit one gradient-boosted ensemble per setting."""
    return fit_boosted_batch([(sample, settings)], seed)[0]


def fit_boosted_batch(
    requests: Sequence[tuple[LocalSample, Sequence[Mapping]]], seed: int
) -> list[list[Ensemble]]:
    """Return the result of :func:`fit_boosted` for each ``(sample, settings)`` pair, batched into far fewer rounds."""
    spec_blocks = [
        (EnsembleSpec.of("boosted", sample, settings, seed), sample.block)
        for sample, settings in requests
    ]
    return _fit_boosted_ensembles(
        [(spec, BinnedRows.of(block, spec.edges)) for spec, block in spec_blocks]
    )
