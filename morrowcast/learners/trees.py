"""Decision trees stored as flat node arrays, so traversal is vectorized across trees and rows, one level per step."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from morrowcast.learners.linear import Estimator

_ROUTES_PER_STEP = 1 << 15

# Up to this many leaves per tree and variant, checking a row against all leaf bounds is faster than tree traversal.
_LEAVES_PER_VARIANT = 8
_MAX_LEAVES = 1 << 15
_TESTS_PER_STEP = 1 << 20


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """``take`` for indices known to be in bounds. NumPy's wrap mode is twice as fast as bounds checking."""
    return values.take(indices, axis, mode="wrap")


@dataclass(frozen=True)
class Trees:
    """A collection of binary decision trees stored as parallel node arrays.

    A row goes to ``children[node, 0]`` if its ``feature`` is at most ``threshold``, else to ``children[node, 1]``.
    A leaf is its own child. Nodes at ``depth`` are treated as leaves and only trees listed in ``roots`` are used, so
    a smaller or shallower ensemble is just another view of the same arrays.
    """

    roots: np.ndarray
    depth: int
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    cover: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def bare(cls, count: int, cover: int) -> Trees:
        """Create ``count`` trees that each consist of a single root node."""
        roots = np.arange(count)
        zeros = np.zeros(count, int)
        return cls(
            roots,
            0,
            roots.repeat(2).reshape(-1, 2),
            zeros,
            zeros,
            zeros + cover,
            1.0 * zeros,
            1.0 * zeros,
        )

    @classmethod
    def joined(cls, parts: Sequence[Trees]) -> Trees:
        offsets = np.cumsum([0, *(len(part.value) for part in parts)])
        return cls(
            np.concatenate(
                [part.roots + offset for part, offset in zip(parts, offsets)]
            ),
            max(part.depth for part in parts),
            np.concatenate(
                [part.children + offset for part, offset in zip(parts, offsets)]
            ),
            *(
                np.concatenate([getattr(part, name) for part in parts])
                for name in ("feature", "threshold", "cover", "gain", "value")
            ),
        )

    def parted(self, group_ids: np.ndarray) -> Iterator[Trees]:
        """Split into one ``Trees`` per group, each with its own arrays, given every node's zero-based group id."""
        new_index = np.empty(len(group_ids), int)
        is_root = np.zeros(len(group_ids), bool)
        is_root[self.roots] = True
        for nodes in np.split(
            group_ids.argsort(kind="stable"), np.bincount(group_ids).cumsum()[:-1]
        ):
            new_index[nodes] = np.arange(len(nodes))
            columns = (
                values[nodes]
                for values in (
                    self.feature,
                    self.threshold,
                    self.cover,
                    self.gain,
                    self.value,
                )
            )
            yield Trees(
                np.flatnonzero(is_root[nodes]),
                self.depth,
                new_index[self.children[nodes]],
                *columns,
            )

    def limited(self, roots: np.ndarray, depth: int) -> Trees:
        """Return a view of the trees at ``roots``, truncated to at most ``depth``."""
        view = replace(self, roots=roots, depth=depth)
        return replace(view, depth=max(sum(1 for _ in view.levels()) - 1, 0))

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each level's nodes and a mask of its split nodes, breadth-first. Children follow their parents' order."""
        nodes = self.roots
        for depth in range(self.depth + 1):
            if not len(nodes):
                return
            is_split = (self.children[nodes, 0] != nodes) & (depth < self.depth)
            yield nodes, is_split
            nodes = self.children[nodes[is_split]].ravel()

    def step(
        self, node: np.ndarray, flat_features: np.ndarray, row_starts: np.ndarray
    ) -> np.ndarray:
        """Advance rows by one level. ``row_starts`` holds each row's offset into ``flat_features``."""
        goes_right = take_unchecked(
            flat_features, row_starts + take_unchecked(self.feature, node)
        ) > take_unchecked(self.threshold, node)
        return take_unchecked(self.children, 2 * node + goes_right)

    def leaves(self, z: np.ndarray) -> np.ndarray:
        """Return the leaf index of every row in every tree, with shape ``(n_trees, n_rows)``."""
        leaf_indices = np.empty((len(self.roots), len(z)), np.intp)
        flat_features = z.ravel()
        rows_per_batch = max(min(len(z), _ROUTES_PER_STEP // 8), 1)
        trees_per_batch = _ROUTES_PER_STEP // rows_per_batch
        for first_row in range(0, len(z), rows_per_batch):
            row_starts = (
                np.arange(first_row, min(first_row + rows_per_batch, len(z)))
                * z.shape[1]
            )
            for first_tree in range(0, len(self.roots), trees_per_batch):
                node = self.roots[first_tree : first_tree + trees_per_batch, None]
                for _ in range(self.depth):
                    node = self.step(node, flat_features, row_starts)
                leaf_indices[
                    first_tree : first_tree + trees_per_batch,
                    first_row : first_row + rows_per_batch,
                ] = node
        return leaf_indices

    def boxes(self, n_features: int) -> tuple[np.ndarray, ...]:
        """Return leaf values and the ``(lower, upper]`` feature bounds, each with shape ``(n_features, n_leaves)``."""
        leaves_by_level = []
        bounds = np.tile([[-np.inf], [np.inf]], (len(self.roots), 1, n_features))
        for nodes, is_split in self.levels():
            leaves_by_level.append((self.value[nodes[~is_split]], bounds[~is_split]))
            parents = nodes[is_split]
            bounds = bounds[is_split].repeat(2, axis=0)
            left = 2 * np.arange(len(parents))
            feature = self.feature[parents]
            threshold = self.threshold[parents]
            bounds[left, 1, feature] = np.minimum(bounds[left, 1, feature], threshold)
            bounds[left + 1, 0, feature] = np.maximum(
                bounds[left + 1, 0, feature], threshold
            )
        values, bounds = map(np.concatenate, zip(*leaves_by_level))
        return values, *np.ascontiguousarray(bounds.transpose(1, 2, 0))


@dataclass(frozen=True)
class Ensemble(Estimator):
    """A random forest (margin is the trees' mean fraction of up days) or boosted trees (margin is log-odds)."""

    trees: Trees
    intercept: float = 0.0
    averaged: bool = False

    @property
    def divisor(self) -> int:
        return max(len(self.trees.roots), 1) if self.averaged else 1

    def margin(self, z: np.ndarray) -> np.ndarray:
        batches = np.array_split(z, 1 + len(z) // _ROUTES_PER_STEP)
        total = np.concatenate(
            [
                self.trees.value.take(self.trees.leaves(batch)).sum(axis=0)
                for batch in batches
            ]
        )
        return self.intercept + total / self.divisor

    def link(self, margin: np.ndarray) -> np.ndarray:
        return margin if self.averaged else super().link(margin)

    def margins_replacing(
        self, z: np.ndarray, columns: np.ndarray
    ) -> Iterator[np.ndarray]:
        trees, margin = self.trees, self.margin(z)
        thresholds = [
            trees.threshold[nodes[is_split]] for nodes, is_split in trees.levels()
        ]
        n_leaves = len(trees.roots) + sum(map(len, thresholds))
        has_few_leaves = (
            0
            < n_leaves
            <= min(
                _LEAVES_PER_VARIANT * len(trees.roots) * columns.shape[1], _MAX_LEAVES
            )
        )
        all_finite = all(
            np.isfinite(values).all() for values in (z, columns, *thresholds)
        )
        for delta in (
            self._shifts_by_leaves
            if has_few_leaves and all_finite
            else self._shifts_by_routes
        )(z, columns):
            yield margin + delta / self.divisor

    def _shifts_by_leaves(self, z: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute the change in summed leaf values from replacing each feature, using leaf bounds.

        Replacing a feature can only move a row to leaves whose bounds it satisfies on all other features. One matrix
        product sums those leaves' values for each bin between the feature's thresholds, covering all variants at once.
        """
        values, lows, highs = self.trees.boxes(z.shape[1])
        binned_features = []
        deltas = np.empty(columns.shape)
        for low, high, original, variants in zip(lows, highs, z.T, columns):
            bounded_leaves = np.flatnonzero((low > -np.inf) | (high < np.inf))
            bin_edges = np.setdiff1d(
                [low[bounded_leaves], high[bounded_leaves]], [-np.inf]
            )
            first_bin, last_bin = bin_edges.searchsorted(
                low[bounded_leaves], "right"
            ), bin_edges.searchsorted(high[bounded_leaves])
            bins = (
                first_bin[:, None],
                last_bin[:, None],
                bin_edges.searchsorted(np.vstack([original, variants])),
            )
            binned_features.append(
                (
                    bounded_leaves,
                    *(
                        indices.astype(np.min_scalar_type(len(bin_edges)))
                        for indices in bins
                    ),
                )
            )

        batch_size = _TESTS_PER_STEP // len(values)
        for start in range(0, len(z), batch_size):
            rows = slice(start, start + batch_size)
            violations = [
                (bins[0, rows] < first_bin) | (bins[0, rows] > last_bin)
                for _, first_bin, last_bin, bins in binned_features
            ]
            n_violations = np.zeros(
                (len(values), len(z[rows])), np.min_scalar_type(len(binned_features))
            )
            for (bounded_leaves, *_), violated in zip(binned_features, violations):
                n_violations[bounded_leaves] += violated
            for (bounded_leaves, first_bin, last_bin, bins), violated, delta in zip(
                binned_features, violations, deltas
            ):
                unique_bins, inverse = np.unique(bins[:, rows], return_inverse=True)
                bin_values = (
                    (first_bin <= unique_bins) & (unique_bins <= last_bin)
                ) * values[bounded_leaves, None]
                totals = np.take_along_axis(
                    bin_values.T
                    @ (n_violations[bounded_leaves] == violated).astype(float),
                    inverse,
                    axis=0,
                )
                delta[:, rows] = totals[1:] - totals[0]
        return deltas

    def _shifts_by_routes(
        self, z: np.ndarray, columns: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Compute the change in summed leaf values from replacing each feature, using tree traversal.

        Only decision paths that split on the replaced feature can change, and only from the first such split onward.
        """
        trees, (n_rows, n_features) = self.trees, z.shape
        row = np.tile(np.arange(n_rows), len(trees.roots))
        path = [np.repeat(trees.roots, n_rows)]
        for _ in range(trees.depth):
            path.append(trees.step(path[-1], z.ravel(), row * n_features))
        first_split_depth = np.full((n_features, len(row)), trees.depth, np.int16)
        for depth in reversed(range(trees.depth)):
            moved = np.flatnonzero(path[depth] != path[depth + 1])
            first_split_depth[trees.feature[path[depth][moved]], moved] = depth

        for feature_index, variants in enumerate(columns):
            perturbed = np.tile(z, (len(variants), 1))
            perturbed[:, feature_index] = variants.ravel()
            delta = np.zeros(variants.size)
            for depth in range(trees.depth):
                affected = np.flatnonzero(first_split_depth[feature_index] == depth)
                node = path[depth][affected]
                rows = row[affected] + n_rows * np.arange(len(variants))[:, None]
                row_starts = rows * n_features
                for _ in range(depth, trees.depth):
                    node = trees.step(node, perturbed.ravel(), row_starts)
                difference = trees.value[node] - trees.value[path[-1][affected]]
                delta += np.bincount(rows.ravel(), difference.ravel(), variants.size)
            yield delta.reshape(variants.shape)
