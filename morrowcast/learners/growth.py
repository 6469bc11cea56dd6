"""Level-wise growth of a batch of trees from the best splits of their open nodes.

A :class:`TreeBuilder` holds no rows. It specifies the histograms it needs, and the caller aggregates them and picks the
splits, either in one task for a series or subtree, or in a full Spark pass. The sums are exact, so the trees are identical.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from morrowcast.learners.histograms import NUM_BINS, murmur_mix64
from morrowcast.learners.trees import Trees

_MIN_GAIN = 1e-12


class TreeLimits(NamedTuple):
    """Per-tree limits for a batch: maximum depth, maximum leaves, minimum leaf size and candidate features per split."""

    depth: np.ndarray
    leaves: np.ndarray
    leaf_size: np.ndarray
    inputs: np.ndarray


class TreeLevel(NamedTuple):
    """One tree level. ``cover`` is the row count of every node; the other fields describe only open (splittable) nodes.

    In a forest, ``names`` holds the node hashes that seed the sampling of each node's candidate ``columns``.
    """

    cover: np.ndarray
    place: np.ndarray
    tree: np.ndarray
    parent: np.ndarray | None
    names: np.ndarray | None
    columns: np.ndarray | None

    def smaller_siblings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes to build histograms for, and each open node's index into them.

        These are the roots, or the smaller node of every sibling pair that includes an open node.
        """
        if self.parent is None:
            return self.place, np.arange(len(self.place))
        left = self.place & ~1
        is_first = np.ones(len(self.place), bool)
        is_first[1:] = left[1:] != left[:-1]
        left = left[is_first]
        return left + (self.cover[left + 1] < self.cover[left]), is_first.cumsum() - 1


class NodeSplits(NamedTuple):
    """The best split of each open node, with the histogram sums for its left child and for the whole node."""

    gain: np.ndarray
    column: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    whole: np.ndarray

    @classmethod
    def joined(cls, parts: list[NodeSplits]) -> NodeSplits:
        return parts[0] if len(parts) == 1 else cls(*map(np.concatenate, zip(*parts)))


def find_best_splits(
    histograms: np.ndarray, min_leaf_size: np.ndarray, n_columns: np.ndarray
) -> NodeSplits:
    """Find the split that most reduces each node's squared error, among its first ``n_columns`` features."""
    (n_left, sum_left), (n, total), node = (
        histograms[:2],
        histograms[:2, :, :1, -1:],
        np.arange(histograms.shape[1]),
    )
    # Both children have at least `min_leaf_size` rows if and only if the product of their sizes reaches `min_product`.
    size_product = n - n_left
    min_size = min_leaf_size[:, None, None]
    size_product *= n_left
    min_product = min_size * np.maximum(n - min_size, min_size)
    gain = n_left * (total / np.maximum(n, 1))
    gain -= sum_left
    gain *= gain
    gain *= size_product >= min_product
    gain /= np.maximum(size_product, min_product, out=size_product)
    gain[np.arange(gain.shape[1]) >= n_columns[:, None]] = 0
    column, split_bin = np.divmod(gain.reshape(len(node), -1).argmax(axis=1), NUM_BINS)
    return NodeSplits(
        gain[node, column, split_bin] * n.ravel(),
        column,
        split_bin,
        histograms[:, node, column, split_bin].T,
        histograms[:, node, 0, -1].T,
    )


def hash_child_nodes(names: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Derive child hashes from parent hashes (``names``).

    A hash depends only on the tree's salt and the node's path, so a node samples the same features in any task.
    """
    return murmur_mix64(names + (1 + side).astype(np.uint64))


class TreeBuilder:
    """Builds a batch of trees level by level. ``level`` holds the nodes awaiting a split, or None when there are none.

    Nodes with at most ``max_deferred_rows`` rows are not opened, but left for the caller to finish. ``moves`` routes rows
    from the roots to the current level: per node of each earlier level, its column, split bin and left child index (or -2).
    """

    def __init__(
        self,
        limits: TreeLimits,
        names: np.ndarray | None = None,
        n_features: int = 0,
        max_deferred_rows: int = 0,
    ) -> None:
        roots = np.arange(len(limits.depth))
        self.limits = limits
        self.moves = []
        self._n_inputs = n_features
        self.level = TreeLevel(
            np.zeros(len(roots)), roots, roots, None, names, self._drawn_by(names)
        )
        self._least_cover = np.maximum(2 * limits.leaf_size, max_deferred_rows + 1)
        self._room = np.where(limits.depth > 0, limits.leaves - 1, 0)
        self._owners = [roots]
        self._sums = []
        self._splits = []
        self._first = 0

    def _drawn_by(self, names: np.ndarray | None) -> np.ndarray | None:
        if names is None:
            return None
        sort_keys = murmur_mix64(
            names[:, None] ^ murmur_mix64(np.arange(1, self._n_inputs + 1))
        )
        return sort_keys.argsort(axis=1)[:, : self.limits.inputs.max()].copy()

    def rules(self, batch: slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum leaf sizes and feature counts that :func:`find_best_splits` needs for a batch of open nodes."""
        tree_ids = self.level.tree[batch]
        return self.limits.leaf_size[tree_ids], self.limits.inputs[tree_ids]

    def _taken(self, gain: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Select the open nodes to split. If a tree would exceed its leaf limit, keep its highest-gain splits."""
        should_split = gain > _MIN_GAIN
        over_limit = np.flatnonzero(
            (
                np.bincount(tree_ids[should_split], minlength=len(self._room))
                > self._room
            )[tree_ids]
        )
        if len(over_limit):
            gain = gain[over_limit]
            tree_ids = tree_ids[over_limit]
            should_split[over_limit] &= (
                np.argsort(np.lexsort((-gain, tree_ids)))
                - tree_ids.searchsorted(tree_ids)
                < self._room[tree_ids]
            )
        return np.flatnonzero(should_split)

    def split(
        self, splits: NodeSplits
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Apply the level's splits and open the next level. Return the split nodes, columns and bins, or None if none split."""
        level, self.level, remaining_splits = self.level, None, self._room
        self._sums = self._sums or [splits.whole]
        selected = self._taken(splits.gain, level.tree)
        if not len(selected):
            return None
        (gain, column, split_bin, left_sums, total_sums), parents = (
            values[selected] for values in splits
        ), level.place[selected]
        column = column if level.columns is None else level.columns[selected, column]
        self._splits.append((self._first + parents, column, split_bin, gain))
        self._sums.append(
            np.concatenate([left_sums, total_sums - left_sums], axis=1).reshape(
                2 * len(selected), -1
            )
        )
        self._owners.append(level.tree[selected].repeat(2))
        self._first += len(level.cover)
        remaining_splits -= np.bincount(
            level.tree[selected], minlength=len(remaining_splits)
        )

        cover = self._sums[-1][:, 0]
        tree_ids = self._owners[-1]
        depth = len(self._splits)
        open_nodes = np.flatnonzero(
            ((depth < self.limits.depth) & (remaining_splits > 0))[tree_ids]
            & (cover >= self._least_cover[tree_ids])
        )
        if len(open_nodes):
            self.moves.append(np.full((3, len(level.cover)), [[0], [0], [-2]]))
            self.moves[-1][:, parents] = column, split_bin, np.arange(0, len(cover), 2)
            parent_indices = selected[open_nodes // 2]
            child_hashes = (
                None
                if level.names is None
                else hash_child_nodes(level.names[parent_indices], open_nodes % 2)
            )
            self.level = TreeLevel(
                cover,
                open_nodes,
                tree_ids[open_nodes],
                parent_indices,
                child_hashes,
                self._drawn_by(child_hashes),
            )
        return parents, column, split_bin

    def result(self) -> tuple[Trees, np.ndarray, np.ndarray]:
        """Return the trees (bins as thresholds, gradient sums as values), each node's tree index and all per-node sums."""
        sums = np.concatenate(self._sums).T
        roots = self._owners[0]
        n_nodes = sums.shape[1]
        children = np.arange(n_nodes).repeat(2).reshape(-1, 2)
        feature = np.zeros(n_nodes, int)
        threshold = np.zeros(n_nodes, np.uint8)
        gain = np.zeros(n_nodes)
        if self._splits:
            parents, *split_fields = map(np.concatenate, zip(*self._splits))
            feature[parents], threshold[parents], gain[parents] = split_fields
            children[parents] = np.arange(len(roots), n_nodes).reshape(-1, 2)
        trees = Trees(
            roots,
            len(self._splits),
            children,
            feature,
            threshold,
            sums[0],
            gain,
            sums[1],
        )
        return trees, np.concatenate(self._owners), sums
