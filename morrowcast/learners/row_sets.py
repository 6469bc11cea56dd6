"""Row bitsets for growing many boosted trees at once, each on its own sample or a shared one.

Each node stores its rows as a bitset, so a split partitions 64 rows per operation. Bitsets are expanded to row indices
only for aggregation: at the root, in the smaller of two children, and once per leaf. An *entry* is one row in one fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from morrowcast.learners.growth import NodeSplits, TreeBuilder, find_best_splits
from morrowcast.learners.histograms import (
    NUM_BINS,
    BinnedRows,
    log_loss_derivatives,
    cumulative_histograms,
    uniform_draws,
    unpack_gradient_sums,
)
from morrowcast.learners.trees import take_unchecked

# Approximate batch sizes for histogram building, split search and leaf updates, so that arrays stay in the CPU cache.
_ENTRIES_PER_BATCH = 1 << 15
_NODES_COUNTED = 128
_NODES_SEARCHED = 48
_LEAVES_SETTLED = 512


def _batch_node_slices(sizes: np.ndarray, max_nodes: int) -> list[slice]:
    """Split nodes into consecutive batches of up to ``max_nodes``, or fewer where their ``sizes`` are large."""
    batch_ids = (sizes + _ENTRIES_PER_BATCH // max_nodes).cumsum() // _ENTRIES_PER_BATCH
    starts = (
        (np.flatnonzero(batch_ids[1:] != batch_ids[:-1]) + 1).tolist()
        if batch_ids[-1]
        else []
    )
    return [slice(*bounds) for bounds in pairwise([0, *starts, len(sizes)])]


class BoostingRows:
    """Training rows and current ``log_odds`` for a group of boosting fits. ``samples`` holds one sample per fit."""

    def __init__(
        self, samples: Sequence[BinnedRows], log_odds: Sequence[float]
    ) -> None:
        distinct = sorted(dict.fromkeys(samples), key=attrgetter("n_inputs"))
        sample_index = {rows: idx for idx, rows in enumerate(distinct)}
        sizes = np.array([len(rows.label) for rows in distinct])
        self._sample = np.array([sample_index[rows] for rows in samples])
        self._n_bits = -(-int(max(sizes)) // 64) * 64
        fit_sizes = sizes[self._sample]
        self._first_row = (sizes.cumsum() - sizes)[self._sample]
        self._first_entry = fit_sizes.cumsum() - fit_sizes
        self._label = np.concatenate([rows.label for rows in samples])
        self._log_odds = np.repeat(log_odds, fit_sizes)
        self._gradient, self._curvature = np.empty((2, len(self._label)))
        self._key = np.concatenate([rows.key for rows in distinct])
        self._draws = np.zeros(len(self._key) + self._n_bits)
        self._draws_from = sliding_window_view(self._draws, self._n_bits)

        self.n_inputs = distinct[-1].n_inputs
        self.by_width = {
            width: np.pad(
                np.vstack([rows.bins for rows in group]),
                [(0, 0), (0, self.n_inputs - width)],
            ).T.copy()
            for width, group in groupby(distinct, attrgetter("n_inputs"))
        }
        self._order = np.searchsorted(
            list(self.by_width), [rows.n_inputs for rows in samples]
        )
        cumulative_bitsets = np.zeros(
            (len(distinct), self.n_inputs, NUM_BINS, self._n_bits // 8), np.uint8
        )
        for sample_bitsets, rows in zip(cumulative_bitsets, distinct):
            for bitsets, bins in zip(sample_bitsets, rows.bins.T.copy()):
                bitsets[:, : -(-len(bins) // 8)] = np.packbits(
                    bins <= np.arange(NUM_BINS, dtype=np.uint8)[:, None], axis=1
                )
        self._at_most = cumulative_bitsets.view(np.uint64)

    def plant(
        self,
        fits: np.ndarray,
        salt: np.ndarray,
        subsample_rates: np.ndarray,
        column_orders: np.ndarray,
    ) -> None:
        """Start a tree for each of the ``fits`` on a row subsample. ``column_orders`` has one order per input width."""
        self._draws[: len(self._key)] = uniform_draws(self._key, salt)[0]
        self._drawn = np.packbits(
            self._draws_from[self._first_row[fits]] < subsample_rates[:, None], axis=1
        ).view(np.uint64)
        self._fits, self._tree, self.columns = (
            fits,
            np.arange(len(fits)),
            column_orders[self._order[fits]],
        )
        self._levels = [self._at_most[self._sample[fits], 0, -1]]
        self._offered = np.hstack(
            [bins[order] for bins, order in zip(self.by_width.values(), column_orders)]
        )
        self._curvature.fill(0)

    def descend(
        self, parents: np.ndarray, column: np.ndarray, split_bin: np.ndarray
    ) -> None:
        """Advance to the next level by partitioning the rows of ``parents`` between their children."""
        tree = self._tree[parents]
        parent_bitsets = self._levels[-1][parents]
        left_bitsets = (
            parent_bitsets
            & self._at_most[
                self._sample[self._fits[tree]], self.columns[tree, column], split_bin
            ]
        )
        self._levels.append(
            np.concatenate(
                [left_bitsets, parent_bitsets ^ left_bitsets], axis=1
            ).reshape(2 * len(parents), -1)
        )
        self._tree = tree.repeat(2)

    def _members(
        self, bitsets: np.ndarray, sizes: np.ndarray, *offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Expand the bitsets to concatenated member indices, once for each array of per-bitset ``offsets``."""
        (positions,) = np.unpackbits(bitsets.view(np.uint8)).view(bool).nonzero()
        starts = np.arange(0, len(bitsets) * self._n_bits, self._n_bits)
        return [positions + (offset - starts).repeat(sizes) for offset in offsets]

    def _counted(
        self, nodes: np.ndarray, n_columns: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield batches of ``nodes`` with packed cumulative histograms over their trees' first ``n_columns``."""
        tree = self._tree[nodes]
        bitsets = self._levels[-1][nodes] & self._drawn[tree]
        fit = self._fits[tree]
        sizes = np.bitwise_count(bitsets).sum(axis=1, dtype=int)
        for batch in _batch_node_slices(sizes, _NODES_COUNTED):
            offsets = self._first_row[fit[batch]], self._first_entry[fit[batch]]
            row_idx, entry_idx = self._members(bitsets[batch], sizes[batch], *offsets)
            if len(self._levels) == 1:
                gradient, self._curvature[entry_idx] = log_loss_derivatives(
                    take_unchecked(self._label, entry_idx),
                    take_unchecked(self._log_odds, entry_idx),
                )
                self._gradient[entry_idx] = gradient
            else:
                gradient = take_unchecked(self._gradient, entry_idx)
            bins = take_unchecked(
                self._offered[: n_columns[tree[batch]].max()], row_idx, axis=1
            )
            n_nodes = len(sizes[batch])
            yield batch, cumulative_histograms(
                bins, np.arange(n_nodes).repeat(sizes[batch]), gradient, n_nodes
            )

    def cuts(self, builder: TreeBuilder) -> NodeSplits:
        """Find the best splits for the current level.

        Uses histogram subtraction: only the smaller child's histogram is built, and its sibling's is the parent's
        minus that.
        """
        level, splits = builder.level, []
        (smaller_nodes, slot), (leaf_size, n_columns) = (
            level.smaller_siblings(),
            builder.rules(),
        )
        level_hists = np.zeros((len(slot), len(self._offered), NUM_BINS))
        is_larger = smaller_nodes[slot] != level.place
        for batch, batch_hists in self._counted(smaller_nodes, builder.limits.inputs):
            (first, end), width = (
                slot.searchsorted([batch.start, batch.stop]).tolist(),
                batch_hists.shape[1],
            )
            step = -(-(end - first) // -(-(end - first) // _NODES_SEARCHED))
            for start in range(first, end, step):
                nodes = slice(start, min(start + step, end))
                node_hists = batch_hists[slot[nodes] - batch.start]
                larger_idx = np.flatnonzero(is_larger[nodes])
                if len(larger_idx):
                    node_hists[larger_idx] = (
                        self._above[level.parent[start + larger_idx], :width]
                        - node_hists[larger_idx]
                    )
                level_hists[nodes, :width] = node_hists
                splits.append(
                    find_best_splits(
                        unpack_gradient_sums(node_hists),
                        leaf_size[nodes],
                        n_columns[nodes],
                    )
                )
        self._above = level_hists
        return NodeSplits.joined(splits)

    def settle(
        self,
        leaves: np.ndarray,
        tree: np.ndarray,
        leaf_value_fn: Callable[..., np.ndarray],
    ) -> np.ndarray:
        """Add each leaf's ``leaf_value_fn(nodes, hessian)`` to the log-odds of its rows.

        Returns the Hessian sum per node, which is 0 for internal nodes.
        """
        bitsets = np.concatenate(self._levels)
        entry_offsets = self._first_entry[self._fits[tree]]
        hessian = np.zeros(len(bitsets))
        bitsets = bitsets[leaves]
        sizes = np.bitwise_count(bitsets).sum(axis=1, dtype=int)
        for batch in _batch_node_slices(sizes, _LEAVES_SETTLED):
            nodes, counts = leaves[batch], sizes[batch]
            (entry_idx,) = self._members(bitsets[batch], counts, entry_offsets[batch])
            hessian[nodes] = np.add.reduceat(
                take_unchecked(self._curvature, entry_idx), counts.cumsum() - counts
            )
            self._log_odds[entry_idx] = take_unchecked(
                self._log_odds, entry_idx
            ) + leaf_value_fn(nodes, hessian[nodes]).repeat(counts)
        return hessian
