"""Partial histograms over one block of training rows: counts and gradient sums per node, feature and bin.

Gradients are quantized to multiples of 2 ** -14, so the sums are exact, and every random draw is a hash of the row.
The sums, and therefore the trees, are bit-identical however the rows are partitioned into blocks.
"""

from __future__ import annotations

import math

import numpy as np

from morrowcast.learners.linear import sigmoid
from morrowcast.learners.sample import Block
from morrowcast.learners.trees import take_unchecked

NUM_BINS = 32
MAX_BLOCK_ROWS = 1 << 18

_GRADIENT_SCALE = 2.0**14
_CELLS_PER_BATCH = 1 << 13

# Added to every gradient, so that a single sum packs a block's row count (high bits) and gradient total (low bits).
_PACKED_COUNT_UNIT = 4.0 * MAX_BLOCK_ROWS

# Multiplying by this matrix computes prefix sums three times as fast as `cumsum`.
_PREFIX_SUM_MATRIX = np.triu(np.ones((NUM_BINS, NUM_BINS)))

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


def murmur_mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the constants of MurmurHash3's finaliser."""
    values = values.astype(np.uint64)
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> 33)) * np.uint64(multiplier)
    return values ^ (values >> 33)


def bin_edges(z: np.ndarray) -> np.ndarray:
    """Compute quantile bin edges. Feature j falls in bin b or lower if it is at most ``edges[b, j]``."""
    return np.quantile(z, np.arange(1, NUM_BINS) / NUM_BINS, axis=0, method="lower")


def _quantize_gradients(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _GRADIENT_SCALE) / _GRADIENT_SCALE


def uniform_draws(keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return a deterministic uniform value in [0, 1) for each salt and row key."""
    return (murmur_mix64(keys ^ salts[:, None]) >> 11) / 2.0**53


def log_loss_derivatives(
    label: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's negative log loss gradient, packed with its count, and its Hessian."""
    proba = sigmoid(log_odds)
    return _quantize_gradients(label - proba) + _PACKED_COUNT_UNIT, _quantize_gradients(
        proba * (1 - proba)
    )


def sum_log_loss_derivatives(
    n_down: int, n_up: int, log_odds: float
) -> tuple[float, float]:
    """Sum :func:`log_loss_derivatives`, without the packed count, over rows that all have the same log-odds."""
    proba = 1 / (1 + math.exp(-max(log_odds, -700)))
    gradient = n_up * round((1 - proba) * _GRADIENT_SCALE) - n_down * round(
        proba * _GRADIENT_SCALE
    )
    return (
        gradient / _GRADIENT_SCALE,
        (n_down + n_up)
        * round(proba * (1 - proba) * _GRADIENT_SCALE)
        / _GRADIENT_SCALE,
    )


def unpack_gradient_sums(packed: np.ndarray) -> np.ndarray:
    """Unpack a block's packed sums into counts and gradient sums."""
    sums = np.empty((2, *packed.shape))
    np.rint(np.multiply(packed, 1 / _PACKED_COUNT_UNIT, out=sums[0]), out=sums[0])
    np.subtract(
        packed, np.multiply(sums[0], _PACKED_COUNT_UNIT, out=sums[1]), out=sums[1]
    )
    return sums


def cumulative_histograms(
    bins: np.ndarray, node_ids: np.ndarray, weights: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Sum ``weights`` per node and feature, cumulatively over bins. ``bins`` has shape (features, entries)."""
    histograms = np.empty((n_nodes, len(bins), NUM_BINS))
    batch_size = min(1 + _CELLS_PER_BATCH // (1 + len(node_ids)), len(bins))
    index_dtype = np.min_scalar_type(batch_size * n_nodes * NUM_BINS)
    cell_offsets = (
        node_ids.astype(index_dtype)
        + np.arange(0, batch_size * n_nodes, n_nodes, index_dtype)[:, None]
    ) * NUM_BINS
    weights = (
        weights[None].repeat(batch_size, axis=0).ravel() if batch_size > 1 else weights
    )
    for start in range(0, len(bins), batch_size):
        cells = cell_offsets[: len(bins) - start] + bins[start : start + batch_size]
        bin_sums = np.bincount(
            cells.ravel(), weights[: cells.size], len(cells) * n_nodes * NUM_BINS
        )
        np.matmul(
            bin_sums.reshape(-1, n_nodes, NUM_BINS),
            _PREFIX_SUM_MATRIX,
            out=histograms[:, start : start + batch_size].swapaxes(0, 1),
        )
    return histograms


class BinnedRows:
    """A block's binned rows and their node assignments in a batch of forest trees. An *entry* is a (row, tree) pair."""

    def __init__(
        self, bins: np.ndarray, label: np.ndarray, key: np.ndarray | None = None
    ) -> None:
        self.bins, self.label, self.key = bins, label, key
        self._node = self._row = self._weight = None

    @classmethod
    def of(cls, block: Block, edges: np.ndarray) -> BinnedRows:
        if len(block) > MAX_BLOCK_ROWS:
            raise ValueError(f"A block may hold {MAX_BLOCK_ROWS} rows at most")
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges.T, block.x.T)]
        ).astype(np.uint8)
        key = murmur_mix64(
            bins @ murmur_mix64(np.arange(1, edges.shape[1] + 1))
            + block.day.astype(np.uint64)
        )
        return cls(bins, block.label.astype(np.uint8), key)

    @property
    def n_inputs(self) -> int:
        return self.bins.shape[1]

    def bootstrap(self, salts: np.ndarray) -> np.ndarray:
        """Return each row's Poisson bootstrap count for the tree of each salt."""
        return _POISSON_CDF.searchsorted(uniform_draws(self.key, salts))

    def plant(
        self, node_ids: np.ndarray, row_ids: np.ndarray, counts: np.ndarray | int = 1
    ) -> None:
        """Initialise forest trees or subtrees with the given entries, weighted by ``counts``."""
        self._node, self._row, self._weight = (
            node_ids,
            row_ids,
            (self.label.take(row_ids) + _PACKED_COUNT_UNIT) * counts,
        )

    def plant_bagged(self, salts: np.ndarray) -> None:
        """Initialise one tree per salt with its bootstrap sample."""
        counts = self.bootstrap(salts)
        in_bag = np.flatnonzero(counts > 0)
        tree_ids = in_bag // len(self.label)
        self.plant(
            tree_ids,
            in_bag - tree_ids * len(self.label),
            take_unchecked(counts, in_bag),
        )

    def descend(
        self, column: np.ndarray, split_bin: np.ndarray, left_child: np.ndarray
    ) -> None:
        """Route each node's entries to its children, dropping those of unsplit nodes (``left_child`` is -2)."""
        goes_right = take_unchecked(
            self.bins, self._row * self.n_inputs + take_unchecked(column, self._node)
        ) > take_unchecked(split_bin, self._node)
        node_ids = take_unchecked(left_child, self._node) + goes_right
        active = np.flatnonzero(node_ids >= 0)
        self._node, self._row, self._weight = (
            take_unchecked(values, active)
            for values in (node_ids, self._row, self._weight)
        )

    def histograms(
        self, level_size: int, nodes: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Return cumulative count and gradient histograms for the given ``nodes`` of the level and their ``columns``."""
        node_slots = np.full(level_size, -1)
        node_slots[nodes] = np.arange(len(nodes))
        entry_slots, row_ids, weights = (
            take_unchecked(node_slots, self._node),
            self._row,
            self._weight,
        )
        if len(nodes) < level_size:
            selected = np.flatnonzero(entry_slots >= 0)
            entry_slots, row_ids, weights = (
                take_unchecked(values, selected)
                for values in (entry_slots, row_ids, weights)
            )
        row_offsets = row_ids * self.n_inputs
        bins = np.stack(
            [
                take_unchecked(
                    self.bins, row_offsets + take_unchecked(column, entry_slots)
                )
                for column in columns.T
            ]
        )
        return unpack_gradient_sums(
            cumulative_histograms(bins, entry_slots, weights, len(nodes))
        )
