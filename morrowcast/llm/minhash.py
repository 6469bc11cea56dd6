"""Shingling, one-permutation MinHash signatures, and exact similarity matching within a bounded block of sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from morrowcast.llm.ragged import RaggedArray, lengths_to_offsets, run_indices
from morrowcast.llm.words import (
    deduplicate_per_row,
    hash_ngrams,
    splitmix64_mix,
    hash_words,
)

# Limits on the columns and cells of a block's sketch matrix, and on the pairwise bounds computed per batch.
_SKETCH_COLUMNS = 512
_MAX_SKETCH_CELLS = 1 << 23
_BOUNDS_PER_BATCH = 1 << 20

# Well above the relative rounding error of a float32 sum over the sketch columns.
_BOUND_TOLERANCE = 1e-3


@cache
def _probe_order(bins: int) -> np.ndarray:
    """Return the densification probe table, which holds ``attempt * bins + source_bin`` at ``[source_bin, bin]``.

    Each bin probes itself first, then the other bins in its own pseudorandom order.
    """
    random_keys = splitmix64_mix(
        np.arange(1, bins * bins + 1, dtype=np.uint64)
    ).reshape(bins, bins)
    np.fill_diagonal(random_keys, 0)
    attempts = random_keys.argsort(axis=0).argsort(axis=0)
    return (attempts * bins + np.arange(bins)[:, None]).astype(
        np.min_scalar_type(bins * bins)
    )


def _overlap_bound_sketches(sets: RaggedArray, weights: np.ndarray) -> np.ndarray:
    """Return a short vector per set, such that the dot product of two is an upper bound on their weighted overlap.

    Elements are assigned to columns round-robin, most frequent first, and each cell is the square root of the set's
    weight in that column. Within a column, two sets overlap by at most the smaller weight, which is at most the
    geometric mean of the two.
    """
    frequencies = np.bincount(sets.values, minlength=len(weights))
    width = max(
        min(
            _SKETCH_COLUMNS,
            _MAX_SKETCH_CELLS // len(sets),
            np.count_nonzero(frequencies),
        ),
        1,
    )
    columns = np.argsort(np.argsort(-frequencies)) % width
    cells = np.bincount(
        sets.owners * width + columns[sets.values],
        weights[sets.values],
        len(sets) * width,
    )
    return np.sqrt(cells, dtype=np.float32).reshape(-1, width)


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of ``shingle_words`` consecutive words is at least
    ``percent`` / 100. With the defaults, a pair exactly at the threshold is missed by all ``bands`` bands about once
    in eight million times, and a pair at 0.9 practically never. A lower ``percent`` needs more or shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Sizes must be positive and percent at most 100: {self}")

    def linked(self, overlap, size, other_size):
        """Check the Jaccard threshold in exact integer arithmetic. Accepts NumPy arrays or Spark columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted, distinct shingle hashes. Short texts with any words are padded to one shingle."""
        word_hashes = hash_words(texts)
        lengths = word_hashes.lengths
        offsets = lengths_to_offsets(
            np.where(lengths > 0, np.maximum(lengths, self.shingle_words), 0)
        )
        padded = np.zeros(offsets[-1], np.uint64)
        padded[run_indices(offsets[:-1], lengths)] = word_hashes.values
        return deduplicate_per_row(
            hash_ngrams(RaggedArray(padded, offsets), self.shingle_words)
        )

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute the MinHash signature of each set.

        Uses one-permutation hashing (Li, Owen and Zhang 2012) with optimal densification (Shrivastava 2017). The hash
        range is split into equal bins, each keeping its minimum hash. An empty bin copies the first non-empty bin in
        its probe order, so two sets agree in any given bin with probability equal to their Jaccard similarity.
        """
        bins = self.bands * self.band_rows
        bin_edges = np.array([(i << 64) // bins for i in range(bins)], np.uint64)
        probe_order = _probe_order(bins)
        signatures = np.zeros((len(sets), bins), np.uint64)
        starts = np.empty(bins + 1, np.int64)
        for row, shingles in enumerate(sets):
            if len(shingles):
                starts[:-1], starts[-1] = shingles.searchsorted(bin_edges), len(
                    shingles
                )
                source_bins = probe_order[starts[1:] > starts[:-1]].min(axis=0) % bins
                signatures[row] = shingles[starts[source_bins]]
        return signatures

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Return each set's LSH bucket keys: one signed hash per band of its signature."""
        banded = self.signatures(sets).reshape(len(sets), self.bands, self.band_rows)
        hashes = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            hashes = splitmix64_mix(hashes) + banded[:, :, row]
        return RaggedArray(
            hashes.view(np.int64).ravel(), np.arange(len(sets) + 1) * self.bands
        )

    def _possible_stars(
        self, sets: RaggedArray, weights: np.ndarray, sizes: np.ndarray, n_hubs: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each of the first ``n_hubs`` rows that has candidates, with the later rows that pass the overlap bound."""
        sketches = _overlap_bound_sketches(sets, weights)
        batch_size = 1 + _BOUNDS_PER_BATCH // len(sets)
        required = (
            sizes * (self.percent / (100 + self.percent) * (1 - _BOUND_TOLERANCE))
        ).astype(np.float32)
        for start in range(0, n_hubs, batch_size):
            hubs = slice(start, min(start + batch_size, n_hubs))
            slack = sketches[hubs] @ sketches[start:].T
            slack -= required[start:]
            is_candidate = np.triu(slack >= required[hubs, None], 1)
            for hub in np.flatnonzero(is_candidate.any(axis=1)):
                yield start + hub, start + np.flatnonzero(is_candidate[hub])

    def joining_links(
        self,
        sets: RaggedArray,
        weights: np.ndarray,
        sizes: np.ndarray,
        components: np.ndarray,
    ) -> list[tuple[int, int]]:
        """Return matching row pairs that form a spanning forest over ``components``, so there are fewer pairs than rows.

        Each element of ``sets`` represents ``weights`` shingles. Every row outside the largest component is the hub of
        one star. Elements unique to one row are dropped first, which prunes most rows without a comparison. A matrix
        product then bounds the remaining overlaps, and only pairs that pass this bound are compared exactly.
        """
        _, first_idx, codes, frequencies = np.unique(
            sets.values, return_index=True, return_inverse=True, return_counts=True
        )
        shared = RaggedArray(codes, sets.offsets).keep(frequencies[codes] > 1)
        weights = weights[first_idx]
        max_overlaps = np.diff(
            lengths_to_offsets(weights[shared.values])[shared.offsets]
        )
        rows = np.flatnonzero(self.linked(max_overlaps, sizes, sizes.min()))
        component_ids, counts = np.unique(components[rows], return_counts=True)
        if len(component_ids) < 2:
            return []
        rows = rows[
            np.argsort(
                components[rows] == component_ids[counts.argmax()], kind="stable"
            )
        ]
        shared = shared.take(rows)
        sizes = sizes[rows]
        components = components[rows]
        edges, hub_weights = [], np.zeros_like(weights)
        for hub, spokes in self._possible_stars(
            shared, weights, sizes, len(rows) - counts.max()
        ):
            spokes = spokes[components[spokes] != components[hub]]
            hub_weights[shared[hub]] = weights[shared[hub]]
            spoke_sets = shared.take(spokes)
            overlaps = np.diff(
                lengths_to_offsets(hub_weights[spoke_sets.values])[spoke_sets.offsets]
            )
            hub_weights[shared[hub]] = 0
            for spoke in spokes[self.linked(overlaps, sizes[spokes], sizes[hub])]:
                if components[spoke] != components[hub]:
                    components[components == components[spoke]] = components[hub]
                    edges.append((rows[hub], rows[spoke]))
        return edges
