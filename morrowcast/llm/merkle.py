"""Merkle tree fingerprints for documents: equal roots mean equal texts, and differing subtrees locate the edits.

The leaves are newline-delimited paragraphs. A section ends after a blank line, before a ``#`` heading, and after about
one in eight paragraphs, selected by digest. This content-defined chunking gives sections to texts without markup, and
means that inserting a paragraph affects only its own section. These levels use SHA-256. Below them, short hashes of
sentences and *phrases* (content-defined chunks of about 16 bytes) locate edits more precisely. Chunking and comparison
are vectorized over batches of texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from morrowcast.llm.frames import slice_by_bytes
from morrowcast.llm.ragged import RaggedArray, lengths_to_offsets, run_indices
from morrowcast.llm.words import splitmix64_mix
from morrowcast.runtime import distribute_package

# Batch sizes, in bytes of text and pairs of trees, chosen so that the working arrays fit in the CPU cache.
BYTES_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 128

_PARAGRAPHS_PER_SECTION = 8
_BYTES_PER_PHRASE = 16
_IS_PHRASE_BOUNDARY = (
    splitmix64_mix(np.arange(1, 2**16 + 1, dtype=np.uint64)) % _BYTES_PER_PHRASE == 0
)
_RADIX = 0x9E3779B97F4A7C15
_BREAK, _BLANK, _HEADING = b"\n #"

# Tree levels from top to bottom, as (digest field, child offsets field, digest size in bytes).
_LEVELS = (
    ("sections", "section_edges", 32),
    ("leaves", "leaf_edges", 32),
    ("sentences", "sentence_edges", 8),
    ("phrases", "phrase_edges", 4),
)
_TREE_TYPE = pa.struct(
    [
        ("root", pa.string()),
        *((name, pa.list_(pa.binary())) for name, _, _ in _LEVELS),
        *((edges, pa.list_(pa.int32())) for _, edges, _ in _LEVELS),
    ]
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_EDIT_FIELDS = [
    f"{side}{level}"
    for level in ("", "_sentences", "_phrases")
    for side in ("removed", "added")
]
_COMPARISON_TYPE = pa.struct(
    {
        "equal": pa.bool_(),
        "likeness": pa.float64(),
        **dict.fromkeys(_EDIT_FIELDS, _SPANS_TYPE),
    }
)


class _TreeLevel(NamedTuple):
    """One level of a batch of trees. The children of node i are the half-open range ``edges[i]`` to ``edges[i + 1]``.

    The children of a phrase are code points, including a terminator after each sentence. ``firsts`` holds the offset of
    each tree's first node.
    """

    digests: np.ndarray
    edges: np.ndarray
    firsts: np.ndarray

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.edges[nodes + 1] - self.edges[nodes]
        return run_indices(self.edges[nodes], counts), counts


def _sha256(
    prefix: bytes, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte range. A per-level ``prefix`` provides domain separation, e.g. between paragraphs and sections."""
    buffer = data.tobytes()
    digests = (
        sha256(prefix + buffer[start:end]).digest()
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)


def _polynomial_hashes(
    data: np.ndarray, phrase_starts: np.ndarray, first_phrases: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield polynomial hashes of the sentences and then the phrases, sharing one multiplication per byte."""
    powers = np.cumprod(np.full(len(data), _RADIX, np.uint64))
    sums = np.add.reduceat(powers * data, phrase_starts)
    inverse_powers = powers[::-1][phrase_starts] * np.uint64(
        pow(_RADIX, -len(data), 2**64)
    )
    lengths = np.diff(phrase_starts, append=len(data)).astype(np.uint64)
    yield splitmix64_mix(
        np.add.reduceat(sums, first_phrases) * inverse_powers[first_phrases]
        + np.add.reduceat(lengths, first_phrases)
    )
    yield splitmix64_mix(sums * inverse_powers + lengths).astype(np.uint32)


def _find_unmatched(old: np.ndarray, new: np.ndarray) -> list[np.ndarray]:
    """Return a mask of the unmatched keys on each side. Keys are matched one-to-one, earliest occurrence first."""
    if not len(old) or not len(new):
        return [np.ones(len(old), bool), np.ones(len(new), bool)]
    keys = np.concatenate([old, new])
    # Pack each key's index into its low bits so that a plain sort is stable.
    index_bits = np.uint64(len(keys).bit_length())
    keys, order = np.divmod(
        np.sort(keys << index_bits | np.arange(len(keys), dtype=np.uint64)),
        np.uint64(1) << index_bits,
    )
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    n_new = np.add.reduceat(order >= len(old), starts, dtype=np.int64)
    n_old = np.diff(starts, append=len(keys)) - n_new
    n_matched = np.minimum(n_old, n_new)
    is_unmatched = np.ones(len(keys), bool)
    shared = np.flatnonzero(n_matched)
    is_unmatched[
        order[
            run_indices(
                np.r_[starts[shared], starts[shared] + n_old[shared]],
                np.tile(n_matched[shared], 2),
            )
        ]
    ] = False
    return np.split(is_unmatched, [len(old)])


class MerkleForest(NamedTuple):
    """Merkle trees for a batch of texts: the root hashes, and the levels from sections down to phrases."""

    roots: pa.Array
    levels: Sequence[_TreeLevel]

    @classmethod
    def of_texts(cls, texts: pa.Array) -> MerkleForest:
        terminated = RaggedArray.of_bytes(
            pc.binary_join_element_wise(texts.fill_null("").cast(pa.string()), "", "\n")
        )
        data, line_offsets = (
            terminated.values,
            np.r_[0, np.flatnonzero(terminated.values == _BREAK) + 1],
        )
        leaves = _sha256(b"\0", data, line_offsets[:-1], line_offsets[1:] - 1)
        first_leaves = line_offsets.searchsorted(terminated.offsets)
        is_section_end = (leaves[:, 0] % _PARAGRAPHS_PER_SECTION == 0) | (
            np.maximum.reduceat(data, line_offsets[:-1]) <= _BLANK
        )
        is_section_end[:-1] |= data[line_offsets[1:-1]] == _HEADING
        section_edges = np.union1d(np.flatnonzero(is_section_end) + 1, first_leaves)
        sections = _sha256(
            b"\1", leaves, 32 * section_edges[:-1], 32 * section_edges[1:]
        )
        tree_offsets = section_edges.searchsorted(first_leaves)
        roots = _sha256(b"\2", sections, 32 * tree_offsets[:-1], 32 * tree_offsets[1:])

        # A space after a period, question mark or exclamation mark also ends a sentence.
        data, after_punctuation = (
            data.copy(),
            np.flatnonzero((data == ord(".")) | (data == ord("?")) | (data == ord("!")))
            + 1,
        )
        data[after_punctuation[data[after_punctuation] == _BLANK]] = _BREAK
        sentence_offsets = np.r_[0, np.flatnonzero(data == _BREAK) + 1]
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        is_phrase_start = np.r_[
            True,
            _IS_PHRASE_BOUNDARY.take(np.roll(data, 1).astype(np.uint16) << 8 | data),
        ]
        (
            is_phrase_start[continuation_bytes],
            is_phrase_start[sentence_offsets[1:] - 1],
            is_phrase_start[sentence_offsets],
        ) = (False, False, True)
        phrase_offsets = np.flatnonzero(is_phrase_start)
        sentence_edges = phrase_offsets.searchsorted(sentence_offsets)
        code_point_offsets = phrase_offsets - continuation_bytes.searchsorted(
            phrase_offsets
        )
        short_digests = (
            hashes[:, None].view(np.uint8)
            for hashes in _polynomial_hashes(
                data, phrase_offsets[:-1], sentence_edges[:-1]
            )
        )

        levels = []
        all_edges = (
            section_edges,
            sentence_offsets.searchsorted(line_offsets),
            sentence_edges,
            code_point_offsets,
        )
        for digests, edges in zip((sections, leaves, *short_digests), all_edges):
            levels.append(_TreeLevel(digests, edges, tree_offsets))
            tree_offsets = edges[tree_offsets]
        return cls(pa.array([root.tobytes().hex() for root in roots]), levels)

    @classmethod
    def of_column(cls, trees: pa.StructArray) -> MerkleForest:
        """Deserialize the output of :meth:`to_column`. A null tree has no nodes."""
        fields = dict(zip(trees.type.names, trees.flatten()))
        levels = []
        for name, edges_name, digest_size in _LEVELS:
            edges = RaggedArray.of_lists(fields[edges_name])
            node_counts = pc.list_value_length(fields[name]).fill_null(0)
            child_counts = np.delete(
                np.diff(edges.values, prepend=0), edges.offsets[:-1][edges.lengths > 0]
            )
            digests = RaggedArray.of_bytes(fields[name].flatten()).values.reshape(
                -1, digest_size
            )
            levels.append(
                _TreeLevel(
                    digests,
                    lengths_to_offsets(child_counts),
                    lengths_to_offsets(node_counts.to_numpy()),
                )
            )
        return cls(fields["root"], levels)

    def to_column(self) -> pa.StructArray:
        """Serialize to one struct per tree, with child offsets relative to the start of that tree."""
        digests, edges = [], []
        for level in self.levels:
            node_digests = RaggedArray(
                level.digests.ravel(),
                np.arange(len(level.digests) + 1) * level.digests.shape[1],
            )
            digests.append(
                RaggedArray(
                    node_digests.to_binary().cast(pa.binary()), level.firsts
                ).to_lists()
            )
            counts = np.diff(level.firsts) + 1
            starts = level.firsts[:-1]
            relative_edges = level.edges[run_indices(starts, counts)] - level.edges[
                starts
            ].repeat(counts)
            edges.append(
                RaggedArray(
                    relative_edges.astype(np.int32), lengths_to_offsets(counts)
                ).to_lists()
            )
        return pa.StructArray.from_arrays(
            [self.roots, *digests, *edges], fields=list(_TREE_TYPE)
        )


class MerkleDiff:
    """Pairwise diff between the trees at ``old_rows`` in one forest and those at ``new_rows`` in another.

    Traverses the trees level by level, descending only into nodes that have no match in the other tree.
    """

    def __init__(
        self,
        old: MerkleForest,
        old_rows: np.ndarray,
        new: MerkleForest,
        new_rows: np.ndarray,
    ) -> None:
        self._sides = (old, old_rows), (new, new_rows)
        self._n_pairs, self._lonely, frontier = len(old_rows), [], []
        for forest, rows in self._sides:
            tree_offsets = forest.levels[0].firsts
            counts = tree_offsets[rows + 1] - tree_offsets[rows]
            frontier.append(
                (
                    run_indices(tree_offsets[rows], counts),
                    np.arange(len(rows)).repeat(counts),
                )
            )
        salts = splitmix64_mix(np.arange(1, self._n_pairs + 1, dtype=np.uint64))
        for levels, next_levels in pairwise([*zip(old.levels, new.levels), None]):
            keys = (
                _leading_bits(level.digests)[nodes] + salts[pair_ids]
                for level, (nodes, pair_ids) in zip(levels, frontier)
            )
            self._lonely.append(
                [
                    (nodes[mask], pair_ids[mask])
                    for (nodes, pair_ids), mask in zip(frontier, _find_unmatched(*keys))
                ]
            )
            if next_levels:
                expanded = (
                    (*level.children(nodes), pair_ids)
                    for level, (nodes, pair_ids) in zip(levels, self._lonely[-1])
                )
                frontier = [
                    (children, pair_ids.repeat(counts))
                    for children, counts, pair_ids in expanded
                ]

    def likeness(self) -> np.ndarray:
        """Return each pair's similarity: the fraction of code points in both texts that belong to matched phrases."""
        changed = total = 0
        for (forest, rows), (nodes, pair_ids) in zip(self._sides, self._lonely[-1]):
            _, edges, tree_offsets = forest.levels[-1]
            changed += np.bincount(
                pair_ids, edges[nodes + 1] - edges[nodes], self._n_pairs
            ).astype(float)
            total += edges[tree_offsets[rows + 1]] - edges[tree_offsets[rows]]
        return 1 - changed / total

    def spans(self) -> Iterator[pa.Array]:
        """Yield merged code point spans of unmatched nodes, old text then new, for each level from paragraphs down."""
        for depth in range(1, len(_LEVELS)):
            for (forest, rows), (nodes, pair_ids) in zip(
                self._sides, self._lonely[depth]
            ):
                is_span_start = (np.diff(nodes, prepend=-2) != 1) | (
                    np.diff(pair_ids, prepend=-1) != 0
                )
                tree_starts = forest.levels[depth].firsts[rows[pair_ids[is_span_start]]]
                bounds = np.stack(
                    [
                        tree_starts,
                        nodes[is_span_start],
                        nodes[np.roll(is_span_start, -1)] + 1,
                    ]
                )
                for level in forest.levels[depth:]:
                    bounds = level.edges[bounds]
                spans = pa.StructArray.from_arrays(
                    [*(bounds[1:] - bounds[0] - [[0], [1]])], ["start", "end"]
                )
                yield RaggedArray(
                    spans,
                    pair_ids[is_span_start].searchsorted(np.arange(self._n_pairs + 1)),
                ).to_lists().cast(_SPANS_TYPE)


def _leading_bits(digests: np.ndarray) -> np.ndarray:
    return digests.view(f"u{min(digests.shape[1], 8)}")[:, 0]


def _build_trees_batched(texts: pa.Array) -> pa.Array:
    batches = slice_by_bytes(pa.record_batch({"text": texts}), BYTES_PER_BATCH)
    return pa.concat_arrays(
        [
            pa.array([], _TREE_TYPE),
            *(MerkleForest.of_texts(batch["text"]).to_column() for batch in batches),
        ]
    )


def _compare_batch(old: pa.Array, new: pa.Array) -> pa.Array:
    old_forest = MerkleForest.of_column(old)
    new_forest = MerkleForest.of_column(new)
    rows = np.arange(len(old))
    diff = MerkleDiff(old_forest, rows, new_forest, rows)
    is_equal = pc.equal(old_forest.roots, new_forest.roots)
    fields = [is_equal, pa.array(diff.likeness()), *diff.spans()]
    return pa.StructArray.from_arrays(
        fields, fields=list(_COMPARISON_TYPE), mask=is_equal.is_null()
    )


def _compare_trees_batched(old: pa.Array, new: pa.Array) -> pa.Array:
    batches = (
        slice(start, start + _PAIRS_PER_BATCH)
        for start in range(0, len(old), _PAIRS_PER_BATCH)
    )
    return pa.concat_arrays(
        [
            pa.array([], _COMPARISON_TYPE),
            *(_compare_batch(old[batch], new[batch]) for batch in batches),
        ]
    )


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of each text, without truncation. The ``root`` field is the hex-encoded fingerprint.

    Stored trees can be compared with later versions without the original texts. Null texts are treated as empty, and
    empty input returns an empty result.
    """
    distribute_package(SparkSession.active())
    return arrow_udf(_build_trees_batched, from_arrow_type(_TREE_TYPE))(text)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees, returning a struct of ``equal``, ``likeness`` and the edit spans, or null if either tree is null.

    ``removed`` and ``added`` are the code point spans of unmatched paragraphs in the old and new text, respectively.
    The ``_sentences`` and ``_phrases`` fields give finer-grained spans. ``likeness`` is the fraction of both texts
    outside the phrase spans, from 0 to 1. Content that only moved leaves it at 1 even though the roots differ. Repeated
    content needs a separate match for each occurrence.
    """
    distribute_package(SparkSession.active())
    return arrow_udf(_compare_trees_batched, from_arrow_type(_COMPARISON_TYPE))(
        old, new
    )
