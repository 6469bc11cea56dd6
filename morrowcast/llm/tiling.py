"""Greedy string tiling with running Karp-Rabin hashes (Wise 1993), for one pair of token sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from morrowcast.llm.ragged import lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class RollingHash:
    """Computes Karp-Rabin hashes for windows of any length from a single prefix sum over the sequence."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(np.full(len(tokens), _HASH_BASE_INVERSE, np.uint64))

    def unmarked(
        self, marked: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the windows that contain no marked token."""
        cumulative_marks = lengths_to_offsets(marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._shifts[starts],
        )


def greedy_string_tiling(
    item: RollingHash, text: RollingHash, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to a length of ``min_match``.

    Each token belongs to at most one tile, and tiles can occur in any order, so reordered passages also match. Ties are
    broken by the earliest position in the item, then in the text. The longest length is found by binary search instead
    of by extending every match, so even a text of one repeated word takes only a few linear scans.
    """
    item_marked = np.zeros(len(item.tokens), bool)
    text_marked = ~np.isin(text.tokens, item.tokens)

    def has_match(length: int) -> bool:
        return np.isin(
            item.unmarked(item_marked, length)[1], text.unmarked(text_marked, length)[1]
        ).any()

    tiles = []
    max_length = min(len(item.tokens), len(text.tokens))
    while max_length >= min_match and has_match(min_match):
        length = max_length if has_match(max_length) else min_match
        while length < max_length:
            middle = (length + max_length + 1) // 2
            length, max_length = (
                (middle, max_length) if has_match(middle) else (length, middle - 1)
            )

        (item_starts, item_hashes), (text_starts, text_hashes) = item.unmarked(
            item_marked, length
        ), text.unmarked(text_marked, length)
        matched = np.isin(item_hashes, text_hashes)
        for item_start, item_hash in zip(
            item_starts[matched].tolist(), item_hashes[matched]
        ):
            item_span = slice(item_start, item_start + length)
            if item_marked[item_span].any():
                continue
            for text_start in text_starts[text_hashes == item_hash]:
                text_span = slice(text_start, text_start + length)
                if not text_marked[text_span].any() and np.array_equal(
                    item.tokens[item_span], text.tokens[text_span]
                ):
                    item_marked[item_span] = text_marked[text_span] = True
                    tiles.append(Tile(item_start, int(text_start), length))
                    break
        max_length = min(length - 1, np.count_nonzero(~item_marked))
    return tiles
