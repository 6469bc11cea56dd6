"""Variable-length rows stored in two flat NumPy arrays, matching Arrow's layout for lists and strings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``start, start + 1, ...`` of all runs."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray], dtype: type) -> RaggedArray:
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build an array with one row of UTF-8 bytes per string. Nulls become empty rows."""
        binary = strings.fill_null("").cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return RaggedArray(
            self.values[run_indices(starts, lengths)], lengths_to_offsets(lengths)
        )

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def joined(self, boundaries: np.ndarray) -> RaggedArray:
        """Merge the rows between each pair of consecutive ``boundaries`` into a single row."""
        return RaggedArray(self.values, self.offsets[boundaries])

    def extended(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return a zero-copy view with each row's bytes as one binary value."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
