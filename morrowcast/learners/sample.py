"""The interface through which learners access training data.

Learners never hold a training set; they ask a sample to sum a function over its blocks. A series is one block inside
a task, while a panel is many blocks distributed across the cluster, so the same learner works for both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count, groupby
from operator import itemgetter
from typing import Protocol, TypeVar

import numpy as np

Sums = TypeVar("Sums", np.ndarray, list)

# Replicas process their rows in chunks of this size, so memory use does not grow with the row count.
RUN_ROWS = 32_768


def add_sums(first: Sums, second: Sums) -> Sums:
    return (
        [add_sums(*pair) for pair in zip(first, second)]
        if isinstance(first, list)
        else first + second
    )


def batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, ending each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size(item)) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


@dataclass(frozen=True)
class Block:
    """A bounded batch of rows, sorted by day unless it is a replica's chunk. Days count from the Unix epoch.

    In a panel, ``number`` identifies the chunk across replicas and ``key`` is a hash of each row's series and day.
    """

    day: np.ndarray
    label: np.ndarray
    x: np.ndarray
    number: int = 0
    key: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.day)

    def __getitem__(self, rows: slice | np.ndarray) -> Block:
        key = None if self.key is None else self.key[rows]
        return Block(self.day[rows], self.label[rows], self.x[rows], self.number, key)

    def between(self, first_day: float, last_day: float) -> Block:
        return self[
            np.searchsorted(self.day, first_day) : np.searchsorted(
                self.day, last_day, "right"
            )
        ]

    def with_x(self, x: np.ndarray) -> Block:
        return replace(self, x=x)

    def followed_by(self, other: Block) -> Block:
        names = ("day", "label", "x", "key")
        return replace(
            self,
            **{
                name: np.concatenate([getattr(self, name), getattr(other, name)])
                for name in names
            },
        )


def split_by_replica(
    blocks: Iterable[Block], n_replicas: int
) -> Iterator[Iterator[Block]]:
    """Split rows sorted by replica and key into numbered chunks per replica, regardless of input block boundaries."""

    def partition_blocks() -> Iterator[tuple[int, Block]]:
        for block in blocks:
            replicas = block.key % n_replicas
            yield from (
                (replica, block[replicas == replica])
                for replica in np.unique(replicas).tolist()
            )

    def rechunk(
        replica_blocks: Iterable[tuple[int, Block]], chunk_ids: Iterator[int]
    ) -> Iterator[Block]:
        buffer = None
        for _, block in replica_blocks:
            buffer = buffer.followed_by(block) if buffer else block
            while len(buffer) > RUN_ROWS:
                yield replace(buffer[:RUN_ROWS], number=next(chunk_ids))
                buffer = buffer[RUN_ROWS:]
        yield replace(buffer, number=next(chunk_ids))

    return (
        rechunk(group, count(replica, n_replicas))
        for replica, group in groupby(partition_blocks(), itemgetter(0))
    )


class Sample(Protocol):
    """Preprocessed training rows. ``shared`` is true if they belong to a panel rather than a single series."""

    days: np.ndarray
    n_rows: int
    n_up: int
    n_inputs: int
    shared: bool

    def total(self, work: Callable[[Block], Sums]) -> Sums:
        """Sum ``work`` over all blocks. ``work`` returns an array or a list of arrays."""

    def over_replicas(
        self,
        n_replicas: int,
        days: tuple[int, int],
        work: Callable[[Iterator[Block]], Sums],
        dtype: type = float,
    ) -> Sums:
        """Sum ``work`` over the replicas. Each receives chunks of its hash partition of the rows within ``days``.

        Inputs are cast to ``dtype``.
        """

    def draw(self, count: int, seed: int) -> np.ndarray:
        """Return the inputs of up to ``count`` randomly sampled rows."""

    def stratified_folds(self, n_folds: int) -> Callable[[Block], np.ndarray]:
        """Return a function mapping a block's rows to folds. Each label's rows are split into ``n_folds`` day ranges."""


class LocalSample:
    """An in-memory sample for a task that already holds all of its rows."""

    def __init__(self, block: Block) -> None:
        self.block = block
        self.days = np.unique(block.day)
        self.n_rows, self.n_inputs = block.x.shape
        self.n_up = int(block.label.sum())
        self.shared = block.key is not None

    def total(self, work: Callable[[Block], Sums]) -> Sums:
        return work(self.block)

    def over_replicas(
        self,
        n_replicas: int,
        days: tuple[int, int],
        work: Callable[[Iterator[Block]], Sums],
        dtype: type = float,
    ) -> Sums:
        rows = self.block.between(*days)
        rows = rows.with_x(rows.x.astype(dtype, copy=False))
        if not self.shared:
            return work(iter([rows]))
        sorted_rows = rows[np.lexsort((rows.key, rows.key % n_replicas))]
        return reduce(add_sums, map(work, split_by_replica([sorted_rows], n_replicas)))

    def draw(self, count: int, seed: int) -> np.ndarray:
        return self.block.x[
            np.random.default_rng(seed).permutation(self.n_rows)[:count]
        ]

    def stratified_folds(self, n_folds: int) -> Callable[[Block], np.ndarray]:
        day_label_idx = 2 * self.days.searchsorted(
            self.block.day
        ) + self.block.label.astype(int)
        return folds_by_day(
            self.days,
            np.bincount(day_label_idx, minlength=2 * len(self.days)).reshape(-1, 2),
            n_folds,
        )


def folds_by_day(
    days: np.ndarray, counts: np.ndarray, n_folds: int
) -> Callable[[Block], np.ndarray]:
    """Implement :meth:`Sample.stratified_folds` from the daily ``counts`` of down and up rows."""
    folds = (
        (counts.cumsum(axis=0) - counts) * n_folds // np.maximum(counts.sum(axis=0), 1)
    )
    return lambda block: folds[days.searchsorted(block.day), block.label.astype(int)]
