"""Uniform random shuffle into equal-sized shards, with one exchange and no global sort (Gustedt 2003).

Rows move from *source* blocks to *cells*, which are contiguous slot ranges within a shard. Under a uniform permutation,
the matrix of row counts from each source to each cell is multivariate hypergeometric. Sampling that matrix, permuting
each source, exchanging the rows and permuting each cell makes every row order equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from morrowcast.runtime import distribute_package, get_task_count
from morrowcast.sources.scratch import ScratchSpace

# A source is a block of at most 2 ** 20 consecutive rows from one partition.
_SOURCE_BITS = 20


def sample_hypergeometric(
    counts: np.ndarray, draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts of ``draws`` items sampled without replacement; exact for any population size.

    NumPy's own sampler is limited to a billion items. Bernoulli sampling selects a uniform subset of roughly the right
    size, and adding or removing a few uniformly chosen items keeps it uniform.
    """
    sampled = rng.binomial(counts, draws / max(counts.sum(), 1))
    shortfall = draws - sampled.sum()
    cumulative_counts = np.cumsum(counts - sampled if shortfall > 0 else sampled)
    categories = cumulative_counts.searchsorted(
        rng.choice(cumulative_counts[-1], abs(shortfall), replace=False), "right"
    )
    return sampled + np.sign(shortfall) * np.bincount(categories, minlength=len(counts))


def sample_allocation_row(
    source: int, source_sizes: np.ndarray, cell_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Return the number of rows that ``source`` sends to each cell.

    The sources are recursively bisected, and a seeded draw splits each cell's capacity between the two halves. Every
    task replays the draws along its own path, so the rows of the matrix are consistent without materializing it.
    """
    low = 0
    high = len(source_sizes)
    capacities = cell_sizes
    while high - low > 1:
        middle = (low + high) // 2
        left = sample_hypergeometric(
            capacities,
            source_sizes[low:middle].sum(),
            np.random.default_rng([seed, low, high]),
        )
        low, high, capacities = (
            (low, middle, left)
            if source < middle
            else (middle, high, capacities - left)
        )
    return capacities


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` in it, overwriting those columns.

    Shard sizes differ by at most one row, with the larger shards first. Column values are never inspected, so nulls,
    duplicates and skewed keys need no special handling. With fewer rows than shards, the last shards are empty. The
    input is materialized once, so a retried task produces the same assignment. The result is deterministic for a given
    seed, input partitioning and number of shuffle partitions. The materialized copy lives as long as ``scratch``, or as
    long as the application if none is given.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = df.sparkSession
    distribute_package(spark)
    wrapped = df.drop("shard", "slot").select(struct("*").alias("row"))
    scratch = scratch or ScratchSpace(spark, "unshuffled")
    numbered = scratch.store(
        wrapped.withColumn("number", monotonically_increasing_id())
    )
    source_counts = (
        numbered.groupBy(shiftright("number", _SOURCE_BITS).alias("source"))
        .count()
        .toArrow()
        .sort_by("source")
    )
    source_ids, source_sizes = (column.to_numpy() for column in source_counts.columns)

    n_rows = int(source_sizes.sum())
    shard_sizes = n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards)
    cells_per_shard = -(-get_task_count(spark) // n_shards)
    slots_per_cell = -(-int(shard_sizes[0]) // cells_per_shard)
    cell_sizes = np.clip(
        shard_sizes[:, None] - np.arange(cells_per_shard) * slots_per_cell,
        0,
        slots_per_cell,
    ).ravel()

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def get_source_cells(source: int) -> np.ndarray:
            cells = np.repeat(
                np.arange(len(cell_sizes)),
                sample_allocation_row(source, source_sizes, cell_sizes, seed),
            )
            return np.random.default_rng([seed, source, source + 1]).permutation(cells)

        for batch in batches:
            blocks, offsets = np.divmod(batch.to_numpy(), 1 << _SOURCE_BITS)
            cell_ids = np.empty(len(batch), np.int32)
            for block in np.unique(blocks):
                cell_ids[blocks == block] = get_source_cells(
                    int(source_ids.searchsorted(block))
                )[offsets[blocks == block]]
            yield pa.array(cell_ids)

    partitioned = numbered.withColumn(
        "cell", arrow_udf(assign_cells, "int")("number")
    ).repartitionById(len(cell_sizes), "cell")
    rank_in_cell = row_number().over(
        Window.partitionBy("cell").orderBy(xxhash64(lit(seed), "number"), "number")
    )
    return partitioned.withColumn("place", rank_in_cell).selectExpr(
        "row.*",
        f"int(cell DIV {cells_per_shard}) AS shard",
        f"cell % {cells_per_shard} * {slots_per_cell}L + place - 1 AS slot",
    )
