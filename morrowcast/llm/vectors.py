"""Shared utilities for embedding operators: vector validation, deduplication, covariance and tiled execution."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    floor,
    lit,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from morrowcast.llm.frames import map_arrow_partitions
from morrowcast.operators.skew import join_skewed
from morrowcast.runtime import materialize, distribute_package
from morrowcast.sources.scratch import ScratchSpace

# Approximate number of vector components in each block of a tile.
BLOCK_CELLS = 1 << 23

# Maximum number of tasks. With more tiles than this, a task processes several.
_MAX_TASKS = 50_000


@dataclass(frozen=True)
class FixedPoint:
    """Quantises components to integers as ``floor(scale * component) + offset``, computed in double precision."""

    scale: int
    offset: int = 0

    def of(self, vector: Column | str) -> Column:
        return transform(
            vector, lambda value: floor(value.cast("double") * self.scale) + self.offset
        )


def prepare_vectors(df: DataFrame, *extra_cols: str) -> tuple[DataFrame, int]:
    """Select ``vec_id``, ``extra_cols`` and ``embedding`` as ``vector``; return the DataFrame and the vector width.

    A vector with a null or non-finite component becomes null. The others are zero-padded to the maximum length.
    """
    # Spark orders NaN above all numbers, and array_contains returns null if the array has nulls and no match.
    is_finite_expr = "coalesce(array_max(embedding), 0) < double('inf') AND NOT array_contains(embedding, float('-inf'))"
    vectors_df = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        *extra_cols,
        f"IF({is_finite_expr}, embedding, NULL) AS vector",
    )
    width = vectors_df.selectExpr("max(array_size(vector))").first()[0] or 1
    zero_expr = (
        f"cast(0 AS {vectors_df.schema['vector'].dataType.elementType.simpleString()})"
    )
    return (
        vectors_df.withColumn(
            "vector",
            expr(f"vector || array_repeat({zero_expr}, {width} - array_size(vector))"),
        ),
        width,
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one vector per row."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _vector_digest() -> Column:
    return struct(
        *(xxhash64(lit(seed), "vector").alias(f"half_{seed}") for seed in (1, 2))
    ).alias("digest")


def deduplicate_vectors(vectors_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each distinct ``vector`` with its 128-bit ``digest``, its count as ``copies`` and its lowest id as ``node``.

    Duplicates are partially aggregated before the shuffle, so a very frequent vector does not cause skew.
    """
    distinct_df = vectors_df.groupBy("vector").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    return scratch.store(distinct_df.select("*", _vector_digest())).dropna(
        subset="vector"
    )


def join_results_by_digest(
    vectors_df: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row's ``vec_id`` to ``results_df`` on its vector's ``digest``. Skewed keys are salted."""
    digests_df = materialize(vectors_df.select("vec_id", _vector_digest()))
    return join_skewed(digests_df, results_df, ["digest"], "vec_id", how).drop("digest")


def compute_component_sums(df: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Return the total ``weight`` and the weighted sum of the ``vector`` column, which is exact for integers."""
    grouped_components = df.select("weight", posexplode("vector")).groupBy("pos")
    sums = (
        grouped_components.agg(
            expr("sum(weight) AS weight"), expr("sum(weight * col) AS total")
        )
        .toArrow()
        .sort_by("pos")
    )
    return (
        (sums["weight"][0].as_py(), sums["total"].to_numpy())
        if sums.num_rows
        else (0, np.zeros(width, np.int64))
    )


def center_matrix(
    matrix: np.ndarray, total_weight: int, sums: np.ndarray
) -> np.ndarray:
    """Subtract the mean from each row, integer part first, to avoid losing precision with a large common offset."""
    mean_floor, remainder = np.divmod(sums, total_weight)
    return (matrix - mean_floor) - remainder / total_weight


def compute_covariance(
    df: DataFrame, total_weight: int, sums: np.ndarray
) -> np.ndarray:
    """Compute the weighted population covariance of ``vector``, given the output of :func:`compute_component_sums`.

    Each task accumulates a weighted scatter matrix over its batches, and Spark sums these matrices element-wise.
    """
    width = len(sums)

    def compute_scatter_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        scatter = 0.0
        for batch in batches:
            centered = center_matrix(to_matrix(batch["vector"]), total_weight, sums)
            scatter = scatter + (centered.T * batch["weight"].to_numpy()) @ centered
        if np.ndim(scatter):
            yield np.arange(scatter.size), scatter.ravel()

    partial_sums_df = map_arrow_partitions(
        df.select("weight", "vector"), compute_scatter_matrix, "cell long, value double"
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        totals["value"].to_numpy().reshape(width, width) / total_weight
        if total_weight
        else np.zeros((width, width))
    )


def compute_principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvectors as columns, each with its largest-magnitude entry positive."""
    variances, axes = np.linalg.eigh(covariance)
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
    return np.maximum(variances[::-1], 0), np.ascontiguousarray(axes[:, ::-1])


def apply_per_tile(
    df: DataFrame, n_tiles: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each zero-based ``tile``. Tiles are assigned to partitions round-robin."""
    distribute_package(df.sparkSession)
    tiles = df.repartitionById(min(n_tiles, _MAX_TASKS), "tile").groupBy("tile")
    return tiles.applyInArrow(lambda tile: func(tile), schema)
