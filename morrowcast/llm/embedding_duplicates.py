"""Exact near-duplicate detection for embeddings, using tiled cosine comparison in the PCA basis.

Rotation preserves cosine similarity, and the principal axes concentrate most of the variance in the leading dimensions.
After any number of dimensions, the remainder of an inner product is bounded by the product of the two suffix norms. The
comparison therefore accumulates the leading dimensions first and prunes once this bound falls below the threshold.

Identical vectors are deduplicated first. The distinct vectors are range-partitioned into blocks along the first axis,
and each pair of blocks forms a tile unless their distance on that axis rules out a match. A tile returns a match count
and at most one edge per vector, never the full list of matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, inline_outer

from morrowcast.llm import vectors
from morrowcast.llm.components import connected_components, union_roots
from morrowcast.llm.frames import map_arrow_batches
from morrowcast.llm.ragged import RaggedArray, lengths_to_offsets, run_indices
from morrowcast.operators.groups import to_list_array
from morrowcast.sources.scratch import ScratchSpace

# Sized so that the matrix of upper bounds fits in the CPU cache.
_ROWS_PER_BATCH = 256
_COLUMNS_PER_BATCH = 1024

# The first checkpoint is where the expected squared distance of two random vectors is this multiple of the match limit.
_FIRST_CHECKPOINT_MARGIN = 4


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, keeping its squares in range without losing precision."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix.astype(float), -exponents)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


@dataclass(frozen=True)
class CosineMatcher:
    """Finds vector pairs with a cosine similarity of at least ``threshold``.

    Vectors are projected onto the orthonormal ``axes``, and the upper bound is tested at each checkpoint in ``stops``.
    """

    threshold: float
    axes: np.ndarray
    stops: tuple[int, ...]

    @classmethod
    def along(cls, covariance: np.ndarray, threshold: float) -> CosineMatcher:
        """Build a matcher for unit vectors with this covariance. Each later checkpoint doubles the dimensions used."""
        variances, axes = vectors.compute_principal_axes(covariance)
        first_checkpoint = 1 + int(
            np.cumsum(variances).searchsorted(
                _FIRST_CHECKPOINT_MARGIN * (1 - threshold)
            )
        )
        checkpoints = {
            min(first_checkpoint << doublings, len(axes))
            for doublings in range(len(axes).bit_length() + 1)
        }
        return cls(threshold, axes, tuple(sorted(checkpoints)))

    @property
    def slack(self) -> float:
        """Tolerance that exceeds the rounding error of any float32 bound."""
        return 4 * (len(self.axes) + 16) * float(np.finfo(np.float32).eps)

    @property
    def reach(self) -> float:
        """Maximum distance between matching unit vectors along a single axis."""
        return math.sqrt(2 * (1 - self.threshold + self.slack))

    def stages(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Split the rotated vectors at each checkpoint, appending the suffix norm to each segment as a last column."""
        rotated = (_normalize_rows(matrix) @ self.axes).astype(np.float32)
        spans = pairwise((0, *self.stops))
        return [
            np.column_stack([rotated[:, a:b], np.linalg.norm(rotated[:, b:], axis=1)])
            for a, b in spans
        ]

    def links(
        self, matrix: np.ndarray, stages: list[np.ndarray], rows: slice, columns: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows and columns that pass every checkpoint, and their match mask. Each pair is counted once."""
        cutoff = self.threshold - self.slack
        upper_bound = stages[0][rows] @ stages[0][columns].T
        rows = np.arange(rows.start, rows.stop)
        columns = np.arange(columns.start, columns.stop)
        if rows[-1] >= columns[0]:
            upper_bound[rows[:, None] >= columns] = -np.inf
        for stage, next_stage in pairwise([*stages, None]):
            is_candidate = upper_bound.max(axis=1, initial=-np.inf) >= cutoff
            rows = rows[is_candidate]
            upper_bound = upper_bound[is_candidate]
            is_candidate = upper_bound.max(axis=0, initial=-np.inf) >= cutoff
            columns = columns[is_candidate]
            upper_bound = upper_bound[:, is_candidate]
            if next_stage is None or not upper_bound.size:
                break
            upper_bound += next_stage[rows] @ next_stage[columns].T - np.outer(
                stage[rows, -1], stage[columns, -1]
            )
        is_match = upper_bound >= cutoff
        borderline = is_match & (upper_bound < self.threshold + self.slack)
        for row in np.flatnonzero(borderline.any(axis=1)):
            is_match[row, borderline[row]] = (
                _cosine_similarities(
                    matrix[rows[[row]]], matrix[columns[borderline[row]]]
                )
                >= self.threshold
            )
        return rows, columns, is_match

    def _patches(
        self, projections: np.ndarray, first_block_size: int, is_self_join: bool
    ) -> Iterator[tuple[slice, slice]]:
        """Yield slices of the first block's rows, paired with slices of later rows within ``reach`` on the first axis."""
        for start in range(0, first_block_size, _ROWS_PER_BATCH):
            rows = slice(start, min(start + _ROWS_PER_BATCH, first_block_size))
            end = projections.searchsorted(
                projections[rows.stop - 1] + self.reach, "right"
            )
            for column in range(
                start if is_self_join else first_block_size, end, _COLUMNS_PER_BATCH
            ):
                yield rows, slice(column, min(column + _COLUMNS_PER_BATCH, end))

    def settle(self, tile: pa.Table) -> pa.Table:
        """Return the number of matching rows and the union-find root for each vector that has a match in the tile."""
        tile = tile.sort_by("lead")
        projections, copies, nodes = (
            tile[name].to_numpy() for name in ("lead", "copies", "node")
        )
        first_block_size = np.count_nonzero(tile["side"].to_numpy() <= 0)
        is_self_join = tile["side"][0].as_py() == 0
        matrix = vectors.to_matrix(tile["vector"])
        stages = self.stages(matrix)
        n_links = np.zeros_like(copies)
        roots = np.arange(len(matrix))
        for batch_slices in self._patches(projections, first_block_size, is_self_join):
            rows, columns, is_match = self.links(matrix, stages, *batch_slices)
            n_links[rows] += is_match @ copies[columns]
            n_links[columns] += copies[rows] @ is_match
            while (unmerged := is_match & (roots[rows, None] != roots[columns])).any():
                row_mask = unmerged.any(axis=1)
                column_mask = unmerged.any(axis=0)
                sources = np.r_[
                    rows[row_mask], rows[unmerged.argmax(axis=0)[column_mask]]
                ]
                roots = union_roots(
                    roots,
                    sources,
                    np.r_[
                        columns[unmerged.argmax(axis=1)[row_mask]], columns[column_mask]
                    ],
                )
        result = pa.table(
            {
                "digest": tile["digest"],
                "n_links": n_links,
                "node": nodes,
                "root": nodes[roots],
            }
        )
        return result.filter(n_links > 0)


def _fit_matcher(
    distinct_df: DataFrame, width: int, threshold: float
) -> tuple[CosineMatcher, int]:
    """Fit a matcher to the distinct vectors and return it with the vector count."""

    def normalize_batch(batch: pa.RecordBatch) -> tuple:
        unit_vectors = _normalize_rows(vectors.to_matrix(batch["vector"]))
        return np.ones(len(unit_vectors), np.int64), to_list_array(unit_vectors)

    normalized_df = map_arrow_batches(
        distinct_df.select("vector"),
        normalize_batch,
        "weight long, vector array<double>",
    )
    count, sums = vectors.compute_component_sums(normalized_df, width)
    return (
        CosineMatcher.along(
            vectors.compute_covariance(normalized_df, count, sums), threshold
        ),
        count,
    )


def _first_axis_projection(matcher: CosineMatcher) -> Column:
    """Project each vector onto the first axis. Digest-based jitter, far below the tolerance, breaks ties."""
    axis = matcher.axes[:, 0].copy()

    def project(column: pa.Array) -> pa.Array:
        return pa.array((_normalize_rows(vectors.to_matrix(column)) * axis).sum(axis=1))

    return arrow_udf(project, "double")("vector") + col("digest.half_1") * (
        1e-9 / 2**63
    )


def _assign_tiles(
    distinct_df: DataFrame, matcher: CosineMatcher, n_blocks: int
) -> tuple[DataFrame, int]:
    """Replicate each vector to every ``tile`` that includes its block, and return the rows with the tile count.

    ``side`` is -1 for the tile's first block, 1 for its second, and 0 when a block is compared with itself.
    """
    projected_df = distinct_df.withColumn("lead", _first_axis_projection(matcher))
    probabilities = [block / n_blocks for block in range(1, n_blocks)]
    boundaries = np.unique(
        projected_df.approxQuantile("lead", probabilities, 0.02 / n_blocks)
        if probabilities
        else []
    )
    starts = np.r_[-np.inf, boundaries]
    ends = np.r_[boundaries, np.inf]
    blocks = np.arange(len(boundaries) + 1)
    last_neighbor = starts.searchsorted(ends + matcher.reach, "right") - 1
    first_neighbor = last_neighbor.searchsorted(blocks)
    tile_offsets = lengths_to_offsets(last_neighbor + 1 - blocks)

    def lookup_tiles(projections: pa.Array) -> pa.Array:
        block_ids = boundaries.searchsorted(projections.to_numpy())
        counts = (last_neighbor + 1 - first_neighbor)[block_ids]
        block = block_ids.repeat(counts)
        neighbor = run_indices(first_neighbor[block_ids], counts)
        tile_ids = tile_offsets[np.minimum(block, neighbor)] + np.abs(block - neighbor)
        fields = pa.array(tile_ids, pa.int32()), pa.array(
            np.sign(block - neighbor), pa.int8()
        )
        return RaggedArray(
            pa.StructArray.from_arrays(fields, ["tile", "side"]),
            lengths_to_offsets(counts),
        ).to_lists()

    tiles_col = arrow_udf(lookup_tiles, "array<struct<tile: int, side: tinyint>>")(
        "lead"
    )
    return projected_df.withColumn("tiles", tiles_col).select(
        *projected_df.columns, inline_outer("tiles")
    ), int(tile_offsets[-1])


def group_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_cells: int = vectors.BLOCK_CELLS,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Two rows are linked if and only if their float64 cosine similarity is at least ``threshold``; there are no false
    negatives. Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Rows with a
    null id have no links and no component. Rows with the same id each produce an output row and share a component.
    Other columns are ignored, and empty input returns an empty result.

    ``block_cells`` limits memory per task and does not affect the result. The result is available for the lifetime of
    ``scratch``, or of the application if none is given.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1]")
    spark = embeddings.sparkSession
    vectors_df, width = vectors.prepare_vectors(embeddings)
    vectors_df = vectors_df.withColumn(
        "vector",
        expr("IF(vec_id IS NOT NULL AND exists(vector, c -> c != 0), vector, NULL)"),
    )
    with ScratchSpace(spark, "embedding-duplicates") as temp_scratch:
        distinct_df = vectors.deduplicate_vectors(vectors_df, temp_scratch)
        matcher, count = _fit_matcher(distinct_df, width, threshold)
        # Create roughly one tile per core, even for small inputs.
        n_blocks = max(
            1 + count * width // block_cells,
            math.isqrt(2 * spark.sparkContext.defaultParallelism),
        )
        schema = f"digest {dict(distinct_df.dtypes)['digest']}, n_links long, node long, root long"
        matches_df = temp_scratch.store(
            vectors.apply_per_tile(
                *_assign_tiles(distinct_df, matcher, n_blocks), matcher.settle, schema
            )
        )

        exact_duplicates_df = distinct_df.filter("copies > 1").selectExpr(
            "digest", "copies - 1 AS n_links", "node"
        )
        link_counts_df = (
            matches_df.drop("root")
            .union(exact_duplicates_df)
            .groupBy("digest", "node")
            .agg(expr("sum(n_links) AS n_links"))
        )
        row_counts_df = temp_scratch.store(
            vectors.join_results_by_digest(vectors_df, link_counts_df, "left")
        )
        edges_df = (
            row_counts_df.select("vec_id", "node")
            .dropna()
            .union(matches_df.select("node", "root"))
        )
        components_df = connected_components(edges_df, temp_scratch).withColumnRenamed(
            "node", "vec_id"
        )
        groups_df = row_counts_df.join(components_df, "vec_id", "left").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
            "component IS NULL AS kept",
        )
        return (scratch or ScratchSpace(spark, "embedding-groups")).store(groups_df)
