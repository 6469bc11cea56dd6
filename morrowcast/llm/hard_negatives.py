"""Hard negative mining for contrastive training: rows with a different label that score just below an anchor's positives.

Scores are exact integer inner products from ``residues``, so ties and score window boundaries are reproducible across
machines. Blocks of anchors are scored against blocks of rows in size-limited tiles, in two passes: one to find the
positives and one to search the score window below each. Each tile returns its local top-k, which is then ranked globally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from morrowcast.functions.expressions import to_aliased_columns
from morrowcast.llm.residues import ResidueSystem
from morrowcast.llm.vectors import (
    BLOCK_CELLS,
    FixedPoint,
    to_matrix,
    apply_per_tile,
    prepare_vectors,
)
from morrowcast.operators.dedupe import keep_earliest, top_n_per_key
from morrowcast.runtime import get_task_count
from morrowcast.sources.scratch import ScratchSpace

_NO_SCORE = np.iinfo(np.int64).min
_UNREACHABLE_SCORE = np.iinfo(np.int64).max

# Sized so that the score matrix fits in the CPU cache.
_ANCHORS_PER_BATCH = 32
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to ``positives`` positives per anchor and ``negatives`` negatives per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score. Lower-scoring rows are
    too easy to be useful for training, and higher-scoring rows are likely to be mislabeled positives.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    grid: FixedPoint = FixedPoint(256)

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                f"Counts must be positive and percentages must ascend within 0 to 100: {self}"
            )

    def window(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive integer bounds on a negative's score, given each positive's score."""
        quotient, remainder = np.divmod(scores, 100)
        min_scores = (
            quotient * self.low_percent - (-remainder * self.low_percent) // 100
        )
        return (
            min_scores,
            quotient * self.high_percent + remainder * self.high_percent // 100,
        )


def _pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` scores on the last axis and their indices, masking them in place. Ties go to the first."""
    values, indices = [], []
    for _ in range(k):
        indices.append(scores.argmax(axis=-1, keepdims=True))
        values.append(np.take_along_axis(scores, indices[-1], -1))
        np.put_along_axis(scores, indices[-1], _NO_SCORE, -1)
    return np.concatenate(values, -1), np.concatenate(indices, -1)


class _Tile:
    """A block of anchors sorted by label, and a block of rows sorted by id so that ties go to the smaller id."""

    def __init__(self, anchors: pa.Table, rows: pa.Table) -> None:
        self.anchors = anchors.sort_by("label")
        rows = rows.sort_by("vec_id")
        self.anchor_ids = self.anchors["vec_id"].to_numpy()
        self.row_ids = rows["vec_id"].to_numpy()
        labels = (
            pa.concat_tables([self.anchors, rows])["label"]
            .combine_chunks()
            .dictionary_encode()
        )
        self.anchor_labels, self.row_labels = np.split(
            labels.indices.to_numpy(), [len(anchors)]
        )
        matrices = to_matrix(self.anchors["vector"]), to_matrix(rows["vector"])
        self._system = ResidueSystem.covering(*matrices)
        self._anchor_residues, self._row_residues = map(self._system.encode, matrices)

    def batches(self) -> Iterator[slice]:
        return (
            slice(start, start + _ANCHORS_PER_BATCH)
            for start in range(0, len(self.anchor_ids), _ANCHORS_PER_BATCH)
        )

    def best(
        self,
        anchors: slice,
        rows: np.ndarray,
        same_label: bool,
        k: int,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` scores and ids among ``rows`` per anchor and score window, excluding the anchor itself.

        Unfilled slots score below ``min_scores``. A row must exceed the window's current k-th best score to be ranked,
        so almost all rows are pruned after the first few chunks.
        """
        top_scores = (min_scores - 1).repeat(k, -1)
        top_ids = np.zeros_like(top_scores)
        for chunk in np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH)):
            indexer = (
                slice(chunk[0], chunk[-1] + 1)
                if chunk[-1] - chunk[0] < len(chunk)
                else chunk
            )
            scores = self._system.inner_products(
                self._anchor_residues[:, anchors], self._row_residues[:, indexer]
            )
            candidates = np.flatnonzero(
                (scores > top_scores[:, :, -1:].min(axis=1)).any(axis=0)
            )
            chunk = chunk[candidates]
            scores = scores[:, None, candidates].astype(np.int64)
            labels_match = (
                self.row_labels[chunk] == self.anchor_labels[anchors, None, None]
            )
            eligible = (labels_match == same_label) & (
                self.row_ids[chunk] != self.anchor_ids[anchors, None, None]
            )
            qualifies = (
                eligible & (scores > top_scores[:, :, -1:]) & (scores <= max_scores)
            )
            if len(selected := np.flatnonzero(qualifies.any(axis=(0, 1)))):
                new_scores = np.where(
                    qualifies[:, :, selected], scores[:, :, selected], _NO_SCORE
                )
                top_scores, indices = _pop_top_k(
                    np.concatenate([top_scores, new_scores], -1), k
                )
                new_ids = np.broadcast_to(
                    self.row_ids[chunk[selected]], new_scores.shape
                )
                top_ids = np.take_along_axis(
                    np.concatenate([top_ids, new_ids], -1), indices, -1
                )
        return top_scores, top_ids


def _find_tile_positives(
    tile: _Tile, batch: slice, config: MiningConfig
) -> list[np.ndarray]:
    anchor_ids = tile.anchor_ids[batch, None, None]
    labels = tile.anchor_labels[batch]
    candidates = np.flatnonzero(
        (tile.row_labels >= labels.min()) & (tile.row_labels <= labels.max())
    )
    if not len(candidates):
        return [candidates] * 3
    min_scores = np.full_like(anchor_ids, _NO_SCORE + 1)
    max_scores = np.full_like(anchor_ids, _UNREACHABLE_SCORE)
    scores, positive_ids = tile.best(
        batch, candidates, True, config.positives, min_scores, max_scores
    )
    return [
        column[scores >= min_scores]
        for column in np.broadcast_arrays(anchor_ids, positive_ids, scores)
    ]


def _find_tile_negatives(
    tile: _Tile, batch: slice, config: MiningConfig
) -> list[np.ndarray]:
    anchor_ids = tile.anchor_ids[batch, None, None]
    positive_ids, positive_scores = (
        to_matrix(tile.anchors[name][batch])[:, :, None]
        for name in ("positives", "ceilings")
    )
    min_scores, max_scores = config.window(positive_scores)
    min_scores[(positive_scores == _NO_SCORE) | (min_scores > max_scores)] = (
        _UNREACHABLE_SCORE
    )
    scores, negative_ids = tile.best(
        batch,
        np.arange(len(tile.row_ids)),
        False,
        config.negatives,
        min_scores,
        max_scores,
    )
    return [
        column[scores >= min_scores]
        for column in np.broadcast_arrays(
            anchor_ids, positive_ids, negative_ids, positive_scores, scores
        )
    ]


@dataclass(frozen=True)
class _Tiling:
    """Hash-partitions anchors and rows into blocks by id, regardless of their labels and vectors."""

    anchor_blocks: int
    row_blocks: int

    def search(
        self,
        anchors_df: DataFrame,
        rows_df: DataFrame,
        search_fn: Callable[[_Tile, slice], list[np.ndarray]],
        *output_cols: str,
    ) -> DataFrame:
        """Apply ``search_fn`` to each batch of anchors in each tile and return the results as ``output_cols``."""

        def search_tile(table: pa.Table) -> pa.Table:
            is_anchor, results = table["asking"].to_numpy(), [
                [np.empty(0, np.int64)] * len(output_cols)
            ]
            if is_anchor.any() and not is_anchor.all():
                tile = _Tile(table.filter(is_anchor), table.filter(~is_anchor))
                results += (search_fn(tile, batch) for batch in tile.batches())
            return pa.table(
                [np.concatenate(column) for column in zip(*results)], names=output_cols
            )

        stride = self.row_blocks
        n_tiles = self.anchor_blocks * self.row_blocks
        first_tile_sql = f"int(pmod(xxhash64(vec_id), {self.anchor_blocks})) * {stride}"
        anchor_tiles_sql = f"explode(sequence({first_tile_sql}, {first_tile_sql} + {stride - 1})) AS tile"
        row_tiles_sql = f"explode(sequence(int(pmod(xxhash64(vec_id), {stride})), {n_tiles - 1}, {stride})) AS tile"
        sides = anchors_df.selectExpr(
            "*", "true AS asking", anchor_tiles_sql
        ), rows_df.selectExpr("*", "false AS asking", row_tiles_sql)
        tiles_df = DataFrame.unionByName(*sides, allowMissingColumns=True)
        return apply_per_tile(
            tiles_df,
            n_tiles,
            search_tile,
            ", ".join(f"{name} long" for name in output_cols),
        )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, quantizer: FixedPoint
) -> tuple[DataFrame, int]:
    flagged_df = embeddings.select(
        "vec_id", "embedding", "label", is_anchor.alias("is_anchor")
    )
    vectors_df, width = prepare_vectors(flagged_df, "label", "is_anchor")
    valid_df = vectors_df.filter(
        "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
    )
    return (
        keep_earliest(
            valid_df.withColumn("vector", quantizer.of("vector")),
            ["vec_id"],
            "label",
            "vector",
            "is_anchor",
        ),
        width,
    )


def _select_top_positives(candidates_df: DataFrame, k: int) -> DataFrame:
    """Collect each anchor's top positive ids as ``positives`` and their scores as ``ceilings``, padded to length ``k``."""

    def pivot_by_rank(column: str) -> str:
        return f"array({', '.join(f'max(IF(rank_no = {n + 1}, {column}, {_NO_SCORE}L))' for n in range(k))})"

    ranked_df = top_n_per_key(
        candidates_df, ["anchor_id"], [desc("positive_score"), "positive_id"], k
    )
    aggregations = to_aliased_columns(
        positives=pivot_by_rank("positive_id"), ceilings=pivot_by_rank("positive_score")
    )
    return ranked_df.groupBy(col("anchor_id").alias("vec_id")).agg(*aggregations)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    block_cells: int = BLOCK_CELLS,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return triplets with ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores.

    Rows matching ``is_anchor`` are scored against all rows. Results are ranked by descending score, with ties going to
    the smaller id. An anchor's positives are the top-ranked other rows with the same ``label``. A positive's negatives
    are the top-ranked rows with a different label in its score window, which is empty if the positive scores below 0.

    Rows with a null id, label or vector, or with a null or non-finite vector element, are excluded. Rows are
    deduplicated by id, keeping the first by label and vector. Other columns are ignored, and empty input returns an
    empty result.

    ``block_cells`` limits memory per task and does not affect the result. The result is available for the lifetime of
    ``scratch``, or of the application if none is given.
    """
    spark = embeddings.sparkSession
    prepared_df, width = _prepare_embeddings(embeddings, is_anchor, config.grid)
    with ScratchSpace(spark, "mining") as temp_scratch:
        rows_df = temp_scratch.store(prepared_df)
        min_max_exprs = (
            "coalesce(min(array_min(vector)), 0)",
            "coalesce(max(array_max(vector)), 0)",
        )
        n_rows, n_anchors, *value_range = rows_df.selectExpr(
            "count(*)", "count_if(is_anchor)", *min_max_exprs
        ).first()
        if max(map(abs, value_range)) < 2**15:
            rows_df = rows_df.withColumn(
                "vector", col("vector").cast("array<smallint>")
            )
        anchors_df, rows_df = rows_df.filter("is_anchor").drop(
            "is_anchor"
        ), rows_df.drop("is_anchor")
        anchor_blocks = 1 + n_anchors * width // block_cells
        tiling = _Tiling(
            anchor_blocks,
            max(
                1 + n_rows * width // block_cells,
                get_task_count(spark) // anchor_blocks,
            ),
        )

        key_cols = ["anchor_id", "positive_id"]
        score_cols = ["positive_score", "negative_score"]
        candidates_df = tiling.search(
            anchors_df,
            rows_df,
            lambda *args: _find_tile_positives(*args, config),
            *key_cols,
            score_cols[0],
        )
        queries_df = anchors_df.join(
            _select_top_positives(candidates_df, config.positives), "vec_id"
        )
        candidates_df = tiling.search(
            queries_df,
            rows_df,
            lambda *args: _find_tile_negatives(*args, config),
            *key_cols,
            "negative_id",
            *score_cols,
        )
        triplets_df = top_n_per_key(
            candidates_df,
            key_cols,
            [desc("negative_score"), "negative_id"],
            config.negatives,
        )
        triplets_df = triplets_df.selectExpr(
            *key_cols, "rank_no AS rank", "negative_id", *score_cols
        )
        return (scratch or ScratchSpace(spark, "triplets")).store(triplets_df)
