"""Measure the similarity of revised texts to their originals, using an unrelated text as a baseline."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    get,
    lead,
    length,
    lit,
    sha2,
    when,
)

from morrowcast.llm.frames import slice_by_bytes, map_arrow_partitions, select_texts
from morrowcast.llm.merkle import BYTES_PER_BATCH, MerkleDiff, MerkleForest
from morrowcast.runtime import get_task_count

_RANGES_PER_TASK = 8
_COMPARISON_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _range_partition(texts: DataFrame) -> DataFrame:
    """Add an id-ordered sort key, ``place``, and assign each row to a ``range`` using hash-sampled boundaries.

    A hash of the text breaks ties between rows with the same id and spreads them across ranges. The first row of each
    range is also copied into the previous range, flagged as ``visitor``, so every row has its successor in the same
    range. Collects a few ids per task to the driver.
    """
    sort_key = "coalesce(cast(doc_id AS decimal(20)), 1e19BD) * 1e10BD + crc32(text)"
    keyed = texts.withColumn("place", expr(sort_key))
    n_ranges = _RANGES_PER_TASK * get_task_count(texts.sparkSession)
    sample_expr = f"collect_set(IF(pmod(xxhash64(place), {1 + texts.count() // n_ranges}) = 0, place, NULL))"
    min_key, sampled_keys = keyed.selectExpr("min(place)", sample_expr).first()
    starts = sorted({min_key or 0, *sampled_keys})
    starts_col = expr(f"array({', '.join(f'{int(start)}BD' for start in starts)})")

    def bisect_step(low: Column, stride: Column) -> Column:
        return when(
            get(starts_col, low + stride) <= col("place"), low + stride
        ).otherwise(low)

    strides = lit([1 << power for power in reversed(range(len(starts).bit_length()))])
    bucketed = keyed.withColumn("home", aggregate(strides, lit(0), bisect_step))
    copy_flags = when(
        col("place") == starts_col[col("home")], lit([False, True])
    ).otherwise(lit([False]))
    with_overlap = bucketed.withColumn("visitor", explode(copy_flags))
    return with_overlap.withColumn(
        "range", expr(f"pmod(home - int(visitor), {len(starts)})")
    )


def _compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Compare each text with its edited form and with the next text in the partition.

    Each text's Merkle tree is built once and reused for the previous row's comparison. The last row of each chunk is
    carried over to the next chunk.
    """
    carryover = []
    for chunk in (
        chunk
        for batch in batches
        for chunk in slice_by_bytes(batch, 2 * BYTES_PER_BATCH)
    ):
        rows = pa.concat_batches([*carryover, chunk])
        carryover, indices = [rows.slice(len(rows) - 1)], np.flatnonzero(
            ~rows["visitor"].to_numpy(False)[:-1]
        )
        if len(indices):
            trees = MerkleForest.of_texts(rows["text"])
            edited_trees = MerkleForest.of_texts(rows["edited"].take(indices))
            diffs = MerkleDiff(
                trees, indices, edited_trees, np.arange(len(indices))
            ), MerkleDiff(trees, indices, trees, indices + 1)
            metadata = (
                rows[name].take(indices)
                for name in ("doc_id", "n_chars", "edited_sha256")
            )
            yield *metadata, trees.roots.take(indices), edited_trees.roots, *(
                diff.likeness() for diff in diffs
            )


def compare_revisions(docs: DataFrame, edited: Column) -> DataFrame:
    """Fingerprint each text and its ``edited`` form, an expression over ``text``, ``n_chars`` and ``next_text``.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and the text's similarity to its edited form
    (``near_edited``) and to the next text (``near_next``). The next text is the one with the next higher id, wrapping
    around from the last to the first. Rows with the same id are adjacent, and null ids sort last. Null texts and edits
    are treated as empty, texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    window = Window.partitionBy("range").orderBy("visitor", "place", "text")
    paired = _range_partition(select_texts(docs)).withColumns(
        {"next_text": lead("text").over(window)}
    )
    revised = paired.withColumn("n_chars", length("text")).withColumn(
        "edited", coalesce(edited, lit(""))
    )
    digest = sha2("edited", 256).alias("edited_sha256")
    # The window already sorts the rows this way; the explicit sort guarantees that the tasks receive them in order.
    ordered = revised.sortWithinPartitions("range", "visitor", "place", "text")
    return map_arrow_partitions(
        ordered.select("doc_id", "n_chars", digest, "text", "edited", "visitor"),
        _compare_partition,
        _COMPARISON_SCHEMA,
    )
