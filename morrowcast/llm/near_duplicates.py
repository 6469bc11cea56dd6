"""Near-duplicate document detection using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are collapsed into one *node*, identified by their smallest id.
2. Each bucket's members are compared only with its hub, so a bucket of m nodes costs m - 1 comparisons.
3. A star can miss an edge between two spokes. Stars whose spokes are still in different components are therefore
   resolved exactly by ``spoke_links``, in bounded-size blocks that return only edges which merge components.

Every edge is verified against the full shingle sets. To handle skew, groups of unbounded size are only pre-aggregated,
or joined as materialized tables so that adaptive query execution can split their hot keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from morrowcast.llm.components import connected_components
from morrowcast.llm.frames import broadcast_if_small, map_arrow_batches, select_texts
from morrowcast.llm.minhash import MinHash
from morrowcast.llm.ragged import RaggedArray
from morrowcast.llm.spoke_links import find_spoke_edges
from morrowcast.sources.scratch import ScratchSpace, stored

BLOCK_SHINGLES = 1 << 18


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> tuple:
        sets = minhash.shingles(batch["text"])
        return (
            batch["doc_id"],
            sets.lengths,
            [*map(xxh3_128_digest, sets)],
            minhash.buckets(sets).to_lists(),
        )

    return map_arrow_batches(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute the shingle sets of ``nodes``, which is cheaper than storing the sets of all documents."""

    def shingle_batch(batch: pa.RecordBatch) -> tuple:
        sets = minhash.shingles(batch["text"])
        return (
            batch["node"],
            sets.lengths,
            RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists(),
        )

    node_texts = (
        texts.withColumnRenamed("doc_id", "node")
        .join(broadcast_if_small(nodes), "node", "left_semi")
        .distinct()
    )
    sets = map_arrow_batches(
        node_texts, shingle_batch, "node long, size long, shingles array<long>"
    )
    return sets.withColumn("set_id", monotonically_increasing_id())


def _build_star_edges(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the distinct candidate edges between each bucket's ``hub`` and every other ``node`` in the bucket.

    The hub is the member with the most bucket collisions across all bands. It resembles the most other members and
    tends to be chosen in every band, so a group's buckets merge into a small number of stars.
    """
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = scratch.store(
        entries.groupBy("bucket").count().filter("count > 1")
    )
    collisions = F.sum("count").over(Window.partitionBy("node"))
    members = scratch.store(
        entries.join(shared_buckets, "bucket").select(
            "bucket", "node", collisions.alias("mates")
        )
    )
    hubs = scratch.store(
        members.groupBy("bucket").agg(expr("min_by(node, (-mates, node)) AS hub"))
    )
    return scratch.store(
        members.join(hubs, "bucket")
        .filter("node != hub")
        .select("hub", "node")
        .distinct()
    )


def _verify_edges(edges: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    hub_sets = sets.selectExpr(
        "node AS hub", "size AS hub_size", "shingles AS hub_shingles"
    )
    overlap = size(array_intersect("shingles", "hub_shingles")).cast("long")
    pairs = edges.join(sets, "node").join(hub_sets, "hub")
    return pairs.filter(minhash.linked(overlap, col("size"), col("hub_size"))).select(
        "hub", "node"
    )


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` for each row.

    A text that is null or has no words has no shingles and matches nothing. A row with a null id is kept and has no
    component. Rows that share an id are treated as one document that can match through any of their texts, and each
    still gets an output row. Other columns are ignored, and empty input gives empty output. ``block_shingles`` limits
    memory per task and does not affect the result.
    """
    texts = select_texts(docs)
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        sketches = scratch.store(_compute_sketches(texts, minhash))
        eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        nodes = eligible.groupBy("digest").agg(
            F.min("doc_id").alias("node"), first("buckets").alias("buckets")
        )
        nodes = scratch.store(nodes)
        exact_edges = (
            eligible.select("digest", "doc_id")
            .join(nodes.select("digest", "node"), "digest")
            .drop("digest")
        )

        edges = _build_star_edges(nodes, scratch)
        sets = scratch.store(
            _compute_shingle_sets(
                texts, edges.selectExpr("explode(array(hub, node)) AS node"), minhash
            )
        )
        components = connected_components(
            exact_edges.union(_verify_edges(edges, sets, minhash)), scratch
        )

        spoke_edges = find_spoke_edges(
            edges, sets, components, minhash, block_shingles, scratch
        )
        if spoke_edges is not None:
            components = connected_components(components.union(spoke_edges), scratch)
        groups = sketches.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "component IS NULL AS kept",
        )
        return stored(groups, "duplicate-groups")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each group, with all its columns.

    Among rows that share an id, the one whose text sorts first is kept, with a hash of all columns as the tiebreaker.
    Rows with a null id are all kept. Only rows with duplicate ids are ranked; the rest just go through a join whose
    skewed keys can be split.
    """
    groups = group_near_duplicates(docs, minhash).filter("doc_id IS NOT NULL")
    affected = stored(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1"),
        "affected-ids",
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    unaffected_rows = rows.join(
        broadcast_if_small(affected.select("doc_id")), "doc_id", "left_anti"
    ).select("row")
    duplicate_ids = affected.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_rows.select("row.*")
    sort_keys = col("row.text").asc_nulls_last(), xxhash64(col("row").cast("string"))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_keys))
    with ScratchSpace(docs.sparkSession, "shared-ids") as scratch:
        # Ranking a materialized table lets each task reduce its rows to one per id before the shuffle.
        duplicate_rows = scratch.store(
            rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
        )
        first_rows = stored(
            duplicate_rows.withColumn("place", row_number)
            .filter("place = 1")
            .select("row"),
            "first-rows",
        )
    return unaffected_rows.union(first_rows).select("row.*")
