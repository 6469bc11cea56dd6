"""Exact search for the spoke-to-spoke edges that star-shaped candidate generation misses.

Only stars whose spokes span multiple components matter. Stars that share spokes form an *area*, such as all pages built
from one template. Three optimizations limit the work per area:

1. Shingles that occur in exactly the same sets are merged into one weighted *class*, and shingles unique to one set are
   dropped. A template of any length thus becomes a single element, and all overlaps are preserved.
2. Every missed edge falls within a group under each of three blocking strategies, or *covers*: the whole area, its
   stars, and the sets that share one of their rarest classes (prefix filtering with size and positional filters, Xiao
   et al. 2008). Each area uses the cover that shuffles the least data, so a set in many stars is not sent once per star.
3. Large groups are split into blocks, and each pair of blocks is compared in a *tile*. Blocks of a group's largest
   component are never compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, greatest, lit, size

from morrowcast.functions.expressions import to_column_map, to_aliased_columns
from morrowcast.llm.components import connected_components
from morrowcast.llm.frames import map_arrow_batches
from morrowcast.llm.minhash import MinHash
from morrowcast.llm.ragged import RaggedArray, lengths_to_offsets
from morrowcast.runtime import repartition_for_compute
from morrowcast.sources.scratch import ScratchSpace

_GROUP_KEYS = ["area", "cover", "key"]
_AREA, _STAR, _PREFIX = _COVERS = range(3)

# For parallelism, even a group that fits in one task gets a block per _SETS_PER_BLOCK sets, up to _SPREAD_BLOCKS blocks.
_SETS_PER_BLOCK = 128
_SPREAD_BLOCKS = 8


def _find_unresolved_spokes(
    edges: DataFrame, sets: DataFrame, components: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``hub``, ``node``, ``set_id``, ``size`` and ``component`` for the spokes of stars that span components."""
    labeled_sets = sets.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    spokes = scratch.store(
        edges.join(labeled_sets, "node").select(
            "hub", "node", "set_id", "size", "component"
        )
    )
    stars = spokes.groupBy("hub").agg(
        *to_aliased_columns(divided="min(component) < max(component)")
    )
    return scratch.store(
        spokes.join(scratch.store(stars.filter("divided").select("hub")), "hub")
    )


def _build_shingle_classes(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the ``classes``, rarest first, and their ``weights`` for each set that shares at least one shingle."""
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        *to_aliased_columns(n="count(*)", code="bit_xor(xxhash64(set_id))")
    )
    shared = postings.join(
        scratch.store(shingle_stats.filter("n > 1")), "shingle"
    ).repartition("set_id")
    weighted = shared.groupBy("set_id", "n", "code").agg(
        *to_aliased_columns(weight="int(count(*))")
    )
    ordered = weighted.groupBy("set_id").agg(
        *to_aliased_columns(own="sort_array(collect_list(struct(n, code, weight)))")
    )
    return ordered.selectExpr("set_id", "own.code AS classes", "own.weight AS weights")


def _assign_groups(
    members: DataFrame, spokes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return one row per set and group, with ``reach``: the maximum overlap of an edge that the group must find."""
    member_columns = ["area", "set_id", "size", "component", "load"]

    def explode_prefixes(batch: pa.RecordBatch) -> tuple:
        weights = RaggedArray.of_lists(batch["weights"])
        sizes = batch["size"].to_numpy()
        cumulative_weights = lengths_to_offsets(weights.values)
        row_indices = weights.owners
        max_overlap = (
            cumulative_weights[weights.offsets[1:]][row_indices]
            - cumulative_weights[:-1]
        )
        prefix_indices = np.flatnonzero(
            minhash.linked(max_overlap, sizes[row_indices], max_overlap)
        )
        return (
            *(batch[name].take(row_indices[prefix_indices]) for name in member_columns),
            batch["classes"].flatten().take(prefix_indices),
            max_overlap[prefix_indices],
        )

    schema = ", ".join(f"{name} long" for name in [*member_columns, "key", "reach"])
    by_prefix = map_arrow_batches(members, explode_prefixes, schema).withColumn(
        "cover", lit(_PREFIX)
    )
    set_totals = members.selectExpr(
        *member_columns,
        "aggregate(weights, 0L, (total, weight) -> total + weight) AS reach",
    )
    by_star = set_totals.join(
        spokes.selectExpr("set_id", "hub AS key"), "set_id"
    ).withColumn("cover", lit(_STAR))
    return by_prefix.unionByName(by_star).unionByName(
        set_totals.withColumns({"key": lit(0), "cover": lit(_AREA)})
    )


def _plan_blocks(memberships: DataFrame, classes_per_block: int) -> DataFrame:
    """Return each group's ``main`` component, block counts for it and the rest, and ``cost`` in classes shuffled."""

    def block_count_sql(n: str, load: str) -> str:
        return f"greatest(ceil({load} / {classes_per_block}), least(ceil({n} / {_SETS_PER_BLOCK}), {_SPREAD_BLOCKS}))"

    component_stats = memberships.groupBy(*_GROUP_KEYS, "component").agg(
        *to_aliased_columns(n="count(*)", load="sum(load)")
    )
    groups = component_stats.groupBy(*_GROUP_KEYS).agg(
        *to_aliased_columns(
            top="max(struct(load, n, component))", n="sum(n)", load="sum(load)"
        )
    )
    sized = groups.withColumns(
        to_column_map(n_apart=block_count_sql("(n - top.n)", "(load - top.load)"))
    )
    sized = sized.withColumns(
        to_column_map(
            n_main=f"IF({block_count_sql('n', 'load')} > 1, {block_count_sql('top.n', 'top.load')}, 0)"
        )
    )
    cost_expr = "double(load) * n_apart + double(load - top.load) * n_main AS cost"
    return sized.selectExpr(
        *_GROUP_KEYS, "top.component AS main", "n_apart", "n_main", cost_expr
    )


def _assign_tiles(
    memberships: DataFrame,
    minhash: MinHash,
    classes_per_block: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each ``set_id`` to every ``tile`` where it could gain an edge, using the cheapest cover for its area."""
    memberships = scratch.store(memberships)
    min_sizes = scratch.store(
        memberships.groupBy(*_GROUP_KEYS).agg(F.min("size").alias("smallest"))
    )
    is_candidate = minhash.linked(
        col("reach"), col("size"), greatest("smallest", "reach")
    )
    memberships = scratch.store(
        memberships.join(min_sizes, _GROUP_KEYS).filter(is_candidate)
    )
    groups = scratch.store(_plan_blocks(memberships, classes_per_block))
    costs = groups.groupBy("area", "cover").agg(F.sum("cost").alias("cost"))
    # If any cover has no candidate sets, its area has no edges left to find.
    cheapest = costs.groupBy("area").agg(
        *to_aliased_columns(cover="min_by(cover, (cost, cover))", n="count(*)")
    )
    selected_groups = groups.filter("cost > 0").join(
        cheapest.filter(col("n") == len(_COVERS)), ["area", "cover"], "left_semi"
    )

    hash_bucket_sql = "pmod(xxhash64(set_id), {})".format
    block_expr = f"IF(component = main AND n_main > 0, n_apart + {hash_bucket_sql('n_main')}, {hash_bucket_sql('n_apart')})"
    other_block_expr = (
        "explode(sequence(0, n_apart + IF(block < n_apart, n_main, 0) - 1))"
    )
    with_blocks = memberships.join(
        scratch.store(selected_groups), _GROUP_KEYS
    ).withColumn("block", expr(block_expr))
    tile_expr = f"xxhash64({', '.join(_GROUP_KEYS)}, least(block, met), greatest(block, met)) AS tile"
    return scratch.store(
        with_blocks.withColumn("met", expr(other_block_expr)).selectExpr(
            "set_id", tile_expr
        )
    )


def find_spoke_edges(
    edges: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    minhash: MinHash,
    classes_per_block: int,
    scratch: ScratchSpace,
) -> DataFrame | None:
    """Return edges that merge all ``components`` linked by two spokes of the same star, or None if there are none.

    ``edges`` has ``hub`` and ``node``, and ``sets`` has ``node``, ``set_id``, ``size`` and ``shingles``.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        classes, weights = (
            RaggedArray.of_lists(tile[name].combine_chunks())
            for name in ("classes", "weights")
        )
        pairs = minhash.joining_links(
            classes,
            weights.values,
            tile["size"].to_numpy(),
            tile["component"].to_numpy(),
        )
        endpoints = tile["node"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2)]
        return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    spokes = _find_unresolved_spokes(edges, sets, components, scratch)
    if spokes.isEmpty():
        return None
    areas = connected_components(spokes.select("hub", "node"), scratch).toDF(
        "node", "area"
    )
    spoke_areas = (
        spokes.drop("hub")
        .distinct()
        .join(areas, "node", "left")
        .withColumn("area", coalesce("area", "node"))
    )
    members = _build_shingle_classes(
        sets.join(spokes.select("set_id").distinct(), "set_id"), scratch
    ).join(spoke_areas, "set_id")
    members = scratch.store(members.withColumn("load", size("classes").cast("long")))
    tiles = _assign_tiles(
        _assign_groups(members, spokes, minhash), minhash, classes_per_block, scratch
    )
    if tiles.isEmpty():
        return None
    tile_edges = (
        repartition_for_compute(tiles.join(members, "set_id"), "tile")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "one long, other long")
    )
    spoke_edges = scratch.store(tile_edges.distinct())
    return None if spoke_edges.isEmpty() else spoke_edges
