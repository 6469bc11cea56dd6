"""Group heavily templated benchmark items so that a document is compared once per template rather than once per item.

An item's template (the ``form`` column) consists of the tokens covered by its template seeds, with a gap token in place
of each item-specific span. If a document contains none of the item's other seeds, all their common token runs lie within
the template, so the template and the item produce the same tiles. Tiling the template once therefore gives the number of
such items that meet the coverage threshold, and the shortest one is reported as their representative.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from morrowcast.functions.expressions import to_aliased_columns
from morrowcast.sources.scratch import ScratchSpace

# Sentinel token hash that never matches a real token.
_GAP_TOKEN_SQL = "0L"


class ItemTemplates(NamedTuple):
    """Templates and the benchmark items that belong to them.

    ``items`` holds the templates, using the item schema. ``members`` maps each real item to its template (``form``) and
    its rank within that template (``place``). A template's ``item`` key is negative, so it cannot collide with a real
    item, and its ``n_tokens`` is that of its shortest member.
    """

    items: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls,
        items: DataFrame,
        template_seeds: DataFrame,
        min_match: int,
        scratch: ScratchSpace,
    ) -> ItemTemplates:
        """Build templates for the items in ``template_seeds``, which has ``item`` and ``start`` columns."""
        positions_df = template_seeds.selectExpr(
            "item", f"explode(sequence(int(start), int(start) + {min_match - 1})) AS p"
        )
        item_positions_df = items.join(
            positions_df.groupBy("item").agg(
                *to_aliased_columns(kept="sort_array(collect_set(p))")
            ),
            "item",
        )
        token_with_gap_sql = f"IF(get(kept, i - 1) < p - 1, array({_GAP_TOKEN_SQL}, tokens[p]), array(tokens[p]))"
        templated_df = item_positions_df.withColumn(
            "outline", expr(f"flatten(transform(kept, (p, i) -> {token_with_gap_sql}))")
        )
        templated_df = scratch.store(
            templated_df.withColumn(
                "form", expr("xxhash64(outline) | shiftleft(1L, 63)")
            )
        )

        length_counts_df = templated_df.groupBy("form", "outline", "n_tokens").agg(
            *to_aliased_columns(n="count(*)")
        )
        templates_df = length_counts_df.groupBy(
            col("form").alias("item"), col("outline").alias("tokens")
        ).agg(
            *to_aliased_columns(
                item_id="bigint(NULL)",
                n_tokens="min(n_tokens)",
                lengths="collect_list(struct(n_tokens, n))",
            )
        )
        rank_sql = "row_number() OVER (PARTITION BY form ORDER BY n_tokens, item_id NULLS LAST, xxhash64(tokens)) AS place"
        return cls(
            scratch.store(templates_df),
            scratch.store(templated_df.selectExpr("item", "form", rank_sql)),
        )

    def stand_ins(
        self, tiled_df: DataFrame, candidates_df: DataFrame, min_coverage: float
    ) -> DataFrame:
        """Return the best-covered ``item`` per ``key`` and template as the representative of its matching items.

        ``n_items`` counts the items that meet ``min_coverage`` from the template alone. ``tiled_df`` holds the number
        of ``covered`` tokens per template. A document's items in ``candidates_df`` are tiled individually, so they are
        neither counted nor selected here.
        """
        match_count_sql = f"aggregate(lengths, 0L, (total, l) -> total + IF(covered / l.n_tokens >= {min_coverage}D, l.n, 0))"
        match_counts_df = tiled_df.join(self.items.select("item", "lengths"), "item")
        match_counts_df = match_counts_df.selectExpr(
            "key", "item AS form", f"{match_count_sql} AS reached"
        ).filter("reached > 0")
        candidate_ranks_df = (
            candidates_df.join(self.members, "item")
            .groupBy("key", "form")
            .agg(*to_aliased_columns(own="collect_list(place)"))
        )
        joined_df = match_counts_df.join(
            candidate_ranks_df, ["key", "form"], "left"
        ).withColumn("own", expr("coalesce(own, array())"))
        representatives_df = joined_df.selectExpr(
            "key",
            "form",
            "array_min(array_except(sequence(1, size(own) + 1), own)) AS place",
            "reached - size(filter(own, p -> p <= reached)) AS n_items",
        )
        return (
            representatives_df.filter("n_items > 0")
            .join(self.members, ["form", "place"])
            .select("key", "item", "n_items")
        )
