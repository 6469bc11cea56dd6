"""Detect documents that contain benchmark test items, even when their passages are reordered.

A *seed* is an n-gram of ``min_match`` tokens. Documents and items are joined on shared seeds, and pairs with enough
seeds to reach the threshold are compared by greedy string tiling (see ``tiling``). A document is contaminated if its
tiles cover enough of an item. Every step before tiling prunes only pairs that provably cannot reach the threshold.
Tokens are case-insensitive alphanumeric runs, so punctuation and formatting changes do not affect matching. Items that
consist mostly of a shared template are compared with a document as a group (see ``item_forms``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from morrowcast.functions.expressions import to_aliased_columns
from morrowcast.llm.frames import broadcast_if_small, map_arrow_batches
from morrowcast.llm.item_forms import ItemTemplates
from morrowcast.llm.ragged import RaggedArray, run_indices
from morrowcast.llm.tiling import RollingHash, greedy_string_tiling
from morrowcast.llm.words import deduplicate_per_row, hash_ngrams, hash_tokens
from morrowcast.sources.scratch import ScratchSpace, stored

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# A seed that occurs more often than this across items is treated as template text, such as "which of the following".
_TEMPLATE_ITEM_THRESHOLD = 8
_MAX_BITMAP_WORDS = 1 << 22
_ITEMS_PER_ROW = 256

# The join key includes a text hash to distinguish rows with null or duplicate ids.
_ROW_KEY_SQL = (
    "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(text)) AS key"
)
_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
_TILES_SCHEMA = "tiles array<struct<item_start: int, text_start: int, length: int>>"


def _to_token_hashes(lists: pa.ListArray) -> RaggedArray:
    signed = RaggedArray.of_lists(lists)
    return RaggedArray(signed.values.view(np.uint64), signed.offsets)


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its hashed ``tokens``, minimum ``item_id`` and surrogate key ``item``."""

    def tokenize(batch: pa.RecordBatch) -> tuple:
        tokens = hash_tokens(batch["text"])
        return (
            batch["item_id"],
            tokens.lengths,
            RaggedArray(tokens.values.view(np.int64), tokens.offsets).to_lists(),
        )

    texts = (
        benchmark.filter("text IS NOT NULL")
        .groupBy("text")
        .agg(expr("min(bigint(item_id)) AS item_id"))
    )
    items = map_arrow_batches(
        texts, tokenize, "item_id long, n_tokens long, tokens array<long>"
    )
    return items.withColumn("item", monotonically_increasing_id())


def _extract_seeds(items: DataFrame, min_match: int, coverage: float) -> DataFrame:
    """Return every ``seed`` of each ``item``, with its ``start`` and the token count tiles must cover (``need``)."""

    def explode_seeds(batch: pa.RecordBatch) -> tuple:
        seeds = hash_ngrams(_to_token_hashes(batch["tokens"]), min_match)
        row_indices = seeds.owners
        starts = run_indices(np.zeros(len(seeds), np.int64), seeds.lengths)
        required_tokens = batch["n_tokens"].to_numpy() * coverage - 1e-9
        return (
            batch["item"].take(row_indices),
            required_tokens[row_indices],
            starts,
            seeds.values.view(np.int64),
        )

    schema = "item long, need double, start long, seed long"
    return map_arrow_batches(
        items.select("item", "n_tokens", "tokens"), explode_seeds, schema
    )


def _flag_template_seeds(
    seeds: DataFrame, min_match: int, scratch: ScratchSpace
) -> DataFrame:
    """Flag ``template`` seeds, which are excluded from the join because they would match too many documents.

    Every document is assumed to contain them instead, so the tokens they cover are subtracted from ``need``. It drops
    to zero or below if template seeds alone meet the threshold.
    """
    frequent_seeds = (
        seeds.groupBy("seed").count().filter(col("count") > _TEMPLATE_ITEM_THRESHOLD)
    )
    flagged = seeds.join(scratch.store(frequent_seeds), "seed", "left").withColumn(
        "template", col("count").isNotNull()
    )
    next_start = lead("start").over(
        Window.partitionBy("item").orderBy("template", "start")
    )
    seed_tokens = when(
        col("template"), least(next_start - col("start"), lit(min_match))
    ).otherwise(0)
    template_tokens = F.sum("own").over(Window.partitionBy("item"))
    return (
        flagged.withColumn("own", seed_tokens)
        .withColumn("need", col("need") - template_tokens)
        .drop("count", "own")
    )


def _compute_seed_coverage(seeds: DataFrame, min_match: int) -> DataFrame:
    """Per ``item`` and ``seed``, compute the maximum tokens covered (``cover``) and the required total (``need``)."""
    return seeds.groupBy("item", "seed").agg(
        *to_aliased_columns(cover=f"count(*) * {min_match}", need="min(need)")
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter with a few 64-bit words per seed, capped at 32 MiB."""
    bitmap = np.zeros(
        min(1 << seeds.count().bit_length() + 2, _MAX_BITMAP_WORDS), np.int64
    )
    word_index = expr(f"shiftrightunsigned(seed, 6) & {len(bitmap) - 1} AS word")
    words = (
        seeds.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
        .toArrow()
    )
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _find_candidates(texts: DataFrame, seeds: DataFrame, min_match: int) -> DataFrame:
    """Return candidate ``(key, item)`` pairs for tiling. A Bloom filter prunes document seeds before the shuffle."""
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds)
    )

    def prefilter_seeds(batch: pa.RecordBatch) -> tuple:
        bitmap = bloom_broadcast.value
        ngrams = hash_ngrams(hash_tokens(batch["text"]), min_match)
        words = bitmap[((ngrams.values >> 6) & (len(bitmap) - 1)).view(np.int64)]
        hits = deduplicate_per_row(
            ngrams.keep((words >> (ngrams.values & 63) & 1).astype(bool))
        )
        return batch["key"].take(hits.owners), hits.values.view(np.int64)

    pairs = (
        map_arrow_batches(texts, prefilter_seeds, f"{_KEY_SCHEMA}, seed long")
        .join(seeds, "seed")
        .groupBy("key", "item")
    )
    candidates = pairs.agg(expr("sum(cover) >= min(need) AS enough")).filter("enough")
    return candidates.selectExpr("key", "item", "1L AS n_items")


def _tiled(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, min_match: int
) -> DataFrame:
    """Run greedy string tiling on ``candidates``, returning each pair's ``tiles`` and number of tokens ``covered``."""
    passthrough_cols = "item", "item_id", "n_tokens", "n_items"

    def tile_batch(batch: pa.RecordBatch) -> tuple:
        row_indices = batch["items"].value_parent_indices().to_numpy()
        flat_items = batch["items"].flatten()
        doc_hashes = [*map(RollingHash, hash_tokens(batch["text"]))]
        item_tokens = _to_token_hashes(flat_items.field("tokens"))
        tiles = [
            greedy_string_tiling(RollingHash(tokens), doc_hashes[row], min_match)
            for row, tokens in zip(row_indices, item_tokens)
        ]
        return (
            batch["key"].take(row_indices),
            *map(flat_items.field, passthrough_cols),
            [[*map(tuple, t)] for t in tiles],
        )

    # Group each document's candidate items into chunks to bound row size without duplicating the text for every item.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("item"))
    item_chunks = candidates.join(items, "item").withColumn(
        "bundle", floor(row_number / _ITEMS_PER_ROW)
    )
    item_chunks = item_chunks.groupBy("key", "bundle").agg(
        collect_list(struct(*passthrough_cols, "tokens")).alias("items")
    )
    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("key")), "key", "left_semi"
    ).dropDuplicates(["key"])
    schema = ", ".join(
        [_KEY_SCHEMA, *(f"{name} long" for name in passthrough_cols), _TILES_SCHEMA]
    )
    tiled = map_arrow_batches(
        candidate_docs.join(item_chunks, "key"), tile_batch, schema
    )
    return tiled.withColumn(
        "covered", expr("aggregate(tiles.length, 0, (a, b) -> a + b)")
    )


def _build_candidate_pairs(
    texts: DataFrame,
    items: DataFrame,
    min_match: int,
    coverage: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Materialize the ``(key, item)`` pairs to tile, each with the number of items it represents (``n_items``)."""
    seeds = scratch.store(
        _flag_template_seeds(
            scratch.store(_extract_seeds(items, min_match, coverage)),
            min_match,
            scratch,
        )
    )
    seed_coverage = _compute_seed_coverage(seeds.filter("NOT template"), min_match)
    sufficient_template_seeds = seeds.filter("template AND need <= 0")
    if sufficient_template_seeds.isEmpty():
        return scratch.store(
            _find_candidates(texts, scratch.store(seed_coverage), min_match)
        )
    templates = ItemTemplates.of(items, sufficient_template_seeds, min_match, scratch)
    seed_coverage = seed_coverage.union(
        _compute_seed_coverage(
            _extract_seeds(templates.items, min_match, coverage), min_match
        )
    )
    candidates = scratch.store(
        _find_candidates(texts, scratch.store(seed_coverage), min_match)
    )
    item_pairs = candidates.filter("item >= 0")
    template_pairs = candidates.filter("item < 0")
    tiled_templates = scratch.store(
        _tiled(texts, templates.items, template_pairs, min_match).select(
            "key", "item", "covered"
        )
    )
    return scratch.store(
        item_pairs.union(templates.stand_ins(tiled_templates, item_pairs, coverage))
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int, coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < coverage <= 1:
        raise ValueError(
            "min_match must be positive, and coverage above 0 and at most 1"
        )
    texts = docs.selectExpr(_ROW_KEY_SQL, "text")
    with ScratchSpace(docs.sparkSession, "decontamination") as scratch:
        items = scratch.store(_tokenize_benchmark(benchmark))
        tiled = _tiled(
            texts,
            items,
            _build_candidate_pairs(texts, items, min_match, coverage, scratch),
            min_match,
        )
        scored = tiled.withColumn("coverage", expr("covered / n_tokens"))
        return stored(scored.filter(col("coverage") >= coverage), "benchmark-overlaps")


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage match for each row of ``docs``.

    The match's ``item_id``, ``coverage`` and ``tiles`` (token positions in both texts) are null for a clean document;
    ties are broken by the smallest id. ``benchmark`` must have ``item_id`` and ``text``. Items are deduplicated by
    text, and those that are null or shorter than ``min_match`` tokens never match. A null or empty document is clean.
    Each row is evaluated on its own text, even if its id is null or duplicated. Other columns are ignored. Empty
    ``docs`` produces empty output, and an empty ``benchmark`` leaves all documents clean.
    """
    best_match_sql = "min_by(struct(item_id, coverage, tiles), (-coverage, item_id IS NULL, item_id, tiles))"
    matches = (
        _compute_overlaps(docs, benchmark, min_match, coverage)
        .groupBy("key")
        .agg(*to_aliased_columns(n="sum(n_items)", best=best_match_sql))
    )
    joined = docs.selectExpr(_ROW_KEY_SQL).join(
        stored(matches, "contaminated"), "key", "left"
    )
    return joined.selectExpr(
        "key.doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags, preserving all columns."""
    contaminated_keys = broadcast_if_small(
        _compute_overlaps(docs, benchmark, min_match, coverage).select("key")
    )
    return (
        docs.selectExpr(_ROW_KEY_SQL, "struct(*) AS row")
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )
